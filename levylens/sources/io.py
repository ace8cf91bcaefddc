"""Readers and writers beyond the Parquet tables: CSV, stage snapshots, JSON extracts, boundaries, workbooks."""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Headered CSV with a declared schema; ``NA`` is NULL. ``multiline`` allows quoted line breaks."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", "NA")
            .option("escape", '"').option("multiLine", multiline).csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headered CSV with NULL written as ``NA``."""
    df.write.mode(mode).option("header", True).option("nullValue", "NA").csv(path)


def save_stage(df: DataFrame, path: str, partition_by: str | None = "year") -> DataFrame:
    """Typed snapshot between stages (Parquet, partitioned when the column exists); returns the reread frame."""
    writer = df.write.mode("errorifexists")
    if partition_by and partition_by in df.columns:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return load_stage(df.sparkSession, path)


def load_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


NEIGHBOURHOOD_SCHEMA = T.StructType([
    T.StructField("pin", T.StringType()), T.StructField("nbhd_code", T.StringType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])


def read_json_extract(spark: SparkSession, path: str, known_pins: DataFrame,
                      schema: T.StructType = NEIGHBOURHOOD_SCHEMA, multiline: bool = True) -> DataFrame:
    """JSON records (default: pin, neighbourhood, coordinates) kept for known pins by a semi-join."""
    df = spark.read.schema(schema).option("multiLine", multiline).json(path)
    return df.join(known_pins.select("pin").distinct(), "pin", "left_semi")


def read_boundaries(spark: SparkSession, path: str, name_field: str = "MUNICIPALITY") -> DataFrame:
    """GeoJSON feature collection as one row per feature: its name and geometry as JSON text."""
    raw = spark.read.option("multiLine", True).json(path)
    feats = raw.select(F.explode("features").alias("f"))
    return feats.select(F.col(f"f.properties.{name_field}").alias("name"),
                        F.to_json(F.col("f.geometry")).alias("geometry"))


# ------------------------------------------------------------------ workbooks

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def workbook_cells(content: bytes):
    """Yield (sheet_name, row_no, column_no, text) for every non-empty cell of an .xlsx file."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        for sheet in book.find("m:sheets", _NS):
            target = targets[sheet.get(_REL)].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            root = ET.fromstring(zf.read(part))
            for row in root.iter(f"{{{_NS['m']}}}row"):
                row_no = int(row.get("r"))
                for cell in row.findall("m:c", _NS):
                    kind, value = cell.get("t"), cell.find("m:v", _NS)
                    if kind == "inlineStr":
                        text = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
                    elif value is None:
                        continue
                    elif kind == "s":
                        text = shared[int(value.text)]
                    else:
                        text = value.text
                    yield sheet.get("name"), row_no, _column_index(cell.get("r")), text


CELL_SCHEMA = "file_name string, sheet_name string, row_no int, column_no int, text string"


def ingest_workbooks(spark: SparkSession, path_glob: str, skip_sheets=("Summary",)) -> DataFrame:
    """Every cell of every sheet (except ``skip_sheets``) of the matching workbooks, as text.

    Files are read with the binary file source and parsed inside the tasks,
    one file per task, so the work spreads over the cluster. The long
    (file, sheet, row, column, text) form is turned into rows with ``rows_from_cells``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path_glob)
             .select("path", "content"))
    files = files.repartition(max(1, files.rdd.getNumPartitions()), "path")
    skipped = {s.strip().lower() for s in skip_sheets}

    def parse(batches):
        import pandas as pd
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                name = path.rsplit("/", 1)[-1]
                for sheet, r, c, text in workbook_cells(bytes(content)):
                    if sheet.strip().lower() not in skipped:
                        rows.append((name, sheet, r, c, text))
            yield pd.DataFrame(rows, columns=["file_name", "sheet_name", "row_no", "column_no", "text"])

    return files.mapInPandas(parse, CELL_SCHEMA)


def rows_from_cells(cells: DataFrame, header_row: int = 1) -> DataFrame:
    """Pivot cell text to one row per (file, sheet, row) with snake_case headers from ``header_row``."""
    heads = cells.where(F.col("row_no") == header_row).select(
        "file_name", "sheet_name", "column_no",
        F.regexp_replace(F.regexp_replace(F.lower(F.trim("text")), "[^a-z0-9]+", "_"), "^_+|_+$", "").alias("header"))
    body = cells.where(F.col("row_no") > header_row).join(heads, ["file_name", "sheet_name", "column_no"])
    return body.groupBy("file_name", "sheet_name", "row_no").agg(
        F.map_from_entries(F.collect_list(F.struct("header", "text"))).alias("cells"))
