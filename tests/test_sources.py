import json
import os
import zipfile

from pyspark.sql import functions as F

from levylens.sources import io as sio


def _xlsx(path, sheets):
    """Write a minimal workbook; the cell values are made up for the test."""
    shared, sheet_xml = [], []
    for rows in sheets.values():
        body = []
        for r, values in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(values):
                ref = f"{chr(65 + c)}{r}"
                if isinstance(v, str):
                    shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            body.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_xml.append('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                         f'<sheetData>{"".join(body)}</sheetData></worksheet>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" ' \
         'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    book = f'<workbook {ns}><sheets>' + "".join(
        f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets)) + "</sheets></workbook>"
    rels = '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
        f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets))) + \
        "</Relationships>"
    sst = '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">' + "".join(
        f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", sst)
        for i, x in enumerate(sheet_xml):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", x)


def test_ingest_workbooks(spark, scratch):
    _xlsx(os.path.join(scratch, "a.xlsx"), {
        "Office": [["KeyPIN", "PINs", "Market Value"], ["01-02-300-004-0000", "01-02-300-004-0000, 01-02-300-005-0000", 1000]],
        "Summary": [["Total"], [5]],
    })
    _xlsx(os.path.join(scratch, "b.xlsx"), {"Hotel": [["KeyPIN", "Market Value"], ["02", "$5"], ["03", "NA"]]})
    cells = sio.ingest_workbooks(spark, scratch)
    assert cells.where(F.col("sheet_name") == "Summary").count() == 0
    rows = {(r.file_name, r.row_no): r.cells for r in sio.rows_from_cells(cells).collect()}
    assert rows[("a.xlsx", 2)]["keypin"] == "01-02-300-004-0000"
    assert rows[("a.xlsx", 2)]["market_value"] == "1000"
    assert rows[("b.xlsx", 3)]["market_value"] == "NA"


def test_csv_round_trip_keeps_leading_zeros(spark, scratch):
    df = spark.createDataFrame([("01000000000001", 2020, None), ("00000000000002", 2021, 1.5)],
                               "pin string, year int, v double")
    path = os.path.join(scratch, "x_csv")
    sio.write_csv(df, path)
    back = sio.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_extract_and_boundaries(spark, scratch):
    recs = [{"pin": "01000000000001", "nbhd_code": "100", "lat": 41.0, "lon": -87.0},
            {"pin": "09000000000009", "nbhd_code": "900", "lat": None, "lon": None}]
    jp = os.path.join(scratch, "nbhd.json")
    with open(jp, "w") as fh:
        json.dump(recs, fh)
    known = spark.createDataFrame([("01000000000001",)], "pin string")
    got = sio.read_json_extract(spark, jp, known).collect()
    assert [r.nbhd_code for r in got] == ["100"]
    gj = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"MUNICIPALITY": "Alpha"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}}]}
    bp = os.path.join(scratch, "b.geojson")
    with open(bp, "w") as fh:
        json.dump(gj, fh)
    b = sio.read_boundaries(spark, bp).first()
    assert b.name == "Alpha" and "Polygon" in b.geometry


def test_stage_snapshot(spark, scratch):
    df = spark.createDataFrame([("a", 2020, 1), ("b", 2021, 2)], "pin string, year int, v int")
    back = sio.save_stage(df, os.path.join(scratch, "stage"))
    assert sorted((r.pin, r.year, r.v) for r in back.collect()) == [("a", 2020, 1), ("b", 2021, 2)]
