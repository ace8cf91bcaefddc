"""Per-place reports, directories and the parcel-shape tables behind place maps.

All places are computed together: each report is one grouped aggregation
keyed by place, never a loop over places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import RULES
from ..functions import between_range, is_blank, normalize_pin, slugify
from .common import rank_within
from .projects import with_keypin

KINDS = ("municipality", "township")


def place_rows(cohort_rows: DataFrame, kind: str, keys: DataFrame) -> DataFrame:
    """Cohort panel rows with ``place`` of the requested kind, ``other`` place and project key.

    Municipality is the code's municipal agency name; township is the name of
    the code's TOWNSHIP agency. Rows with a null or blank place are dropped.
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    muni, town = F.col("clean_name"), F.col("township_place")
    place, other = (muni, town) if kind == "municipality" else (town, muni)
    df = cohort_rows.withColumns({"place": place, "other": F.when(~is_blank(other), other)})
    df = df.where(~is_blank("place"))
    return with_keypin(df, keys)


def unique_slugs(places: DataFrame) -> DataFrame:
    """One row per ``place`` with its ``slug``; of places with equal slugs, all but the first get their number as a suffix."""
    named = places.select("place").distinct().withColumn("slug", slugify("place"))
    number = F.row_number().over(Window.partitionBy("slug").orderBy("place"))
    return named.withColumn("_n", number).select(
        "place", F.when(F.col("_n") == 1, F.col("slug")).otherwise(F.concat_ws("--", "slug", "_n")).alias("slug"))


def place_class_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("place", "class").agg(F.count(F.lit(1)).alias("rows"),
                                              F.count_distinct("keypin").alias("projects"))


def place_project_summary(rows: DataFrame, appeals: DataFrame) -> DataFrame:
    """Per (place, project): pins, first appellant, FMV, incentive and exempt pins, and rank."""
    ilo, ihi = RULES.incentive_range
    df = rows.join(appeals.select("pin", "appellant"), "pin", "left")
    out = df.groupBy("place", "keypin").agg(
        F.count_distinct("pin").alias("pins"),
        F.min_by(F.col("appellant"), F.when(F.col("appellant").isNotNull(), F.col("pin"))).alias("appellant"),
        F.sum("fmv").alias("fmv"),
        F.count_distinct(F.when(between_range("class_num", ilo, ihi), F.col("pin"))).alias("incentive_pins"),
        F.count_distinct(F.when(F.col("class") == "EX", F.col("pin"))).alias("exempt_pins"))
    order = [F.desc("incentive_pins"), F.desc("pins"), F.asc("keypin")]
    return rank_within(out, ["place"], order, "rank")


def place_overview(rows: DataFrame, worksheets: DataFrame) -> DataFrame:
    """Per place: pins, projects, multi-parcel projects, worksheet rows and keys, overlapping places."""
    per_proj = rows.groupBy("place", "keypin").agg(F.count_distinct("pin").alias("_n"))
    ws = (worksheets.select(normalize_pin("key_pin").alias("keypin")).where(F.col("keypin").isNotNull())
          .groupBy("keypin").agg(F.count(F.lit(1)).alias("_rows")))
    proj = per_proj.join(ws, "keypin", "left").groupBy("place").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(F.col("_n") >= 2).alias("multi_projects"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("worksheet_rows"),
        F.count(F.col("_rows")).alias("worksheet_keys"))
    base = rows.groupBy("place").agg(F.count_distinct("pin").alias("pins"),
                                     F.array_sort(F.collect_set("other")).alias("overlaps"))
    return base.join(proj, "place").select("place", "pins", "projects", "multi_projects",
                                           F.col("worksheet_rows").cast("long"), "worksheet_keys", "overlaps")


def largest_municipality(cohort_rows: DataFrame) -> DataFrame:
    """One-row frame naming the municipality with the most distinct pins."""
    per = cohort_rows.where(~is_blank("clean_name")).groupBy("clean_name").agg(
        F.count_distinct("pin").alias("_n"))
    return per.agg(F.max_by("clean_name", F.struct("_n", F.col("clean_name"))).alias("place"))


def place_directory(rows: DataFrame, kind: str, cohort_rows: DataFrame) -> DataFrame:
    if kind == "township":
        # largest_municipality is a global aggregate: exactly one row.
        rows = rows.join(F.broadcast(largest_municipality(cohort_rows)), "place", "left_anti")
    out = rows.groupBy("place").agg(F.count_distinct("pin").alias("pins"),
                                    F.count_distinct("keypin").alias("projects"),
                                    F.count_distinct("other").alias("overlaps"))
    return out.select("place", slugify("place").alias("slug"), "pins", "projects", "overlaps")


def pin_directory(cohort_year_rows: DataFrame, keys: DataFrame, appeals: DataFrame) -> DataFrame:
    """Distinct (pin, project, places, appellant, report slug) entries for search.

    Matching on pin10 against the parcel universe adds no column and, since the
    output is distinct, no row; it is therefore not performed.
    """
    named = cohort_year_rows.select("pin", F.col("clean_name").alias("municipality"), F.col("township_place").alias("township"))
    df = with_keypin(named, keys).join(appeals.select("pin", "appellant"), "pin", "left")
    return df.select("pin", F.substring("pin", 1, 10).alias("pin10"), "keypin", "municipality", "township",
                     "appellant", slugify("municipality").alias("slug")).distinct()


SEARCH_COLUMNS = ("pin", "keypin", "municipality", "township", "appellant")


def directory_search(directory: DataFrame, text: str, column: str | None = None,
                     offset: int = 0, limit: int = 25) -> DataFrame:
    """Directory rows containing ``text`` (case ignored), sorted, one page of them."""
    needle = F.lit(text.lower())
    cols = [column] if column else list(SEARCH_COLUMNS)
    cond: Column | None = None
    for c in cols:
        hit = F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        cond = hit if cond is None else (cond | hit)
    df = directory.where(cond).select(*SEARCH_COLUMNS).distinct()
    ordered = df.orderBy(*[F.asc_nulls_last(c) for c in SEARCH_COLUMNS])
    return ordered.offset(offset).limit(limit) if offset else ordered.limit(limit)


def parcel_shapes(year_pins: DataFrame, parcel_universe: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per land parcel (pin10) of the year with shape, coordinates, project and classes."""
    df = year_pins.select("pin", "class").withColumn("pin10", F.substring("pin", 1, 10))
    per = df.groupBy("pin10").agg(F.min("pin").alias("_low"), F.array_sort(F.collect_set("class")).alias("classes"))
    uni = parcel_universe.select("pin", "pin10", "shape_wkt", "latitude", "longitude").join(
        per.select("pin10"), "pin10", "left_semi")
    shape = uni.groupBy("pin10").agg(F.min_by(F.struct("shape_wkt", "latitude", "longitude"),
                                              F.struct(F.col("shape_wkt").isNull(), F.col("pin"))).alias("_s"))
    out = with_keypin(per.join(shape, "pin10", "left").withColumnRenamed("_low", "pin"), keys)
    return out.select("pin10", "keypin", "classes", "_s.latitude", "_s.longitude", "_s.shape_wkt")


NUM = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"
RING = r"\([^()]*\)"
POLY = rf"\(\s*{RING}(\s*,\s*{RING})*\s*\)"
POLYGON_RE = rf"^POLYGON\s*{POLY}$"
MULTIPOLYGON_RE = rf"^MULTIPOLYGON\s*\(\s*{POLY}(\s*,\s*{POLY})*\s*\)$"


def _ring_area(ring: Column) -> Column:
    """Shoelace area of a ring of (x, y) structs, computed relative to its first point."""
    n = F.size(ring)
    x0, y0 = ring[0]["x"], ring[0]["y"]
    idx = F.sequence(F.lit(0), n - 2)
    twice = F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + (
        (F.element_at(ring, i + 1)["x"] - x0) * (F.element_at(ring, i + 2)["y"] - y0)
        - (F.element_at(ring, i + 2)["x"] - x0) * (F.element_at(ring, i + 1)["y"] - y0)))
    return F.abs(twice) / 2


def shape_check(wkt: Column) -> Column:
    """A struct (valid, reason) for a WKT polygon or multipolygon; no repair is attempted."""
    text = F.upper(F.regexp_replace(wkt, r"^\s+|\s+$", ""))
    structured = text.rlike(POLYGON_RE) | text.rlike(MULTIPOLYGON_RE)
    rings = F.regexp_extract_all(text, F.lit(r"\(([^()]*)\)"), 1)
    points = F.transform(rings, lambda r: F.transform(F.split(F.trim(r), r"\s*,\s*"),
                                                      lambda p: F.split(F.trim(p), r"\s+")))
    numeric = F.forall(points, lambda ring: F.forall(
        ring, lambda p: (F.size(p) >= 2) & (F.size(p) <= 4) & F.forall(p, lambda tok: tok.rlike(f"^{NUM}$"))))
    parsed = structured & (F.size(rings) > 0) & numeric
    coords = F.transform(points, lambda ring: F.transform(
        ring, lambda p: F.struct(p[0].cast("double").alias("x"), p[1].cast("double").alias("y"))))
    closed = F.forall(coords, lambda ring: (ring[0]["x"] == F.element_at(ring, -1)["x"])
                      & (ring[0]["y"] == F.element_at(ring, -1)["y"]))
    enough = F.forall(coords, lambda ring: F.size(ring) >= 4)
    area_ok = F.forall(coords, lambda ring: _ring_area(ring) > F.lit(1e-15))
    reason = (F.when(wkt.isNull(), F.lit("null"))
              .when(~F.coalesce(parsed, F.lit(False)), F.lit("unparseable"))
              .when(~closed, F.lit("unclosed"))
              .when(~enough, F.lit("too_few_points"))
              .when(~area_ok, F.lit("zero_area")))
    return F.struct(reason.isNull().cast("int").alias("valid"), reason.alias("reason"))


def shape_screen(parcel_universe: DataFrame) -> DataFrame:
    df = parcel_universe.select("pin", "shape_wkt", shape_check(F.col("shape_wkt")).alias("_c"))
    return df.select("pin", "_c.valid", "_c.reason", "shape_wkt")


def neighbourhood_attach(parcel_years: DataFrame, parcel_universe: DataFrame) -> DataFrame:
    pins = parcel_years.select("pin").distinct()
    return parcel_universe.select("pin", "nbhd_code", "latitude", "longitude").join(pins, "pin", "left_semi")




def choropleth_table(metric: DataFrame, boundaries: DataFrame, place_col: str = "place",
                     nicknames: DataFrame | None = None) -> DataFrame:
    """A per-place metric full-joined to boundary shapes by shape name: the table behind a choropleth.

    ``boundaries`` has ``name`` and ``geometry`` (see ``sources.io.read_boundaries``).
    ``nicknames`` maps a place to its shape name (columns ``place``, ``shape_name``)
    where they differ; otherwise the place name is the shape name. Places without
    a shape and shapes without a metric are both kept.
    """
    m = metric.withColumnRenamed(place_col, "_place")
    if nicknames is not None:
        nick = nicknames.select(F.col("place").alias("_place"), "shape_name")
        m = m.join(nick, "_place", "left")
        m = m.withColumn("shape_name", F.coalesce("shape_name", "_place"))
    else:
        m = m.withColumn("shape_name", F.col("_place"))
    shapes = boundaries.select(F.col("name").alias("shape_name"), "geometry")
    return m.join(shapes, "shape_name", "full").withColumnRenamed("_place", place_col)
