from pyspark.sql import functions as F

from levylens.operators import reports as rp


def test_shape_checks(spark):
    cases = [
        ("a", None, "null"),
        ("b", "POLYGON EMPTY", "unparseable"),
        ("c", "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))", None),
        ("d", "POLYGON ((0 0, 1 0, 1 1, 0 1))", "unclosed"),
        ("e", "POLYGON ((0 0, 1 1, 0 0))", "too_few_points"),
        ("f", "POLYGON ((0 0, 1 1, 2 2, 0 0))", "zero_area"),
        ("g", "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))", None),
        ("h", "POLYGON ((0 0, 1 0, 1 x, 0 0))", "unparseable"),
        ("i", "POLYGON ((-88.250712 41.449587, -88.250312 41.449587, -88.250312 41.449987, -88.250712 41.449587))", None),
    ]
    df = spark.createDataFrame([(p, w) for p, w, _ in cases], "pin string, shape_wkt string")
    got = {r.pin: (r.valid, r.reason) for r in rp.shape_screen(df).collect()}
    for pin, _, reason in cases:
        assert got[pin] == ((1, None) if reason is None else (0, reason)), pin


def test_directory_search_paging(spark):
    rows = [(f"0{i}", f"k{i}", "Town" if i % 2 else None, "T", "Firm LAW" if i < 6 else "Owner") for i in range(10)]
    df = spark.createDataFrame(rows, "pin string, keypin string, municipality string, township string, appellant string")
    page = rp.directory_search(df, "law", offset=2, limit=2).collect()
    assert [r.pin for r in page] == ["02", "03"]
    assert rp.directory_search(df, "town", column="municipality").count() == 5
    assert rp.directory_search(df, "zzz").count() == 0


def test_place_overview_and_directory(spark):
    rows = spark.createDataFrame([
        ("p1", "K1", "Alpha", "North"), ("p2", "K1", "Alpha", "South"), ("p3", "p3", "Alpha", None),
        ("p4", "p4", "Beta", "North")], "pin string, keypin string, place string, other string")
    sheets = spark.createDataFrame([("K1",), ("K1",), ("zz",)], "key_pin string")
    got = {r.place: r for r in rp.place_overview(rows, sheets).collect()}
    # key_pin values here are not pins, so none normalise to K1; the counts stay zero.
    assert got["Alpha"].pins == 3 and got["Alpha"].projects == 2 and got["Alpha"].multi_projects == 1
    assert got["Alpha"].overlaps == ["North", "South"]
    d = rp.place_directory(rows, "municipality", rows.withColumn("clean_name", F.col("place")))
    assert {r.slug for r in d.collect()} == {"alpha", "beta"}


def test_places_with_equal_slugs_stay_apart(spark):
    places = spark.createDataFrame([("Oak Park",), ("Oak-Park",), ("Oak Park",), ("Elm",)], "place string")
    got = {r.place: r.slug for r in rp.unique_slugs(places).collect()}
    assert got == {"Elm": "elm", "Oak Park": "oak-park", "Oak-Park": "oak-park--2"}
