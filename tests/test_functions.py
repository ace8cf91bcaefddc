from pyspark.sql import functions as F

from levylens.functions import class_group, class_num, first_class, normalize_pin, slugify


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "x string").select(expr(F.col("x")).alias("y")).first().y


def test_normalize_pin_pads_and_never_truncates(spark):
    assert _one(spark, normalize_pin, "1-02-300-004-0000") == "01023000040000"
    assert _one(spark, normalize_pin, "123456789012345") == "123456789012345"
    assert _one(spark, normalize_pin, "n/a") is None
    assert _one(spark, normalize_pin, None) is None


def test_first_class_and_slug(spark):
    assert _one(spark, first_class, "6-63, 5-93") == "663"
    assert _one(spark, slugify, "St. Mary's Park!") == "st-mary-s-park"


def test_class_groups(spark):
    rows = [("517",), ("593",), ("540",), ("741",), ("742",), ("891",), ("893",), ("EX",), (None,)]
    df = spark.createDataFrame(rows, "class string").withColumn("class_num", class_num("class"))
    got = [r.g for r in df.select(class_group("class", "class_num").alias("g")).collect()]
    assert got == ["5A", "5B", "5", "7A", "7B", "8A", "8B", "E", None]


def test_class_num_reads_digits_only(spark):
    df = spark.createDataFrame([("663",), ("EX",), ("6B",), (None,)], "class string")
    assert [r.n for r in df.select(class_num("class").alias("n")).collect()] == [663, None, None, None]
