"""Steps that write tables: partition reruns, CSV copies, quarantine splits, versioned report folders."""

import glob
import os

from pyspark.sql import functions as F

from levylens.plans import longitudinal, projects, quality, reports


def test_validation_split_counts(spark, data_root, scratch):
    data = os.path.join(data_root, "odd")
    counts = {r.reason: r["count"] for r in quality.write_validated_rows(
        spark, data, os.path.join(scratch, "ok"), os.path.join(scratch, "bad")).collect()}
    total = spark.read.parquet(f"{data}/parcel_years.parquet").count()
    assert sum(counts.values()) == total
    assert counts.get("duplicate", 0) > 0
    bad = spark.read.parquet(os.path.join(scratch, "bad"))
    assert bad.count() == total - counts.get("accepted", 0)


def test_place_reports_are_versioned(spark, data_root, scratch):
    root = os.path.join(scratch, "reports")
    first, _ = reports.export_place_reports(spark, os.path.join(data_root, "sf0.001"), root)
    second, _ = reports.export_place_reports(spark, os.path.join(data_root, "odd"), root)
    latest = reports.latest_place_reports(spark, root)
    assert {r.slug for r in latest.select("slug").distinct().collect()} == {r.slug for r in second.collect()}
    cls = reports.place_class_summary(spark, os.path.join(data_root, "odd"))
    got = {(r.place, r["class"], r.rows) for r in latest.where(F.col("table") == "class_summary").collect()}
    assert got == {(r.place, r["class"], r.rows) for r in cls.collect()}
    assert first.count() > 0


def test_token_review_and_shape_quarantine(spark, data_root, scratch):
    data = os.path.join(data_root, "odd")
    review = projects.write_token_review(spark, data, os.path.join(scratch, "review"))
    assert review.where(F.col("check_me") != 1).count() == 0
    bad = reports.write_shape_quarantine(spark, data, os.path.join(scratch, "shapes"))
    assert bad.where(F.col("valid") == 1).count() == 0 and bad.count() > 0


def test_growth_panel_snapshot_report(spark, data_root, scratch):
    snap, report = longitudinal.write_growth_panel(spark, os.path.join(data_root, "sf0.001"),
                                                   os.path.join(scratch, "growth"))
    assert report[-1]["step"] == "snapshot" and report[-1]["rows"] == snap.count()
    assert all(r.get("projects_dropped", 0) >= 0 for r in report[2:])
    assert dict(snap.dtypes)["growth_w2"] == "double"


def test_report_export_without_places_is_empty(spark, data_root, scratch):
    summary, _ = reports.export_place_reports(spark, os.path.join(data_root, "odd"), f"{scratch}/none", year=1990)
    assert summary.columns == ["place", "slug", "class_rows", "project_rows"] and summary.count() == 0
