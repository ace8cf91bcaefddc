"""Jobs on parcel and project histories: transitions, growth, winsorizing and breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RULES
from ..operators import coverage as co
from ..operators import events as ev
from ..operators import longitudinal as lo
from ..operators import matching as ma
from ..operators import panel as pa
from ..operators import projects as po
from ..operators.common import distinct_parcels
from .shared import appeals, crosswalk, project_ids, keys, tables

Y = RULES.default_year
BASE, END = RULES.growth_base, RULES.growth_end


def _tif_panel(t) -> DataFrame:
    """Distinct parcel-years with class flags and TIF membership only."""
    df = pa.with_class_fields(distinct_parcels(t.parcel_years, ["class", "tax_code_num"]))
    return pa.attach_tif(df, t.tif_code_shares, t.tif_pin_shares)


def class_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return lo.class_history(tables(spark, data_dir).parcel_years)


def class_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return lo.class_spells(tables(spark, data_dir).parcel_years)


def incentive_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return ev.incentive_event_study(pa.cohort_panel(t), t.tax_years)


def matched_incentive_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return ma.matched_incentive_controls(pa.cohort_panel(t), t.tax_years)


def balanced_growth_index(spark: SparkSession, data_dir: str, base: int = BASE, end: int = END) -> DataFrame:
    return lo.balanced_growth_index(pa.cohort_panel(tables(spark, data_dir), years=(base, end)), base, end)


def place_incentive_breakdown(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    t = tables(spark, data_dir)
    return co.place_incentive_breakdown(pa.measured_panel(t, year=year, tif=False), project_ids(t))


def place_map_metrics(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    return co.place_map_metrics(place_incentive_breakdown(spark, data_dir, year), tables(spark, data_dir).place_boundaries)


def class_history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lo.class_history_wide(t.parcel_years, crosswalk(t))


def class_changes(spark: SparkSession, data_dir: str, y0: int = 2021, y1: int = 2023) -> DataFrame:
    return lo.class_changes(tables(spark, data_dir).parcel_years, y0, y1)


def presence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lo.presence_counts(lo.presence_masks(tables(spark, data_dir).parcel_years))


def panel_span_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lo.panel_span_counts(lo.presence_masks(tables(spark, data_dir).parcel_years))


def incentive_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lo.incentive_transitions(tables(spark, data_dir).parcel_years)


def event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lo.event_order(_tif_panel(t), keys(t))


def project_use_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lo.project_use_order(pa.cohort_panel(t), keys(t))


def trajectory_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lo.trajectory_labels(pa.attach_levels(_tif_panel(t), t.class_levels))


def reassessment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    df = distinct_parcels(t.parcel_years, ["tax_code_num"])
    df = pa.attach_codes(df, pa.tax_code_dim(t.tax_code_rates, t.agencies).select(
        "year", "tax_code_num", "township_triad", "clean_name"))
    return lo.reassessment_calendar(df, t.tax_years)


def balanced_pins(spark: SparkSession, data_dir: str, base: int = BASE, end: int = END) -> DataFrame:
    return lo.balanced_pins(tables(spark, data_dir).parcel_years, base, end)


def _project_year_panel(t, years=None) -> DataFrame:
    return lo.project_year_panel(pa.measured_panel(t, years=years, places=False), keys(t))


def project_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _project_year_panel(tables(spark, data_dir))


def project_growth(spark: SparkSession, data_dir: str, base: int = BASE, end: int = END) -> DataFrame:
    return lo.project_growth(_project_year_panel(tables(spark, data_dir), (base, end)), base, end)


def winsorized_growth(spark: SparkSession, data_dir: str, lo_q: float = 0.01, hi_q: float = 0.99) -> DataFrame:
    growth = lo.project_growth(_project_year_panel(tables(spark, data_dir), (BASE, END)), BASE, END)
    return lo.winsorized_growth(growth, lo_q, hi_q)


def exempt_screen(spark: SparkSession, data_dir: str, base: int = BASE, end: int = END) -> DataFrame:
    return lo.exempt_screen(_project_year_panel(tables(spark, data_dir)), base, end)


def project_growth_panel_steps(spark: SparkSession, data_dir: str, base: int = BASE,
                               end: int = END) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The model panel and the intermediate frames of each step, in order.

    1. project-year panel; 2. trajectory over the span; 3. growth index of
    complete projects; 4. winsorize at 1%/99% per year (growth_w); 5. keep
    projects with every span year; 6. drop projects with zero FMV in the base
    or end year; 7. drop the base year; 8. winsorize the raw index again at
    0.5%/99.5% per year over what remains (growth_w2).
    """
    t = tables(spark, data_dir)
    pyp = _project_year_panel(t, (base, end))
    span = end - base + 1
    traj = pyp.groupBy("keypin").agg(
        F.when(F.count_if(F.col("land_use") == "Commercial") == span, F.lit("Always Commercial"))
         .when(F.count_if(F.col("land_use") == "Industrial") == span, F.lit("Always Industrial"))
         .otherwise(F.lit("Changes Land Use At Some Point")).alias("trajectory"))
    growth = lo.project_growth(pyp, base, end)
    step4 = lo.winsorize(growth, "fmv_index", ["year"], 0.01, 0.99, "growth_w")
    counts = step4.groupBy("keypin").agg(F.count_distinct("year").alias("_n"))
    step5 = step4.join(counts.where(F.col("_n") == span).select("keypin"), "keypin", "left_semi")
    zero = step5.where(F.col("year").isin(base, end) & (F.coalesce(F.col("fmv"), F.lit(0.0)) == 0)).select("keypin")
    step6 = step5.join(zero, "keypin", "left_anti")
    step7 = step6.where(F.col("year") != base)
    step8 = lo.winsorize(step7, "fmv_index", ["year"], 0.005, 0.995, "growth_w2")
    out = (step8.join(pyp.select("keypin", "year", "land_use", "status"), ["keypin", "year"])
           .join(traj, "keypin")
           .select("keypin", "year", "land_use", "status", "trajectory", "fmv_index", "growth_w", "growth_w2"))
    steps = {"project_years": pyp, "complete": growth, "all_years": step5, "nonzero_ends": step6,
             "without_base": step7}
    return out, steps


def project_growth_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_growth_panel_steps(spark, data_dir)[0]


def write_growth_panel(spark: SparkSession, data_dir: str, out_path: str) -> tuple[DataFrame, list[dict]]:
    """Write the model panel as a typed Parquet snapshot; report rows and projects kept and dropped per step."""
    panel, steps = project_growth_panel_steps(spark, data_dir)
    panel.write.mode("errorifexists").parquet(out_path)
    snap = spark.read.parquet(out_path)
    report, prev = [], None
    for name, frame in [*steps.items(), ("snapshot", snap)]:
        stats = frame.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("keypin").alias("projects")).first()
        entry = {"step": name, "rows": stats.rows, "projects": stats.projects}
        if prev is not None:
            entry["rows_dropped"] = prev["rows"] - stats.rows
            entry["projects_dropped"] = prev["projects"] - stats.projects
        report.append(entry)
        prev = entry
    return snap, report


def group_growth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return lo.group_growth_index(pa.measured_panel(tables(spark, data_dir), places=False, tif=False))


def value_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return lo.value_trends(pa.measured_panel(tables(spark, data_dir), places=False, tif=False))


def block_label_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return lo.block_label_panel(pa.measured_panel(tables(spark, data_dir), places=False, tif=True))


def incentive_breakdown(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    t = tables(spark, data_dir)
    panel = pa.measured_panel(t, year=year, places=False, tif=False)
    return co.incentive_breakdown(panel, project_ids(t))


def project_incentive_values(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    t = tables(spark, data_dir)
    df = pa.with_class_fields(distinct_parcels(t.parcel_years.where(F.col("year") == year), ["class", "av_clerk"]))
    return co.project_incentive_values(df, project_ids(t))


def comparable_counts(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    t = tables(spark, data_dir)
    panel = pa.measured_panel(t, year=year, tif=False)
    return co.comparable_counts(panel, project_ids(t))


def incentive_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.incentive_share_trend(pa.measured_panel(tables(spark, data_dir), places=False, tif=False))


def composition(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    return co.composition(pa.measured_panel(tables(spark, data_dir), year=year, places=False))


def source_coverage(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    t = tables(spark, data_dir)
    c_lo, c_hi = RULES.cohort_range
    i_lo, i_hi = RULES.incentive_range
    yp = po.year_pins(t.parcel_years, year).where(F.col("class_num").between(c_lo, c_hi))
    universe = yp.groupBy("pin").agg(F.max(F.col("class_num").between(i_lo, i_hi).cast("int")).alias("_inc")).select(
        "pin", F.when(F.col("_inc") == 1, F.lit("Incentive")).otherwise(F.lit("Non-Incentive")).alias("status"))
    return co.source_coverage(universe, appeals(t), po.latest_sale(t.deed_transfers))


def source_value_coverage(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    t = tables(spark, data_dir)
    return co.source_value_coverage(pa.measured_panel(t, year=year, places=False), appeals(t), po.latest_sale(t.deed_transfers))
