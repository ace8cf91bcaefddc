"""Parcel-year panel: classification, tax-code places, TIF shares and value decomposition.

Formulas follow the county's billing arithmetic: a bill is the taxed equalized
value times the composite rate, split between the TIF increment and the taxing
districts by the TIF distribution share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RULES
from ..functions import (bool_int, class_group, class_num, is_class2, is_incentive, is_residential,
                         prop_type, row_sum, safe_div)
from ..sources.schemas import EXEMPTION_COLUMNS
from ..sources.tables import Tables
from .common import bounded_broadcast, distinct_parcels


def with_class_fields(df: DataFrame) -> DataFrame:
    """Add class_num, prop_type, class_group and the incentive/residential/class-2 flags."""
    df = df.withColumn("class_num", class_num("class"))
    return df.withColumns({
        "prop_type": prop_type("class_num"),
        "class_group": class_group("class", "class_num"),
        "incentive": is_incentive("class_num"),
        "residential": is_residential("class_num"),
        "class2": is_class2("class_num"),
    })


def class_groups(parcel_years: DataFrame) -> DataFrame:
    """Each distinct parcel-year labelled with property type, class group and flags."""
    df = distinct_parcels(parcel_years, ["class"])
    return with_class_fields(df).select("year", "pin", "class", "prop_type", "class_group",
                                        "incentive", "residential", "class2")


def _agency_dim(agencies: DataFrame) -> DataFrame:
    # Agencies form a reference list (a few hundred rows); the size is still checked.
    return bounded_broadcast(agencies.select("agency_num", "minor_type", "clean_name", "triad",
                                             "township_name"))


def tax_code_dim(tax_code_rates: DataFrame, agencies: DataFrame) -> DataFrame:
    """One row per (year, tax_code_num) with rate, municipality and township fields.

    municipal_agency is the lowest municipal agency (minor type MUNI, or the large
    city's agency) levying in the code that year; township_agency likewise for
    TOWNSHIP agencies. Tax codes grow slowly with the data, so this is the
    small side of every parcel join.
    """
    ag = _agency_dim(agencies)
    rows = tax_code_rates.select("year", "tax_code_num", "agency_num", "tax_code_rate").join(
        ag.select("agency_num", "minor_type"), "agency_num", "left")
    is_muni = (F.col("minor_type") == "MUNI") | (F.col("agency_num") == RULES.city_agency)
    is_town = F.col("minor_type") == "TOWNSHIP"
    codes = rows.groupBy("year", "tax_code_num").agg(
        F.max("tax_code_rate").alias("tax_code_rate"),
        F.min(F.when(is_muni, F.col("agency_num"))).alias("municipal_agency"),
        F.min(F.when(is_town, F.col("agency_num"))).alias("township_agency"),
        F.count_distinct("agency_num").alias("agency_count"),
    )
    muni = ag.select(F.col("agency_num").alias("municipal_agency"), "clean_name", "triad",
                     "township_name")
    town = ag.select(F.col("agency_num").alias("township_agency"),
                     F.col("triad").alias("township_triad"),
                     F.col("township_name").alias("township_place"))
    return codes.join(muni, "municipal_agency", "left").join(town, "township_agency", "left")


def tax_code_places(tax_code_rates: DataFrame, agencies: DataFrame) -> DataFrame:
    return tax_code_dim(tax_code_rates, agencies).select(
        "year", "tax_code_num", "tax_code_rate", "municipal_agency", "clean_name", "triad",
        "township_name", "agency_count")


def municipal_codes(tax_code_rates: DataFrame, agencies: DataFrame) -> DataFrame:
    """Distinct (year, tax_code_num) having a municipal agency that year."""
    ag = _agency_dim(agencies).select("agency_num", "minor_type")
    rows = tax_code_rates.select("year", "tax_code_num", "agency_num").join(ag, "agency_num", "left")
    is_muni = (F.col("minor_type") == "MUNI") | (F.col("agency_num") == RULES.city_agency)
    return rows.where(is_muni).select("year", "tax_code_num").distinct()


def attach_tif(df: DataFrame, tif_code_shares: DataFrame, tif_pin_shares: DataFrame) -> DataFrame:
    """Add in_tif, tif_share (a fraction) and is_transit_tif to parcel-year rows.

    From the first parcel-level year on, a tif_pin_shares row for the same pin,
    year and tax code wins; otherwise the code-level share of (year, tax code)
    applies; otherwise the parcel is outside any TIF. Null shares count as 0.
    """
    cut = RULES.pin_tif_from
    code = bounded_broadcast(tif_code_shares.select(
        "year", "tax_code_num", F.col("tax_code_distribution_pct").alias("_code_pct"),
        F.lit(1).alias("_code_hit")))
    pin = tif_pin_shares.where(F.col("year") >= cut).select(
        "pin", "year", "tax_code_num", F.col("pin_distribution_pct").alias("_pin_pct"),
        F.col("is_transit_tif").alias("_pin_transit"), F.lit(1).alias("_pin_hit"))
    out = (df.join(pin, ["pin", "year", "tax_code_num"], "left")
           .join(code, ["year", "tax_code_num"], "left"))
    pin_hit = F.col("_pin_hit").isNotNull()
    code_hit = F.col("_code_hit").isNotNull()
    return out.withColumns({
        "in_tif": bool_int(pin_hit | code_hit),
        "tif_share": (F.when(pin_hit, F.coalesce(F.col("_pin_pct"), F.lit(0.0)) / 100)
                      .when(code_hit, F.coalesce(F.col("_code_pct"), F.lit(0.0)) / 100)
                      .otherwise(F.lit(0.0))),
        "is_transit_tif": F.when(pin_hit, F.coalesce(F.col("_pin_transit"), F.lit(0))).otherwise(F.lit(0)),
    }).drop("_code_pct", "_code_hit", "_pin_pct", "_pin_transit", "_pin_hit")


def tif_shares(parcel_years: DataFrame, tif_code_shares: DataFrame, tif_pin_shares: DataFrame) -> DataFrame:
    df = distinct_parcels(parcel_years, ["tax_code_num"])
    return attach_tif(df, tif_code_shares, tif_pin_shares).select(
        "year", "pin", "tax_code_num", "in_tif", "tif_share", "is_transit_tif")


def attach_levels(df: DataFrame, class_levels: DataFrame) -> DataFrame:
    """Add loa (0 read as NULL), land_use, comparable_props and incent_prop for (year, class)."""
    # The class dictionary is a reference table: a few hundred classes per year.
    lv = bounded_broadcast(class_levels.select(
        "year", F.col("class_code").alias("class"), "land_use", "comparable_props", "incent_prop",
        F.when(F.col("loa") != 0, F.col("loa")).alias("loa")).dropDuplicates(["year", "class"]))
    return df.join(lv, ["year", "class"], "left")


def attach_eq(df: DataFrame, tax_years: DataFrame) -> DataFrame:
    # One row per tax year.
    ty = bounded_broadcast(tax_years.select("year", F.col("eq_factor").alias("e"), "reassessed_triad"))
    return df.join(ty, "year", "left")


def attach_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add rate and place fields of (year, tax_code_num); place defaults to 'Unincorporated'."""
    dim = bounded_broadcast(codes)
    out = df.join(dim, ["year", "tax_code_num"], "left")
    return out.withColumn("place", F.coalesce(F.col("clean_name"), F.lit("Unincorporated")))


def decomposition_columns(cols: dict | None = None) -> dict[str, F.Column]:
    """Value decomposition in equalized value (EAV), as named Column expressions.

    Needs e, tax_code_rate (percent), tif_share, loa, class_num, class2,
    incentive, av_clerk, tax_bill_total and the exemption columns. NULL inputs
    and zero divisors give NULL, as the billing arithmetic is undefined there.
    The expressions refer to each other directly, so the whole decomposition is
    one projection.
    """
    c = cols or {}

    def col(name):
        return c.get(name, F.col(name))

    e, bill, p, loa = col("e"), col("tax_bill_total"), col("tif_share"), col("loa")
    r = col("tax_code_rate") / 100
    raw = row_sum([col(x) for x in EXEMPTION_COLUMNS]).cast("double")
    eq_av = col("av_clerk") * e
    old = F.when(raw.isNotNull() & eq_av.isNotNull(), F.least(raw, eq_av))
    taxed_old = eq_av - old
    flagged = (taxed_old > RULES.zero_bill_exemption_floor) & (bill == 0) & (col("class2") == 1)
    exe_total_adj = raw + F.when(flagged, taxed_old).when(~flagged, F.lit(0.0))
    pre = eq_av * r - exe_total_adj * r
    total_taxed = safe_div(bill, r)
    taxed = total_taxed * (1 - p)
    increment = total_taxed * p
    gap = F.when(col("incentive") == 1, safe_div(taxed, loa) * RULES.full_loa - taxed).otherwise(F.lit(0.0))
    untaxable = F.when(col("class_num") == 239, eq_av - taxed).otherwise(exe_total_adj + increment + gap)
    return {
        "r": r, "raw_exe": raw, "eq_av": eq_av, "exe_total_old": old, "exe_total_adj": exe_total_adj,
        "tax_amt_pre_exe": eq_av * r,
        "tax_amt_post_exe": F.when(pre.isNotNull(), F.greatest(pre, F.lit(0.0))),
        "taxed_eav": taxed, "increment_eav": increment,
        "zero_bill": F.when(bill.isNotNull(), (bill == 0).cast("int")),
        "final_tax_to_dist": taxed * r, "final_tax_to_tif": increment * r,
        "incentive_gap": gap, "untaxable_value_eav": untaxable,
    }


def market_term_columns(d: dict[str, F.Column]) -> dict[str, F.Column]:
    """Taxed, exempt, increment and untaxable value as assessed (AV) and market value (FMV)."""
    e, loa = F.col("e"), F.col("loa")
    in_tif = F.col("in_tif") == 1
    fmv = F.coalesce(safe_div("av_clerk", loa), F.lit(0.0))
    taxed_av = safe_div(d["taxed_eav"], e)
    untaxable_av = safe_div(d["untaxable_value_eav"], e)
    return {
        "fmv": fmv, "taxed_av": taxed_av, "taxed_fmv": safe_div(taxed_av, loa),
        "exempt_fmv": safe_div(safe_div(d["exe_total_adj"], e), loa),
        "untaxable_value_av": untaxable_av, "untaxable_value_fmv": safe_div(untaxable_av, loa),
        "fmv_in_tif": F.when(in_tif, fmv).otherwise(F.lit(0.0)),
        "fmv_tif_increment": F.when(d["final_tax_to_tif"] > 0,
                                    safe_div(safe_div(d["increment_eav"], e), loa)).otherwise(F.lit(0.0)),
        "fmv_incents_in_tif": F.when((F.col("incentive") == 1) & in_tif, fmv).otherwise(F.lit(0.0)),
    }


def decompose(df: DataFrame) -> DataFrame:
    return df.withColumns(decomposition_columns())


def market_terms(df: DataFrame) -> DataFrame:
    """Market-value columns from an already decomposed frame."""
    names = ("taxed_eav", "untaxable_value_eav", "exe_total_adj", "final_tax_to_tif", "increment_eav")
    return df.withColumns(market_term_columns({n: F.col(n) for n in names}))


def decompose_with_market_terms(df: DataFrame) -> DataFrame:
    """Decomposition and market terms in a single projection."""
    d = decomposition_columns()
    return df.withColumns({**d, **market_term_columns(d)})


PANEL_INPUT_COLUMNS = ("class", "tax_code_num", "tax_bill_total", "av_mailed", "av_certified",
                       "av_board", "av_clerk", *EXEMPTION_COLUMNS)


def measured_panel(t: Tables, year: int | None = None, years: tuple[int, int] | None = None,
                   places: bool = True, tif: bool = True, extra_filter=None) -> DataFrame:
    """Distinct parcel-years with class fields, rate, LoA, TIF share and every value measure.

    ``year`` or ``years`` (inclusive) restrict the scan; the filter reaches the
    Parquet reader. ``tif=False`` treats every parcel as outside a TIF, which is
    exact for queries whose outputs do not depend on the TIF split.
    """
    py = t.parcel_years
    if year is not None:
        py = py.where(F.col("year") == year)
    if years is not None:
        py = py.where(F.col("year").between(*years))
    if extra_filter is not None:
        py = py.where(extra_filter)
    df = distinct_parcels(py, PANEL_INPUT_COLUMNS)
    df = with_class_fields(df)
    codes = tax_code_dim(t.tax_code_rates, t.agencies)
    if year is not None:
        codes = codes.where(F.col("year") == year)
    df = attach_codes(df, codes) if places else attach_codes(
        df, codes.select("year", "tax_code_num", "tax_code_rate", "clean_name"))
    if tif:
        tcs, tps = t.tif_code_shares, t.tif_pin_shares
        if year is not None:
            tcs, tps = tcs.where(F.col("year") == year), tps.where(F.col("year") == year)
        df = attach_tif(df, tcs, tps)
    else:
        df = df.withColumns({"in_tif": F.lit(0), "tif_share": F.lit(0.0), "is_transit_tif": F.lit(0)})
    df = attach_levels(df, t.class_levels)
    df = attach_eq(df, t.tax_years)
    return decompose_with_market_terms(df)


VALUE_DECOMPOSITION_COLUMNS = ("year", "pin", "eq_av", "exe_total_adj", "tax_amt_post_exe", "taxed_eav",
                               "increment_eav", "final_tax_to_dist", "final_tax_to_tif",
                               "incentive_gap", "untaxable_value_eav", "zero_bill")
MARKET_TERMS_COLUMNS = ("year", "pin", "fmv", "taxed_av", "taxed_fmv", "exempt_fmv", "untaxable_value_av",
                        "untaxable_value_fmv", "fmv_in_tif", "fmv_tif_increment", "fmv_incents_in_tif")


def ever_cohort(t: Tables) -> DataFrame:
    """Pins with at least one row of class 400-899 in a municipal tax code, with their years."""
    lo, hi = RULES.cohort_range
    df = distinct_parcels(t.parcel_years, ["class", "tax_code_num"]).withColumn("class_num", class_num("class"))
    muni = bounded_broadcast(municipal_codes(t.tax_code_rates, t.agencies).withColumn("_muni", F.lit(1)))
    rows = df.join(muni, ["year", "tax_code_num"], "left")
    qualifies = F.col("class_num").between(lo, hi) & F.col("_muni").isNotNull()
    out = rows.groupBy("pin").agg(
        F.min(F.when(qualifies, F.col("year"))).alias("first_year"),
        F.max(F.when(qualifies, F.col("year"))).alias("last_year"),
        F.count_distinct(F.when(qualifies, F.col("year"))).alias("qualifying_years"),
        F.count(F.lit(1)).alias("panel_rows"),
    )
    return out.where(F.col("first_year").isNotNull())


PANEL_BUILD_COLUMNS = ("year", "pin", "class", "tax_code_num", "clean_name", "incentive", "in_tif",
                       "tif_share", "av_clerk", "loa", "fmv", "exe_total_adj", "taxed_eav",
                       "increment_eav", "final_tax_to_dist", "final_tax_to_tif", "untaxable_value_eav")


def cohort_panel(t: Tables, years: tuple[int, int] | None = None) -> DataFrame:
    """Decomposed panel of every pin ever commercial or industrial in a municipal tax code.

    All rows of cohort pins are kept, municipal or not. The cohort is a semi-join
    against the qualifying pins, so no key list is collected to the driver.
    """
    cohort = ever_cohort(t).select("pin")
    panel = measured_panel(t, years=years)
    return panel.join(cohort, "pin", "left_semi")
