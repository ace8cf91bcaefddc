"""Fiscal rollups and fixed-levy counterfactual tax rates.

A levy ``L`` (tax reaching the districts) is fixed; removing a kind of relief
widens the tax base, so the rate needed to raise the same levy falls. Each
scenario is one conditional sum in a single aggregation over the parcel rows,
so every grouping needs exactly one shuffle of partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import RULES
from ..functions import is_blank, recode, safe_div, trim_ws
from .common import bounded_broadcast, sum0, sum0d
from .projects import with_project_id

MUNICIPAL_SCENARIOS = ("current", "noInc", "noExe", "noAbate", "noTIFs", "neither", "vacant", "lowest")
COUNTY_SCENARIOS = MUNICIPAL_SCENARIOS + ("noCommercInc", "noIndustInc", "noC6", "noC7", "noC8")


def _restored(cond: Column) -> Column:
    """taxed_eav, or the value at the full level of assessment where ``cond`` holds."""
    taxed = F.col("taxed_eav")
    return F.when(cond, safe_div(taxed, "loa") * RULES.full_loa).otherwise(taxed)


def scenario_sums(df: DataFrame, by: list[str], county: bool = False, more: tuple[Column, ...] = ()) -> DataFrame:
    """Levy and the tax base of every scenario, and ``more`` aggregates, per group, in one aggregation."""
    inc = F.col("incentive") == 1
    first = F.substring(F.col("class"), 1, 1)
    aggs = [
        sum0d("final_tax_to_dist").alias("L"),
        sum0d("taxed_eav").alias("B"),
        sum0d(_restored(inc)).alias("noInc_b"),
        sum0d(F.col("exe_total_adj") - F.col("exe_abate")).alias("exemptions"),
        sum0d("exe_abate").alias("abatements"),
        sum0d("increment_eav").alias("increment"),
        sum0d(F.when(inc, F.col("taxed_eav"))).alias("inc_taxed"),
        sum0d(F.when(inc & (F.col("prop_type") == "Commercial"), _restored(F.lit(True)) - F.col("taxed_eav")))
        .alias("commercial_added"),
        sum0d(F.when(inc & (F.col("prop_type") == "Industrial"), _restored(F.lit(True)) - F.col("taxed_eav")))
        .alias("industrial_added"),
    ]
    if county:
        aggs += [
            sum0d(_restored(inc & (F.col("prop_type") == "Commercial"))).alias("noCommercInc_b"),
            sum0d(_restored(inc & (F.col("prop_type") == "Industrial"))).alias("noIndustInc_b"),
            *[sum0d(_restored(inc & (first == d))).alias(f"noC{d}_b") for d in ("6", "7", "8")],
        ]
    return df.groupBy(*by).agg(*aggs, *more)


def _bases(county: bool) -> dict[str, Column]:
    B, noinc = F.col("B"), F.col("noInc_b")
    ex, ab, inc = F.col("exemptions"), F.col("abatements"), F.col("increment")
    bases = {
        "current": B,
        "noInc": noinc,
        "noExe": B + ex,
        "noAbate": B + ab,
        "noTIFs": B + inc,
        "neither": noinc + ex,
        "vacant": B - F.col("inc_taxed"),
        "lowest": noinc + ex + ab + inc,
    }
    if county:
        bases.update({name: F.col(f"{name}_b") for name in ("noCommercInc", "noIndustInc", "noC6", "noC7", "noC8")})
    return bases


def _rate(levy: Column, base: Column) -> Column:
    return F.when(base != 0, safe_div(levy * 100, base))


def scenario_table(sums: DataFrame, by: list[str], county: bool = False) -> DataFrame:
    """Long table: one row per group and scenario with levy, base, rate, change, forgone."""
    names = COUNTY_SCENARIOS if county else MUNICIPAL_SCENARIOS
    bases = _bases(county)
    entries = F.array(*[F.struct(F.lit(n).alias("scenario"), bases[n].cast("double").alias("base"))
                        for n in names])
    rate_cur = _rate(F.col("L"), F.col("B"))
    rate_noinc = _rate(F.col("L"), bases["noInc"])
    df = sums.select(*by, "L", "B", rate_cur.alias("_rate_current"), rate_noinc.alias("_rate_noinc"),
                     F.explode(entries).alias("_s"))
    df = df.select(*by, F.col("_s.scenario").alias("scenario"), F.col("L").alias("levy"),
                   F.col("_s.base").alias("base"), "B", "_rate_current", "_rate_noinc")
    rate = _rate(F.col("levy"), F.col("base"))
    forgone_rate = F.when(F.col("scenario").isin("noCommercInc", "noIndustInc"), F.col("_rate_noinc")).otherwise(rate)
    return df.select(*by, "scenario", "levy", "base", rate.alias("rate"),
                     (F.col("_rate_current") - rate).alias("change"),
                     (forgone_rate / 100 * (F.col("base") - F.col("B"))).alias("forgone"))


def scenario_rates(df: DataFrame, by: list[str]) -> DataFrame:
    """Per group and scenario: levy, base, and the rate and change rounded half-even.

    A place with one tax code has that code's rate, often a tie like 6.665; rounding to nine places first
    removes the noise of the sums, so ties don't depend on the order of rows.
    """
    rounded = [F.bround(F.round(c, 9), 2).alias(c) for c in ("rate", "change")]
    return scenario_table(scenario_sums(df, by), by).select(*by, "scenario", "levy", "base", *rounded)


def municipal_scenario_rates(panel: DataFrame) -> DataFrame:
    return scenario_rates(panel.where(F.col("place") != "Unincorporated"), ["place"])


def township_scenario_rates(panel: DataFrame) -> DataFrame:
    """The scenario rates with townships as places; parcels outside municipalities count too."""
    return scenario_rates(panel.where(~is_blank("township_place")).withColumn("place", F.col("township_place")), ["place"])


def county_scenario_rates(panel: DataFrame) -> DataFrame:
    return scenario_table(scenario_sums(panel, [], county=True), [], county=True)


def _forgone(scenario: str) -> Column:
    base = _bases(False)[scenario]
    return _rate(F.col("L"), base) / 100 * (base - F.col("B"))


def forgone_revenue(panel: DataFrame) -> DataFrame:
    """Per municipality, revenue forgone to each relief at its counterfactual rate."""
    df = panel.where(F.col("place") != "Unincorporated")
    s = scenario_sums(df, ["place"])
    rate_noinc = _rate(F.col("L"), _bases(False)["noInc"])
    return s.select(
        "place",
        _forgone("noInc").alias("forgone_inc"),
        _forgone("noExe").alias("forgone_exe"),
        _forgone("noAbate").alias("forgone_abate"),
        _forgone("noTIFs").alias("forgone_tif"),
        (rate_noinc / 100 * F.col("commercial_added")).alias("forgone_commercial"),
        (rate_noinc / 100 * F.col("industrial_added")).alias("forgone_industrial"))


def naive_forgone_revenue(panel: DataFrame) -> DataFrame:
    """Per municipality and kind of relief: revenue forgone at today's rates, and once rates have adjusted to the wider base."""
    relieved = {"incentives": ("incentive_gap", "noInc"), "exemptions": ("exe_total_adj - exe_abate", "noExe"),
                "abatements": ("exe_abate", "noAbate"), "increment": ("increment_eav", "noTIFs")}
    naive = [sum0d(F.expr(value) * F.col("tax_code_rate") / 100).alias(f"naive_{name}") for name, (value, _) in relieved.items()]
    sums = scenario_sums(panel.where("place != 'Unincorporated'"), ["place"], more=(*naive, F.avg("tax_code_rate").alias("mean_rate")))
    kinds = F.array(*[F.struct(F.lit(name).alias("relief"), F.col(f"naive_{name}").alias("naive"), _forgone(scenario).alias("adjusted"))
                      for name, (_, scenario) in relieved.items()])
    return sums.select("place", F.explode(kinds).alias("k"), "mean_rate").select(
        "place", "k.*", (F.col("k.naive") - F.col("k.adjusted")).alias("overstated"), "mean_rate")


def tif_increment_by_place(code_shares: DataFrame, pin_shares: DataFrame) -> DataFrame:
    """Increment value and revenue per year and place, as reported by tax code and by parcel.

    Both inputs carry ``place``. Where only one side reports, the other's count is 0 and its sums are null.
    """
    codes = code_shares.groupBy("year", "place").agg(
        F.count("*").alias("tif_codes"), F.sum("tax_code_frozen_eav").alias("code_frozen_eav"),
        F.sum(F.greatest(F.col("tax_code_eav") - F.col("tax_code_frozen_eav"), F.lit(0.0))).alias("code_increment_eav"),
        sum0d("tax_code_revenue").alias("code_revenue"))
    pins = pin_shares.groupBy("year", "place").agg(
        F.count_distinct("pin").alias("tif_pins"), F.sum("pin_frozen_eav").alias("pin_frozen_eav"),
        F.sum(F.greatest("pin_increment_eav", F.lit(0.0))).alias("pin_increment_eav"), sum0d("pin_revenue").alias("pin_revenue"))
    return codes.join(pins, ["year", "place"], "full").fillna(0, ["tif_codes", "tif_pins"])


def appeal_outcomes(appeal_filings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Per appellant and year: appealed parcels, assessed value taken off them and the tax on it.

    ``parcels`` has one row per ``pin`` and ``tax_year`` with the first and final assessed value, ``e`` and
    ``tax_code_rate``. An appellant's spellings that differ in case or spacing are one.
    """
    name = F.regexp_replace(trim_ws(F.lower("appellant")), r"\s+", " ")
    cases = appeal_filings.select(F.when(is_blank("appellant"), F.lit("unknown")).otherwise(name).alias("appellant"),
                                  "pin", "tax_year").distinct()
    cut = F.col("av_mailed") - F.col("av_clerk")
    out = cases.join(parcels, ["pin", "tax_year"], "left").withColumn("cut", cut).withColumn(
        "mailed", F.when(F.col("cut").isNotNull(), F.col("av_mailed"))).groupBy("appellant", "tax_year").agg(
        F.count("*").alias("cases"), F.count("cut").alias("valued"), F.count_if(F.col("cut") > 0).alias("reduced"),
        sum0("mailed").alias("av_mailed"), sum0("cut").alias("av_cut"),
        sum0d(F.col("cut") * F.col("e") * F.col("tax_code_rate") / 100).alias("tax_cut"))
    share = F.when(F.col("av_mailed") != 0, safe_div("av_cut", "av_mailed"))
    return out.select("appellant", "tax_year", "cases", "valued", "reduced", "av_mailed", "av_cut", share.alias("cut_share"), "tax_cut")


def _summary_aggs() -> list[Column]:
    inc = F.col("incentive") == 1
    return [
        F.count(F.lit(1)).alias("pins"),
        sum0d("fmv").alias("fmv"),
        F.count_if(inc).alias("incentive_pins"),
        sum0d(F.when(inc, F.col("fmv"))).alias("incentive_fmv"),
        sum0d("final_tax_to_dist").alias("levy"),
    ]


def county_summary(panel: DataFrame, project_ids: DataFrame) -> DataFrame:
    """One row: counts, market value, incentive and TIF counts, levy, zero and class-2 bills."""
    c2 = F.col("class2") == 1
    df = with_project_id(panel, project_ids)
    out = df.agg(
        *_summary_aggs(),
        F.count_if(F.col("in_tif") == 1).alias("tif_pins"),
        F.count_if(F.col("tax_bill_total") == 0).alias("zero_bills"),
        F.avg(F.when(c2, F.col("tax_bill_total"))).alias("class2_mean_bill"),
        F.avg(F.when(c2, F.col("tax_amt_pre_exe"))).alias("class2_mean_bill_pre_exe"),
        F.count_distinct("project_id").alias("projects"))
    return out.select("pins", "fmv", "incentive_pins", "incentive_fmv", "tif_pins", "levy", "zero_bills",
                      "class2_mean_bill", "class2_mean_bill_pre_exe", "projects",
                      safe_div("incentive_fmv", "fmv").alias("incentive_fmv_share"))


def municipal_summary(panel: DataFrame) -> DataFrame:
    df = panel.where(F.col("place") != "Unincorporated")
    out = df.groupBy("place").agg(*_summary_aggs(), F.min("tax_code_rate").alias("rate_min"),
                                  F.max("tax_code_rate").alias("rate_max"))
    return out.select("place", "pins", "fmv", "incentive_pins", "incentive_fmv", "levy", "rate_min", "rate_max",
                      (F.col("rate_max") - F.col("rate_min")).alias("rate_range"),
                      F.when(F.col("fmv") != 0, safe_div(F.col("levy") * 100, "fmv")).alias("effective_rate"))


def taxed_share_by_year(panel: DataFrame) -> DataFrame:
    out = panel.groupBy("year").agg(F.sum("fmv").alias("fmv"), F.sum("taxed_fmv").alias("taxed_fmv"))
    share = F.when(F.col("fmv") != 0, safe_div("taxed_fmv", "fmv"))
    return out.select("year", "fmv", "taxed_fmv", share.alias("taxed_share"), (1 - share).alias("untaxed_share"))


def top_incentive_places(panel: DataFrame, k: int = 10) -> DataFrame:
    """Top-k municipalities by incentive-class market value (ties by name)."""
    inc = F.col("incentive") == 1
    df = panel.where((F.col("place") != "Unincorporated") & inc)
    out = df.groupBy("place").agg(sum0d("fmv").alias("incentive_fmv"), F.count(F.lit(1)).alias("incentive_pins"))
    top = out.where(F.col("incentive_pins") > 0).orderBy(F.desc("incentive_fmv"), F.asc("place")).limit(k)
    # The window runs over at most k rows after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("incentive_fmv"), F.asc("place"))))
    return ranked.select(F.col("rank").cast("int"), "place", "incentive_fmv", "incentive_pins")


def agency_allocation(panel: DataFrame, tax_code_rates: DataFrame) -> DataFrame:
    """District tax shared among a code's agencies by rate, plus a TIF line.

    Amounts are final_tax_to_dist * agency_rate / tax_code_rate. The rate table
    is keyed by (year, tax code, agency) and is joined after a size check; it
    multiplies each parcel row by the number of agencies in its code.
    """
    rates = bounded_broadcast(tax_code_rates.select(
        "year", "tax_code_num", "agency_num", "agency_rate", F.col("tax_code_rate").alias("_code_rate")))
    base = panel.select("year", "pin", "tax_code_num", "final_tax_to_dist", "final_tax_to_tif")
    share = F.when(F.col("_code_rate") != 0, safe_div("agency_rate", "_code_rate"))
    lines = base.join(rates, ["year", "tax_code_num"]).select(
        "year", "pin", "agency_num", (F.col("final_tax_to_dist") * share).alias("amount"))
    tif = base.where(F.col("final_tax_to_tif") > 0).select(
        "year", "pin", F.lit("TIF").alias("agency_num"), F.col("final_tax_to_tif").alias("amount"))
    return lines.unionByName(tif)


def tax_code_totals(panel: DataFrame) -> DataFrame:
    """District and TIF tax per year and tax code, in the form of parcel rows, so that few rows meet the agencies."""
    tif = F.col("final_tax_to_tif")
    return panel.groupBy("year", "tax_code_num").agg(
        F.sum("final_tax_to_dist").alias("final_tax_to_dist"), F.sum(F.when(tif > 0, tif)).alias("final_tax_to_tif")).withColumn(
        "pin", F.lit(None).cast("string"))


AGENCY_TYPE_FOLDS = {"GEN ASST": "MUNI", "PARK": "MUNI", "INFRA": "MUNI", "LIBRARY": "MUNI",
                     "MOSQUITO": "MISC", "WATER": "MISC"}
KEPT_AGENCY_TYPES = ("COUNTY", "MUNI", "SCHOOL", "TOWNSHIP", "SANITARY", "FIRE", "MISC", "TIF")


def revenue_by_agency_type(lines: DataFrame, agencies: DataFrame) -> DataFrame:
    ag = bounded_broadcast(agencies.select("agency_num", "minor_type"))
    df = lines.join(ag, "agency_num", "left")
    raw = F.when(F.col("agency_num") == "TIF", F.lit("TIF")).otherwise(F.col("minor_type"))
    typ = recode(raw, AGENCY_TYPE_FOLDS, KEPT_AGENCY_TYPES)
    return df.groupBy("year", typ.alias("agency_type")).agg(F.sum("amount").alias("revenue"))


def exemption_bill_summary(panel: DataFrame) -> DataFrame:
    """One row of summed value and tax before and after exemptions for the given rows."""
    eav = F.col("av_clerk") * F.col("e")
    post = F.col("tax_amt_post_exe")
    out = panel.agg(
        F.count_distinct("pin").alias("pins"),
        F.sum("av_clerk").alias("av_total"),
        F.sum(eav).alias("eav_total"),
        F.sum(eav * F.col("r")).alias("tax_pre_exe"),
        F.sum(post).alias("tax_post_exe"))
    return out.select("pins", "av_total", "eav_total", "tax_pre_exe", "tax_post_exe",
                      (F.col("tax_pre_exe") - F.col("tax_post_exe")).alias("exemption_gap"))


def jurisdiction_pins(parcel_years: DataFrame, agencies: DataFrame, tax_code_rates: DataFrame,
                      tif_code_shares: DataFrame, name: str, tif_only: bool = False) -> DataFrame:
    """Distinct pins ever in a tax code levied by a municipality or township matching ``name``."""
    ag = agencies.where(F.col("minor_type").isin("MUNI", "TOWNSHIP")
                        & F.lower(F.col("agency_name")).contains(name.lower())).select("agency_num")
    codes = tax_code_rates.join(bounded_broadcast(ag), "agency_num", "left_semi").select("tax_code_num").distinct()
    if tif_only:
        tif_codes = tif_code_shares.where(F.col("tax_code_distribution_pct") > 0).select("tax_code_num").distinct()
        codes = codes.join(tif_codes, "tax_code_num", "left_semi")
    return parcel_years.select("pin", "tax_code_num").join(
        bounded_broadcast(codes), "tax_code_num", "left_semi").select("pin").distinct()
