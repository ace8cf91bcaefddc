"""Approximate statistics checked against exact values computed by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from levylens.plans import quality
from levylens.sources.schemas import SCHEMAS


def _duck(data_dir):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_fmv_quantiles_within_rank_error(spark, data_dir):
    con = _duck(data_dir)
    values = con.sql("""
        WITH py AS (SELECT DISTINCT year, pin, class, av_clerk FROM parcel_years),
             cl AS (SELECT DISTINCT year, class_code, NULLIF(loa, 0) AS loa FROM class_levels)
        SELECT py.year, py.av_clerk / cl.loa AS fmv
        FROM py LEFT JOIN cl ON cl.year = py.year AND cl.class_code = py.class
        WHERE py.av_clerk IS NOT NULL AND cl.loa IS NOT NULL""").fetchall()
    by_year = {}
    for year, v in values:
        by_year.setdefault(year, []).append(v)
    rows = quality.approx_fmv_quantiles(spark, data_dir).collect()
    assert {r.year for r in rows if r.n} == set(by_year)
    for r in rows:
        vals = sorted(by_year.get(r.year, []))
        n = len(vals)
        assert r.n == n
        for p, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            lo_rank = sum(1 for v in vals if v < got) + 1
            hi_rank = sum(1 for v in vals if v <= got)
            assert hi_rank >= lo_rank, (r.year, p, got)
            assert lo_rank <= target + 0.01 * n and hi_rank >= target - 0.01 * n, (r.year, p, got, target)


def test_place_counts_within_tolerance(spark, data_dir):
    con = _duck(data_dir)
    exact = con.sql("""
        WITH codes AS (
          SELECT r.year, r.tax_code_num,
                 min(CASE WHEN a.minor_type = 'MUNI' OR r.agency_num = '020060000' THEN r.agency_num END) AS muni
          FROM tax_code_rates r LEFT JOIN agencies a ON a.agency_num = r.agency_num GROUP BY 1, 2),
        rows AS (
          SELECT p.year, p.pin, coalesce(a.clean_name, 'Unincorporated') AS place
          FROM parcel_years p
          LEFT JOIN codes c ON c.year = p.year AND c.tax_code_num = p.tax_code_num
          LEFT JOIN agencies a ON a.agency_num = c.muni),
        keys AS (SELECT DISTINCT year, pin, place FROM rows),
        apps AS (
          SELECT k.place, count(DISTINCT f.appellant) AS appellants
          FROM appeal_filings f JOIN keys k ON k.pin = f.pin AND k.year = f.tax_year
          WHERE f.appellant IS NOT NULL GROUP BY k.place)
        SELECT r.place, count(DISTINCT r.pin) AS pins, coalesce(a.appellants, 0) AS appellants
        FROM rows r LEFT JOIN apps a ON a.place = r.place GROUP BY r.place, a.appellants""").fetchall()
    want = {place: (pins, apps) for place, pins, apps in exact}
    got = {r.place: (r.pins_approx, r.appellants_approx or 0) for r in quality.approx_place_counts(spark, data_dir).collect()}
    assert set(got) == set(want)

    def close(estimate, true):
        return abs(estimate - true) <= 2 if true < 40 else abs(estimate - true) <= 0.05 * true

    for place, (pins, apps) in want.items():
        assert close(got[place][0], pins), (place, got[place], pins)
        assert close(got[place][1], apps), (place, got[place], apps)
