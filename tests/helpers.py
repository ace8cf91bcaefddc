"""Builders of small hand-made inputs with the declared schemas."""

from levylens.sources.schemas import EXEMPTION_COLUMNS, SCHEMAS
from levylens.sources.tables import from_frames


def parcel_row(pin, year, cls, code="10001", bill=None, av=0, exe=None, abate=0):
    row = {"pin": pin, "year": year, "class": cls, "tax_code_num": code, "tax_bill_total": bill,
           "av_mailed": av, "av_certified": av, "av_board": av, "av_clerk": av}
    for c in EXEMPTION_COLUMNS:
        row[c] = 0
    if exe:
        row["exe_homeowner"] = exe
    row["exe_abate"] = abate
    return row


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def bundle(spark, **tables):
    """A Tables bundle; missing tables are empty."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return from_frames(spark, **frames)
