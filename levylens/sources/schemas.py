"""Declared schemas of the input tables; ids are strings, never numbers."""

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EXEMPTION_COLUMNS = (
    "exe_homeowner", "exe_senior", "exe_freeze", "exe_longtime_homeowner", "exe_disabled",
    "exe_vet_returning", "exe_vet_dis_lt50", "exe_vet_dis_50_69", "exe_vet_dis_ge70", "exe_abate",
)
AV_COLUMNS = ("av_mailed", "av_certified", "av_board", "av_clerk")

SCHEMAS = {
    "parcel_years": _schema(
        ("pin", S), ("year", I), ("class", S), ("tax_code_num", S), ("tax_bill_total", D),
        *[(c, L) for c in AV_COLUMNS], *[(c, L) for c in EXEMPTION_COLUMNS]),
    "tax_code_rates": _schema(("year", I), ("tax_code_num", S), ("agency_num", S),
                              ("agency_rate", D), ("tax_code_rate", D)),
    "agencies": _schema(("agency_num", S), ("agency_name", S), ("minor_type", S), ("clean_name", S),
                        ("short_name", S), ("triad", S), ("township_name", S)),
    "class_levels": _schema(("year", I), ("class_code", S), ("major_class", S), ("land_use", S),
                            ("comparable_props", S), ("improvement_ind", S), ("incent_prop", S),
                            ("loa", D)),
    "tax_years": _schema(("year", I), ("eq_factor", D), ("reassessed_triad", S)),
    "tif_code_shares": _schema(("year", I), ("tax_code_num", S), ("tax_code_eav", D),
                               ("tax_code_frozen_eav", D), ("tax_code_revenue", D),
                               ("tax_code_distribution_pct", D)),
    "tif_pin_shares": _schema(("pin", S), ("year", I), ("tax_code_num", S), ("is_transit_tif", I),
                              ("pin_eav", D), ("pin_frozen_eav", D), ("pin_revenue", D),
                              ("pin_increment_eav", D), ("pin_distribution_pct", D),
                              ("transit_tif_to_cps", D), ("transit_tif_to_tif", D),
                              ("transit_tif_to_dist", D)),
    "appeal_filings": _schema(("pin", S), ("tax_year", I), ("class", S), ("appeal_id", S),
                              ("project_id", S), ("appellant", S)),
    "deed_transfers": _schema(("pin", S), ("year", I), ("class", S), ("sale_document_num", S),
                              ("sale_buyer_name", S), ("num_parcels_sale", I), ("sale_price", D)),
    "valuation_sheets": _schema(("file_name", S), ("sheet_name", S), ("row_no", I), ("tax_year", I),
                                ("key_pin", S), ("pin_list", S), ("class_list", S),
                                ("property_use", S), ("market_value", S)),
    "parcel_universe": _schema(("pin", S), ("pin10", S), ("class", S), ("proration_key_pin", S),
                               ("proration_rate", D), ("mailing_name", S), ("nbhd_code", S),
                               ("latitude", D), ("longitude", D), ("shape_wkt", S)),
    "place_boundaries": _schema(("boundary_name", S), ("feature_no", I), ("shape_wkt", S)),
    "incentive_register": _schema(("control_id", S), ("pin_text", S), ("class", S), ("status", S),
                                  ("start_year", S)),
}
