"""levylens: parcel-level property-tax analytics on Spark DataFrames.

The package builds parcel-year panels from assessment and billing tables,
splits each parcel's value into taxed, exempt, increment-financed and
incentive-reduced parts, groups parcels into development projects, and
computes jurisdiction rollups, counterfactual tax rates, growth indices,
coverage checks and fixed-effects regressions.

Layout:
    sources/    declared input schemas, readers and writers
    functions/  Column-level helpers (ids, classes, safe arithmetic)
    operators/  DataFrame -> DataFrame building blocks and domain operators
    plans/      end-to-end jobs taking (spark, data_dir) and returning a DataFrame
    streaming/  incremental ingestion: restartable upsert and streaming totals
"""

__version__ = "0.1.0"
