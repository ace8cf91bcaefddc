"""End-to-end jobs. Each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Parameters beyond the
first two have defaults, so every job also runs as ``job(spark, data_dir)``.
"""
