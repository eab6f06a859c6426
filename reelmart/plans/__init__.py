"""Predefined jobs and queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory holds the staged tables as `<table>.parquet`, and each delivery as a `<name>_csv` directory of CSV files
or a `<name>_csv.parquet` archive of raw lines. Queries also accept a warehouse directory and read its stored tables.

Plans that write take a `warehouse`, which defaults to a temporary warehouse in the shared scratch directory.
Other keyword arguments are forwarded to the underlying function.
"""
