"""Account analytics for a hotel chat and booking service, built on PySpark.

Every job takes a Spark session and a source (a directory of Parquet extracts, or DataFrames
keyed by table name) and returns a DataFrame. ``lodgemart.plans.refresh`` is the daily pipeline.
"""
