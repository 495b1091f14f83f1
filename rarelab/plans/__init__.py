"""Spark jobs, organized by domain: payments, claims and pensions.

Most jobs take ``(spark, data_dir)``, read ``<data_dir>/<table>.parquet`` and return a DataFrame.
Jobs that also write data take an ``output`` directory, which defaults to a new one under the cluster's
shared checkpoint directory. Each domain's ``sql`` module defines the exact expected results as DuckDB
reference queries for the tests.
"""
