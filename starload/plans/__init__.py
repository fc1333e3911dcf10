"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The `run_*` functions open the tables of a hiring store kept as
`<folder>/<table>.parquet`, run one job over all of it and return the result
as a DataFrame. Jobs that write keep their output under the session's shared
working folder and return what they read back.
"""
