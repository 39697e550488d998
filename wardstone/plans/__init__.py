"""Runnable batch jobs, one package per domain.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs with an
``output`` parameter also write tables and reports there, defaulting to a new location in the
cluster's shared directory. Each job has a ``.sql`` file of the same name alongside it that defines
the expected result in plain SQL, which the tests run on DuckDB.
"""
