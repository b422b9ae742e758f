"""Entry points for all analyses and jobs. Each takes a SparkSession and a data folder and returns a DataFrame.

The data folder is read-only. Queries that write tables put them in ``out_dir`` and resume from the state
of any earlier run there. Without ``out_dir`` they write to a scratch folder, which amounts to a dry run.

Where a query can be expressed in SQL, ``sql/NAME.sql`` holds the DuckDB equivalent, and the tests check
that the results match.
"""
