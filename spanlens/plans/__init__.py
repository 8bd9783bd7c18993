"""Built-in queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

These are thin wrappers that select the input tables and default parameters; call the underlying functions to customise
either. Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``. If a query can be
expressed in plain SQL, ``sql/`` contains the equivalent statement under the same name.
"""
