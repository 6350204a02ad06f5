"""E-commerce jobs and reports, with one package per business domain.

Each package has the same structure:

* `jobs.py` contains the streaming jobs, whose entry points take input paths and an output directory.
* `reports.py` contains the batch queries.
* `rules.py`, if present, contains the business rules shared by both, as DataFrame transforms.
* `sql.py` contains DuckDB SQL reference queries that the tests compare results against.

Functions that take `(spark, data_dir)` compute one result from a directory of input tables. If that
requires running a job, its output is written to a new directory under `spark.checkpoint.dir`.
"""
