"""Batch jobs. Each module lists its jobs in ``__all__``.

Each job takes a SparkSession and ``data_dir``, the directory containing the tables in
``claimsift.sources.tables.SCHEMAS``, and returns its main result as a DataFrame. Jobs that write files also take
``out_dir``. Rerunning with the same directory overwrites the previous output; if it is omitted, the job writes to a
new directory under ``spark.checkpoint.dir``.

Each job module has a companion ``*_sql`` module with equivalent DuckDB SQL queries, used by the tests.
"""
