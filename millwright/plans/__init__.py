"""Report and job plans over the plant tables.

Each report is a pure function of plant DataFrames; each has a ``run_*``
companion that takes ``(spark, data_dir)`` and reads the Parquet tables of
that folder. Reference SQL for the reports (DuckDB dialect, over views named
like the tables) sits beside the code as ``<report>.sql``.
"""
