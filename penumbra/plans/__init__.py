"""Predefined analyses of a data directory, each a function of ``(spark, data_dir)``.

A plan selects the tables, centers and settings, calls the operators, and returns a flat DataFrame.
Plans that also write output take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a matching ``*_sql`` module with DuckDB reference queries
derived directly from the formulas; the tests compare the two.
"""
