"""Predefined queries over a data directory, each a function ``(spark, sf_dir) -> DataFrame``.

``sf_dir`` contains the Parquet tables described in ``kindred.sources.tables``. Queries write intermediate
output to a new directory under ``spark.checkpoint.dir``; call the jobs directly to choose the output path.
Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query gives the DuckDB equivalent.
"""
