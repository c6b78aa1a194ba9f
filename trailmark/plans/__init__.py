"""Report and job entry points.

Each ``*_query(spark, data_dir)`` function reads the tables it needs from
``data_dir`` (one Parquet table per name) and returns the report as a
DataFrame; the DataFrame-level functions beside them take tables and
parameters and can be reused on any source.
"""
