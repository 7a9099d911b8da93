"""End-to-end jobs over stored tables.

Each job function that takes ``(spark, tables_dir)`` reads the stored tables
``<tables_dir>/<name>.parquet`` and returns its result as a DataFrame; jobs
that store results write them under a fresh folder of the shared folder named
by ``spark.checkpoint.dir`` and return what they read back.
"""
