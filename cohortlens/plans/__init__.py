"""Batch jobs. Each takes a SparkSession and a source and returns its result as a DataFrame.

The source is a directory of Parquet tables or a ``Locations``. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module lists its jobs in ``JOBS``, which is used to build the CLI.
"""
