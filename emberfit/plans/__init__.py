"""End-to-end batch jobs.

Every job is a function ``job(spark, data_dir, ...)`` that reads its tables from ``data_dir`` and returns a
DataFrame. Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Existing output is never overwritten.
"""
