"""Batch jobs that read inputs from a data directory, apply operators and write any outputs.

A job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that classify rows also
take a ``policy``. Jobs that write output also take a ``warehouse_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
