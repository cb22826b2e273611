"""Streaming jobs.

Like batch jobs, each is a function ``job(spark, data_dir, output_dir, ...)``. It processes files as they are added
to its source table, persists its results and state in ``output_dir``, and returns the stored result. Called
again with the same ``output_dir``, it resumes from its checkpoint. Results do not depend on arrival order,
duplicate rows, micro-batch boundaries or restarts.
"""
