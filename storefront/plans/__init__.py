"""Multi-step jobs that write tables or files. All can be safely interrupted and rerun.

If ``output_dir`` is omitted, a ``run_`` function writes to a new directory under
``spark.checkpoint.dir``. Reuse the same ``output_dir`` to resume a job or process new input.
"""
