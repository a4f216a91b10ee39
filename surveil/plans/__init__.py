"""Batch jobs, grouped by domain.

Each module provides DataFrame-to-DataFrame transformations and jobs built on them that take
``(spark, data_dir)``. Jobs that write output also take ``output_dir``, and audited jobs take
``run_time``. A ``.sql`` file named after a job contains the equivalent DuckDB query.
"""
