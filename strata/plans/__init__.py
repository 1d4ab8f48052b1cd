"""Batch jobs, one module per domain.

Each job is a DataFrame transformation (``DataFrame -> DataFrame``), a query
over a folder of input tables (``(spark, base_dir) -> DataFrame``) and, where
the job produces files, a ``run_*`` entry taking input and output locations.
"""
