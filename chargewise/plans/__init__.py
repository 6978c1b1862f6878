"""Named analyses and jobs over a folder of discharge tables.

Each analysis is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily; the batch jobs
in :mod:`chargewise.plans.jobs` take explicit source and output paths.
"""
