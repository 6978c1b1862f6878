"""Spark jobs that turn fixed-width hospital discharge records into clean cohorts,
statistical profiles and charge-prediction models.

Subpackages:

* ``sources``   -- reading and writing tables: fixed-width text, CSV, LibSVM, deliveries.
* ``functions`` -- column expressions shared by every job (digit checks, code tests,
  request parsing).
* ``operators`` -- DataFrame-to-DataFrame building blocks: cohort selection,
  profiling, data quality, feature encoding, modelling.
* ``plans``     -- named analyses over a folder of tables, each a function of
  ``(spark, data_dir)`` returning a DataFrame, plus the batch jobs.
* ``streaming`` -- Structured Streaming jobs that process discharge files as they arrive.
"""

__version__ = "0.1.0"
