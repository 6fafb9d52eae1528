"""sprig: table cleaning, feature preparation, model fitting and evaluation on Spark.

Every operator takes and returns a Spark DataFrame (or a fitted MLlib model), so
the work stays distributed: rows are never collected, only model-sized values
(means, coefficients, centres) reach the Spark driver.

Subpackages:

- ``sources``    reading and writing tables (Parquet, CSV files, CSV text lines)
- ``functions``  column expressions shared by operators (missing values, hashing)
- ``operators``  reusable table and model operators
- ``plans``      the jobs over the project's tables, each a function of
                 ``(spark, tables_dir)`` and, where it writes, a command line entry
- ``streaming``  Structured Streaming jobs for uploads and scoring as data arrives
"""

__version__ = "0.1.0"
