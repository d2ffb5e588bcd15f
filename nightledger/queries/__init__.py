"""Named queries over a data folder.

A data folder contains the six input tables as ``<name>.parquet``. Every query takes
``(spark, data_dir)`` and returns a DataFrame. Queries that wrap a job run it with a scratch output
folder and return what it wrote.
"""
