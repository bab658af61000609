"""Entry points for every job and report. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` is a warehouse, or a plain directory with one `<table name>.parquet` per table. It is never
modified. Jobs run in a scratch warehouse under `spark.checkpoint.dir` that references the input
tables without copying them, so the result is a dry run of the job against those tables.
"""
