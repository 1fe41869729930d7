"""Jobs: the extract, transform and load runs, reports and audits as Spark plans.

Each job function takes ``(spark, folder)``: ``folder`` holds the input tables as
``<name>.parquet`` (the object listing, the feed as read, the warehouse snapshot,
the load ledger and the column contract). Jobs that append write into a fresh run
folder below ``spark.checkpoint.dir`` and never modify their inputs.
"""
