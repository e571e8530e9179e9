"""Training-corpus preparation: filtering, de-duplication, tokenising, packing
and archiving of web-scale document tables.

Every operator takes DataFrames and column names; each module also has a
``run_*`` function of ``(spark, folder)`` that applies it to a whole table
stored as ``<folder>/<table>.parquet``.
"""
