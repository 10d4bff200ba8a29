"""Ready-made jobs over a data folder ``root`` holding the raw tables as ``<name>.parquet``.

Every function takes ``(spark, root)`` plus keyword parameters with the usual defaults and
returns a DataFrame.  They read whole tables; nothing is sampled or capped.
"""
