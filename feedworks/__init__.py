"""feedworks: feed ingestion, data quality and log analytics on Spark.

Sub-packages:

* ``functions``  column expressions (cleaning, CSV splitting, dates, amounts, JSON text)
* ``sources``    readers that turn raw lines, documents, pages and logs into DataFrames
* ``operators``  DataFrame-to-DataFrame operators: validation, routing, checks, reports, alerts
* ``plans``      composite jobs: nightly load, backfill, retry, reports, monitors
* ``streaming``  Structured Streaming forms of ingestion and monitoring
* ``queries``    ready-made entry points taking ``(spark, root)`` where ``root`` holds the tables
"""

__version__ = "0.1.0"
