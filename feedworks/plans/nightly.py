"""The nightly run: collect waiting files, validate, quarantine, clean, load, archive, audit
and check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks.operators.routing import zone_files
from feedworks.operators.warehouse import path_exists, read_loaded, table_path
from feedworks.plans.loading import load_files, write_audit
from feedworks.plans.quality_suite import run_quality_suite
from feedworks.session import small_batches
from feedworks.specs import WAREHOUSE_TABLES


def warehouse_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame | None]:
    """The six tables of a warehouse folder; a table never written maps to None."""
    return {t: read_loaded(spark, warehouse, t) if path_exists(spark, table_path(warehouse, t)) else None
            for t in WAREHOUSE_TABLES}


def nightly_run(spark: SparkSession, lines: DataFrame, docs: DataFrame, warehouse: str,
                work: str, as_of: str, run_id: str, zone: str = "incoming") -> DataFrame:
    """Load every file waiting in ``zone`` as batch ``run_id`` with load date ``as_of``.

    A bad file never stops the others: it gets its verdict and goes to the quarantine.  After
    the load, one audit row per file is written and the quality suite runs for ``as_of``.
    Running the same ``run_id`` again replaces its batch.
    """
    with small_batches(docs.sparkSession):
        results = load_files(spark, zone_files(lines, zone), zone_files(docs, zone), warehouse, work, as_of, run_id)
    write_audit(results, work, run_id)
    run_quality_suite(warehouse_tables(spark, warehouse), as_of, run_id, work, spark)
    return results
