"""What the loads hand to Python workers, on made-up rows."""

from __future__ import annotations

from feedworks.operators.alerts import channel_table
from feedworks.plans import nightly
from feedworks.plans.quarantine import quarantined
from feedworks.session import small_batches, small_table
from feedworks.streaming import ingest

BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_tables_start_no_python_workers(spark, tmp_dir):
    rows = small_table(spark, [("a", 1), (None, 2)], "name string, n bigint")
    assert rows.dtypes == [("name", "string"), ("n", "bigint")]
    assert [tuple(r) for r in rows.collect()] == [("a", 1), (None, 2)]
    assert quarantined(spark, tmp_dir).count() == 0
    for df in (rows, quarantined(spark, tmp_dir), channel_table(spark)):
        assert "RDD" not in plan(df)


def test_batches_are_small_within_a_load_only(spark):
    texts = spark.range(12).coalesce(1).selectExpr("repeat('x', 1000000) AS text")

    def sizes():
        def run(batches):
            import pyarrow as pa
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})
        return [r["n"] for r in texts.mapInArrow(run, "n long").collect()]

    before = spark.conf.get(BATCH)
    with small_batches(spark):
        assert sum(sizes()) == 12 and max(sizes()) < 4
    assert spark.conf.get(BATCH) == before and max(sizes()) == 12


def test_loads_use_small_batches(spark, tmp_dir, monkeypatch):
    seen = []

    def load(spark, lines, docs, *rest):
        seen.append(docs.sparkSession.conf.get(BATCH))
        return small_table(spark, [], "source_file string, table_name string, status string, n_rows bigint")

    lines = small_table(spark, [], ingest.LINES_SCHEMA)
    docs = small_table(spark, [], ingest.DOCS_SCHEMA)
    monkeypatch.setattr(nightly, "load_files", load)
    monkeypatch.setattr(nightly, "run_quality_suite", lambda *rest: None)
    nightly.nightly_run(spark, lines, docs, f"{tmp_dir}/wh", f"{tmp_dir}/work", "2024-03-31", "A")
    monkeypatch.setattr(ingest, "load_files", load)
    ingest.ingest_batch(spark, lines.join(docs, "file_path"), f"{tmp_dir}/wh", f"{tmp_dir}/work", "2024-03-31", "B")
    assert len(seen) == 2 and spark.conf.get(BATCH) not in seen
