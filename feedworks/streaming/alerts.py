"""Streaming alert cool-down: per key, keep a candidate only if it comes at least the cool-down
after the last kept one.  The last kept time per key is the keyed state, so the rule holds
across micro-batches and restarts; candidates of a micro-batch are folded in time order.
Candidates must arrive in time order per key (a late candidate older than the last kept one is
suppressed)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from feedworks.operators.alerts import cooldown_times
from feedworks.shipping import ship_by_value
from feedworks.streaming.sinks import epoch_writer, read_epochs, run_available

CANDIDATE_SCHEMA = "alert_key string, ts timestamp"
OUT = "alert_key string, t bigint"


def _fold(step_us: int):
    def fold(key, pdfs, state):
        (alert_key,) = key
        last = state.get[0] if state.exists else None
        times = np.unique(np.concatenate([p["t"].to_numpy(dtype=np.int64) for p in pdfs] or
                                         [np.array([], dtype=np.int64)]))
        if last is not None:
            times = times[times > last]
        kept = cooldown_times(times, step_us, last)
        if len(kept):
            state.update((int(kept[-1]),))
        yield pd.DataFrame({"alert_key": [alert_key] * len(kept), "t": kept})
    return fold


def run_cooldown(spark: SparkSession, candidates_dir: str, out_dir: str, checkpoint: str,
                 seconds: int = 900, files_per_batch: int = 1):
    """Process all landed candidate segments and append the kept alerts to ``out_dir``."""
    cands = (spark.readStream.schema(CANDIDATE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                  .parquet(candidates_dir)
                  .select("alert_key", F.unix_micros("ts").alias("t")))
    kept = cands.groupBy("alert_key").applyInPandasWithState(
        _fold(seconds * 1_000_000), OUT, "last bigint", "append", GroupStateTimeout.NoTimeout)
    builder = kept.writeStream.outputMode("append").foreachBatch(epoch_writer(out_dir))
    return run_available(builder, checkpoint)


def cooldown_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_epochs(spark, out_dir, OUT).select("alert_key",
                                                   F.timestamp_micros("t").alias("ts"))


ship_by_value(__name__)
