"""Properties over generated text: cleaning is idempotent, splitting round-trips, results do not
depend on the partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedworks.functions import amounts, dates, text
from feedworks.operators import quality

PIECES = list("ab 1/-,.()$€\t\"") + ["N/A", "null", "é", "青", "12", "2024", "555"]
CELL = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@SETTINGS
@given(values=st.lists(CELL, min_size=1, max_size=30))
def test_cleaning_steps_are_idempotent(spark, values):
    for fn in (text.trim_ws, text.nullify_tokens, text.normalize_phone, dates.normalize_us_date,
               dates.parse_date_multi, amounts.strip_currency, amounts.strip_thousands,
               text.transliterate_ascii):
        once = apply(spark, values, fn)
        assert apply(spark, once, fn) == once, fn.__name__


@SETTINGS
@given(keys=st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "A", "a "])),
                     min_size=1, max_size=60),
       parts=st.integers(min_value=1, max_value=7))
def test_checks_do_not_depend_on_partitioning(spark, keys, parts):
    d = dt.date(2024, 3, 31)
    df = spark.createDataFrame([(d, k) for k in keys], "_load_date date, order_id string")
    base = quality.check_duplicates(df, d, "order_id").collect()
    spread = quality.check_duplicates(df.repartition(parts), d, "order_id").collect()
    assert base == spread
    nr = quality.check_null_rate(df.repartition(parts), d, {"order_id": 0}).collect()
    assert nr == quality.check_null_rate(df, d, {"order_id": 0}).collect()
