import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodestar.functions import text, times
from lodestar.plans import messaging as jobs
from tests.oracle import assert_same

NAMES = ["word_tokens_space", "word_tokens_clean", "word_tokens_alpha", "batch_word_count",
         "sliding_word_counts", "windowed_word_rank", "sql_tumbling_word_count",
         "running_word_count_republish", "running_range_total", "early_fire_window_counts",
         "cumulative_day_counts", "normalize_event_times", "repair_clock_skew", "delivery_delay",
         "stamp_ingest_time", "membership_flags", "keyword_hits"]


@pytest.mark.parametrize("name", NAMES)
def test_against_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, name.upper() + "_SQL"))


def test_tokenizers_on_odd_text(spark):
    # Made-up text lines with edge spaces, tabs, dots, accents and CJK.
    rows = [("  a  b. ",), ("",), ("x\ty . z",), ("Ünï CJK漢字 abc12def",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(text.space_tokens(F.col("v")).alias("s"), text.clean_tokens(F.col("v")).alias("c"),
                    text.alpha_tokens(F.col("v")).alias("a")).collect()
    assert got[0].s == ["", "", "a", "", "b."]
    assert got[0].c == ["a", "b"]
    assert got[1].s == [""] and got[1].c == []
    assert got[2].c == ["xy", "z"]
    assert got[3].a == ["n", "cjk", "abc", "def"]
    # Joining space tokens gives back the right-trimmed value.
    assert " ".join(got[0].s) == "  a  b."


def test_elapsed_text(spark):
    df = spark.createDataFrame([(0,), (90061001,), (-1500,), (None,)], "ms long")
    got = [r[0] for r in df.select(times.elapsed_text(F.col("ms"))).collect()]
    assert got == ["", "1d 1h 1min 1s 1ms", "1s 500ms", None]


def test_log_and_alert_times(spark):
    rows = [("logs", "w|20260302 10:00:00"), ("logs", "w|20260230 10:00:00"), ("logs", "w|2026-03-02 10:00:00"),
            ("logs", "w"), ("alerts", "w#&#1000"), ("alerts", "w#&#12a"), ("alerts", "w#&#1#&#2"),
            ("alerts", None)]
    df = spark.createDataFrame(rows, "topic string, value string")
    got = [r[0] for r in df.select(times.embedded_event_time(F.col("topic"), F.col("value"))).collect()]
    assert got[0] == dt.datetime(2026, 3, 2, 10, 0) or got[0].hour == 10
    assert got[1:4] == [None, None, None]
    assert got[4] is not None and got[5:] == [None, None, None]


def test_early_fire_counts_partials(spark, scratch):
    # 25 made-up log records of one word in one window.
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [("logs", 0, i, "w", f"w|{(base + dt.timedelta(seconds=i)).strftime('%Y%m%d %H:%M:%S')}",
             base + dt.timedelta(seconds=i)) for i in range(25)]
    from lodestar.sources.tables import SCHEMAS
    spark.createDataFrame(rows, SCHEMAS["messages"]).write.parquet(scratch + "/messages.parquet")
    got = sorted((r.final, r.total) for r in jobs.early_fire_window_counts(spark, scratch).collect())
    assert got == [(False, 10), (False, 20), (True, 25)]
