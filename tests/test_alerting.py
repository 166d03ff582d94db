import datetime as dt

import pytest

from lodestar.plans import alerting as jobs
from lodestar.sources.tables import SCHEMAS
from tests.oracle import assert_same

NAMES = ["threshold_as_of", "threshold_flags", "hold_and_release", "threshold_alerts"]


@pytest.mark.parametrize("name", NAMES)
def test_against_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, name.upper() + "_SQL"))


def _write_case(spark, folder, n_events, threshold):
    # Made-up alert records of one word within one window, and one threshold rule.
    base = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)
    ms0 = int(base.timestamp() * 1000)
    msgs = [("alerts", 0, i, "w", f"w#&#{ms0 + i * 1000}", base + dt.timedelta(seconds=i)) for i in range(n_events)]
    spark.createDataFrame(msgs, SCHEMAS["messages"]).write.parquet(folder + "/messages.parquet")
    rules = [("threshold", "w", threshold, base - dt.timedelta(days=1)),
             ("threshold", "w", None, base - dt.timedelta(days=2))]
    spark.createDataFrame(rules, SCHEMAS["word_rules"]).write.parquet(folder + "/word_rules.parquet")


def test_five_events_threshold_three(spark, scratch):
    _write_case(spark, scratch, 5, 3)
    rows = jobs.hold_and_release(spark, scratch).orderBy("msg_offset").collect()
    assert [r.flag for r in rows] == [0, 0, 1, 2, 2]
    assert [r.released_at for r in rows[:3]] == [rows[2].event_time] * 3
    assert jobs.threshold_alerts(spark, scratch).count() == 5


def test_all_fifteen_held_rows_are_released(spark, scratch):
    _write_case(spark, scratch, 15, 15)
    out = jobs.threshold_alerts(spark, scratch)
    assert out.count() == 15
    assert out.select("emitted_at").distinct().count() == 1


def test_a_busy_window_is_counted_across_its_slices(spark, scratch):
    """A word's window of 290 seconds is numbered and searched in slices, with the threshold reached in a later one."""
    _write_case(spark, scratch, 290, 137)
    rows = jobs.hold_and_release(spark, scratch).orderBy("msg_offset").collect()
    assert [r.flag for r in rows] == [0] * 136 + [1] + [2] * 153
    assert {r.released_at for r in rows[:137]} == {rows[136].event_time}
