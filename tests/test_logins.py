import datetime as dt

import pytest

from lodestar.plans import logins as jobs
from lodestar.sources.tables import SCHEMAS
from tests.oracle import assert_same

NAMES = ["login_failure_alerts", "consecutive_failures_by_user", "rule_pattern_alerts", "tag_run_day"]


@pytest.mark.parametrize("name", NAMES)
def test_against_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, name.upper() + "_SQL"))


def test_three_failures_give_two_matches(spark, scratch):
    # Made-up logins: three failures by one user 100 ms apart, then a success by another.
    t0 = dt.datetime(2026, 3, 2, 10, 0, 59, 850000, tzinfo=dt.timezone.utc)
    rows = [(1, 7, "1.1.1.1", "fail", t0), (2, 7, "1.1.1.1", " FAIL ", t0 + dt.timedelta(milliseconds=100)),
            (3, 7, "1.1.1.1", "fail", t0 + dt.timedelta(milliseconds=200)),
            (4, 8, "2.2.2.2", "success", t0 + dt.timedelta(milliseconds=300)),
            (4, 8, "2.2.2.2", "success", t0 + dt.timedelta(milliseconds=300))]
    spark.createDataFrame(rows, SCHEMAS["logins"]).write.parquet(scratch + "/logins.parquet")
    got = sorted((r.first_login_id, r.login_id) for r in jobs.login_failure_alerts(spark, scratch).collect())
    assert got == [(1, 2), (2, 3)]
    got = sorted((r.first_login_id, r.login_id) for r in jobs.consecutive_failures_by_user(spark, scratch).collect())
    assert got == [(1, 2), (2, 3)]
    steps = sorted((r.match_id, r.step, r.login_id) for r in jobs.rule_pattern_alerts(spark, scratch).collect())
    assert steps == [(2, "begin", 1), (2, "next", 2), (3, "begin", 2), (3, "next", 3)]


def test_pairs_across_bucket_boundary_and_gaps(spark, scratch):
    # Made-up failures straddling a minute boundary; the gap of exactly 1 s does not match.
    t0 = dt.datetime(2026, 3, 2, 10, 0, 59, 900000, tzinfo=dt.timezone.utc)
    rows = [(1, 1, None, "fail", t0), (2, 2, None, "fail", t0 + dt.timedelta(milliseconds=200)),
            (3, 1, None, "fail", t0 + dt.timedelta(milliseconds=1200)), (4, 1, None, None, t0 + dt.timedelta(seconds=5))]
    spark.createDataFrame(rows, SCHEMAS["logins"]).write.parquet(scratch + "/logins.parquet")
    assert sorted(r.login_id for r in jobs.login_failure_alerts(spark, scratch).collect()) == [2]
    assert [r.login_id for r in jobs.consecutive_failures_by_user(spark, scratch).collect()] == []
