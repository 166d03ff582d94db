"""Live jobs: against SQL over the whole table, and the same over many micro-batches in any order."""

import collections
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.operators.graph import influence
from lodestar.plans import cells, documents, graphs, live
from lodestar.sources.tables import read_table
from lodestar.streaming import stateful
from tests.oracle import assert_same

STREAMS = ["keyword_hits_stream", "live_word_ranking", "live_daily_users", "live_login_rules"]


def split_tables(spark, tables, out, *names):
    """The tables as folders of four part files each, their rows in no order of time."""
    for name in names:
        read_table(spark, tables, name).repartition(4).write.parquet(f"{out}/{name}.parquet")


@pytest.mark.parametrize("name", STREAMS)
def test_results_do_not_depend_on_batches(spark, sf0001, scratch, name):
    split_tables(spark, sf0001, scratch, "messages", "word_rules", "logins")
    assert_same(getattr(live, name)(spark, scratch, max_files=1), sf0001, getattr(live, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", [
    (cells, "member_history"), (documents, "keyword_document_search")])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_against_sql(spark, data_root, module, name, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    assert_same(getattr(module, name)(spark, tables), tables, getattr(module, name.upper() + "_SQL"))


def test_a_match_over_a_slice_border_is_found_once(spark, scratch):
    # Made-up logins: three failures of one user around six o'clock, two of them in the same second.
    rows = [(1, "2026-03-02 05:59:59.800"), (2, "2026-03-02 06:00:00.100"), (3, "2026-03-02 06:00:02.000")]
    logins = spark.createDataFrame(rows, "login_id long, at string").select(
        "login_id", F.lit(7).cast("long").alias("user_id"), F.lit("::1").alias("ip"), F.lit(" Fail").alias("login_type"),
        F.to_timestamp("at").alias("login_at"))
    logins.write.parquet(f"{scratch}/logins.parquet")
    found = live.live_login_rules(spark, scratch).collect()
    assert sorted((r.match_id, r.step, r.login_id) for r in found) == [(2, "begin", 1), (2, "next", 2)]


def expected_alerts(spark, tables):
    """Alerts by (word, window) and the threshold, where all of a group have the same."""
    from lodestar.operators import alerts
    from lodestar.plans.alerting import parse_alerts
    rules = read_table(spark, tables, "word_rules").where("rule = 'threshold'")
    feed = parse_alerts(read_table(spark, tables, "alert_feed").dropDuplicates(["feed_offset"]), ["feed_offset"])
    ranges = alerts.setting_ranges(rules, "word", "effective_at", "threshold")
    groups = collections.defaultdict(list)
    for r in alerts.attach_as_of(feed, ranges, "word", "event_time", "threshold").withColumn(
            "w", F.window("event_time", "5 minutes").start).collect():
        groups[r.word, r.w].append((r.feed_offset, r.threshold))
    return {k: (len(v), v[0][1]) for k, v in groups.items() if len({t for _, t in v}) == 1}


def test_alerts_are_held_across_batches_and_restarts(spark, sf001, scratch):
    feed = read_table(spark, sf001, "alert_feed")
    spark.read.parquet(f"{sf001}/word_rules.parquet").write.parquet(f"{scratch}/word_rules.parquet")
    cuts = feed.approxQuantile("feed_offset", [0.25, 0.5, 0.75], 0)
    root = f"{scratch}/work"
    for low, high in zip([-1, *cuts], [*cuts, 1 << 60]):  # each part arrives after the stream has stopped
        feed.where((F.col("feed_offset") > low) & (F.col("feed_offset") <= high)).coalesce(1).write.mode("append").parquet(
            f"{scratch}/alert_feed.parquet")
        found = live.streaming_threshold_alerts(spark, scratch, root=root)
    flags = collections.defaultdict(list)
    rows = found.collect()
    assert len({r.feed_offset for r in rows}) == len(rows)
    for r in rows:
        flags[r.word, r.window_start].append(r.flag)
    released = 0
    for group, (n, threshold) in expected_alerts(spark, sf001).items():
        want = [0] * (threshold - 1) + [1] + [2] * (n - threshold) if threshold and 0 < threshold <= n else [2] * n if threshold == 0 else []
        if threshold is None or threshold >= 0:
            assert sorted(flags[group]) == want, group
        released += len(want)
    assert released > 100


def test_words_of_a_window_share_their_state(spark, scratch):
    # Made-up alerts: three of each of 40 words in one window, the second of which reaches the threshold.
    rows = [(3 * i + k, f"w{i}") for i in range(40) for k in range(3)]
    at = F.timestamp_seconds(F.lit(1772409600) + F.col("feed_offset") % 3)
    spark.createDataFrame(rows, "feed_offset long, word string").select(
        "feed_offset", "word", at.alias("arrived_at"), at.alias("event_time"), F.lit(2).alias("threshold")).write.parquet(f"{scratch}/in")
    feed = spark.readStream.schema(spark.read.parquet(f"{scratch}/in").schema).parquet(f"{scratch}/in")
    query = (stateful.release_alerts(feed).writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    held = [o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"] if "dedup" not in o["operatorName"].lower()]
    assert 0 < max(held) <= stateful.PARTS
    found = {(r.feed_offset, r.word, r.flag) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert found == {(offset, word, offset % 3) for offset, word in rows}


def test_influence_solves_its_equations(spark, sf0001):
    links = read_table(spark, sf0001, "links")
    edges = {(r.src, r.dst) for r in links.collect() if r.src != r.dst}
    ids = sorted({v for e in edges for v in e})
    at = {v: i for i, v in enumerate(ids)}
    out = collections.Counter(a for a, _ in edges)
    system = np.eye(len(ids))
    for a, b in edges:
        system[at[b], at[a]] -= 0.85 / out[a]
    exact = dict(zip(ids, np.linalg.solve(system, np.full(len(ids), 0.15))))
    got = graphs.person_influence(spark, sf0001).collect()
    assert len(got) == read_table(spark, sf0001, "people").count()
    for r in got:
        assert r.influence == pytest.approx(exact.get(r.person_id, 0.15), rel=1e-3)


def test_influence_without_links(spark):
    assert influence(spark.createDataFrame([(1, 1)], "src long, dst long")).count() == 0


def test_early_totals_match_whole_windows(spark, sf0001, scratch):
    """In one batch, and as files in order of arrival, each a micro-batch of its own."""
    assert_same(live.live_early_totals(spark, sf0001), sf0001, live.LIVE_EARLY_TOTALS_SQL)
    feed = read_table(spark, sf0001, "alert_feed")
    hours = F.floor(F.unix_seconds("arrived_at") / (42 * 3600))
    for part in sorted(r[0] for r in feed.select(hours).distinct().collect()):
        feed.where(hours == part).coalesce(1).write.mode("append").parquet(f"{scratch}/alert_feed.parquet")
    assert_same(live.live_early_totals(spark, scratch, max_files=1), sf0001, live.LIVE_EARLY_TOTALS_SQL)
