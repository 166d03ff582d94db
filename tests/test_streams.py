import datetime as dt

import os

import pytest
from pyspark.sql import functions as F

from lodestar.operators.changes import current_rows, latest_changes
from lodestar.plans import graphs, streams
from lodestar.sources.messages import distinct_records
from lodestar.sources.tables import SCHEMAS, read_table
from lodestar.streaming import changes, word_counts as wc
from lodestar.streaming.offsets import run_along_offsets, starting_offsets
from lodestar.streaming.runner import write_batch
from tests.oracle import assert_same, duck

NAMES = ["blacklist_word_count", "log_lines_to_table", "change_capture_apply", "snapshot_word_count",
         "warehouse_load"]


@pytest.mark.parametrize("name", NAMES)
def test_against_sql(spark, sf001, name):
    assert_same(getattr(streams, name)(spark, sf001), sf001, getattr(streams, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["person_components", "co_rated_movie_components"])
def test_components_against_sql(spark, sf001, name):
    assert_same(getattr(graphs, name)(spark, sf001), sf001, getattr(graphs, name.upper() + "_SQL"))


def test_batches_along_offsets_and_a_later_run(spark, sf001, scratch):
    msgs = read_table(spark, sf001, "messages").where(F.col("topic") == "lines")
    middle = msgs.agg(F.max("msg_offset")).first()[0] // 2
    runs = [msgs.where(F.col("msg_offset") < middle), msgs, msgs]  # the bus grows, then stays as it is
    for seen in runs:
        wc.run_batch_word_count(seen, scratch, limit=middle // 2 + 1)
    counts = spark.read.parquet(scratch + "/counts")
    assert sorted(r[0] for r in counts.select("batch_id").distinct().collect()) == list(range(4))
    words = distinct_records(msgs).where(F.col("value").isNotNull()).select(
        F.explode(F.split(F.rtrim("value"), " ", -1)).alias("word")).groupBy("word").count()
    total = counts.groupBy("word").agg(F.sum("num").alias("count"))
    assert total.exceptAll(words).isEmpty() and words.exceptAll(total).isEmpty()
    by_part = {}
    for r in spark.read.parquet(scratch + "/ledger").collect():
        by_part.setdefault(r.kafka_partition, []).append((r.from_offset, r.until_offset))
    for r in distinct_records(msgs).select("kafka_partition", "msg_offset").collect():
        assert sum(lo <= r.msg_offset < hi for lo, hi in by_part[r.kafka_partition]) == 1


def test_a_broken_batch_is_replaced(spark, scratch):
    """Made-up records with gaps and redeliveries; the second batch fails after it has written."""
    rows = [("lines", p, o, None, f"w{o}", None) for p in (0, 3) for o in (5, 6, 7, 7, 20, 21, 30) if p or o < 20]
    msgs = spark.createDataFrame(rows, SCHEMAS["messages"])
    fail = [1]

    def each(records, batch_id):
        write_batch(records.select("kafka_partition", "msg_offset"), scratch + "/out", batch_id)
        if batch_id in fail:
            fail.clear()
            raise RuntimeError("lost")

    with pytest.raises(Exception, match="lost"):
        run_along_offsets(msgs, each, scratch, limit=10)
    assert spark.read.parquet(scratch + "/ledger").select("batch_id").distinct().count() == 1
    run_along_offsets(msgs, each, scratch, limit=10)
    got = sorted((r.kafka_partition, r.msg_offset) for r in spark.read.parquet(scratch + "/out").collect())
    assert got == sorted({(p, o) for _, p, o, *_ in rows})


def test_ledger_feeds_starting_offsets(spark):
    ledger = spark.createDataFrame([("lines", 0, 0, 10, 0), ("lines", 0, 10, 25, 1), ("lines", 3, 0, 4, 1)],
                                   "topic string, kafka_partition int, from_offset long, until_offset long, batch_id long")
    assert starting_offsets(ledger) in ('{"lines": {"0": 25, "3": 4}}', '{"lines": {"3": 4, "0": 25}}')


def test_change_capture_is_order_independent(spark, sf001, scratch):
    changes_df = read_table(spark, sf001, "row_changes")
    landing = scratch + "/changes"
    changes_df.orderBy(F.rand(3)).repartition(5).write.parquet(landing)
    stream = spark.readStream.schema(changes_df.schema).option("maxFilesPerTrigger", 2).parquet(landing)
    changes.run_change_capture(stream, scratch + "/members", ["id"], "seq", scratch + "/ckpt")
    got = changes.current_table(spark, scratch + "/members", changes_df.schema)
    want = current_rows(latest_changes(changes_df.dropDuplicates(["seq"]), ["id"], "seq"))
    cols = ["id", "name", "age", "seq", "changed_at"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0


def test_change_capture_rewrites_only_touched_parts(spark, scratch):
    schema = "id long, name string, op string, seq long"
    batches = [[(i, "first", "insert", i) for i in range(200)], [(7, "second", "update", 300)], [(7, "late", "update", 55), (8, None, "delete", 301)]]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(scratch + "/log")
        stream = spark.readStream.schema(schema).parquet(scratch + "/log")
        changes.run_change_capture(stream, scratch + "/members", ["id"], "seq", scratch + "/ckpt")
        written = [f for f in os.listdir(f"{scratch}/members/version={n + 1}") if f.startswith("part=")]
        assert len(written) == 16 if n == 0 else 0 < len(written) <= len(rows)
    got = {r.id: r.name for r in changes.current_table(spark, scratch + "/members", schema).collect()}
    assert got == {i: "second" if i == 7 else "first" for i in range(200) if i != 8}


def test_sliding_message_counts_within_allowed_error(spark, sf001):
    emitted = streams.sliding_message_counts(spark, sf001).collect()
    got = {(r.window_start, r.msg_key): r.num for r in emitted}
    _, rows = duck(sf001, """WITH m AS (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM messages WHERE msg_key IS NOT NULL),
        w AS (SELECT msg_key, time_bucket(INTERVAL 5 SECOND, produced_at) AS s FROM m
              UNION ALL SELECT msg_key, time_bucket(INTERVAL 5 SECOND, produced_at) - INTERVAL 5 SECOND FROM m)
        SELECT s, msg_key, count(*), (SELECT max(produced_at) FROM m) FROM w GROUP BY s, msg_key""")
    for s, key, num, last in rows:
        s = s.astimezone(dt.timezone.utc).replace(tzinfo=None)
        end_ok = s + dt.timedelta(seconds=10) <= last.astimezone(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
        if end_ok:
            assert got.get((s, key)) == num
    assert len(emitted) == len(got), "a window came twice"


def test_trailing_counts_cover_three_batches(spark, sf001):
    out = streams.trailing_batch_counts(spark, sf001, interval_s=3600, n=3)
    lines = distinct_records(read_table(spark, sf001, "messages").where("topic = 'lines' and value is not null"))
    one = lines.select(F.floor(F.unix_seconds("produced_at") / 3600).alias("b"),
                       F.explode(F.split(F.rtrim("value"), " ", -1)).alias("word"))
    rows = one.groupBy("b", "word").count().collect()
    per = {}
    for r in rows:
        per[(r.b, r.word)] = r["count"]
    batches = {b for b, _ in per}
    some = sorted(batches)[5]
    expect = {}
    for (b, w), c in per.items():
        if some - 2 <= b <= some:
            expect[w] = expect.get(w, 0) + c
    got = {r.word: r.num for r in out.where(F.col("batch_id") == some).collect()}
    assert got == expect


def test_trailing_counts_skip_intervals_without_records(spark, tmp_path):
    # Made-up messages: the second and third interval are empty.
    rows = [("lines", 0, i, None, word, dt.datetime(2026, 3, 2, 0, 0, second))
            for i, (word, second) in enumerate([("a", 1), ("a", 31), ("b", 41), ("c", 51)])]
    spark.createDataFrame(rows, SCHEMAS["messages"]).write.parquet(f"{tmp_path}/messages.parquet")
    out = streams.trailing_batch_counts(spark, str(tmp_path)).collect()
    ids = sorted({r.batch_id for r in out})
    assert [{r.word: r.num for r in out if r.batch_id == i} for i in ids] == [
        {"a": 1}, {"a": 2}, {"a": 2, "b": 1}, {"a": 1, "b": 1, "c": 1}]


def test_stream_reads_a_table_of_several_files(spark, sf0001, tmp_path):
    whole = read_table(spark, sf0001, "messages")
    whole.repartition(3).write.parquet(f"{tmp_path}/messages.parquet")
    read_table(spark, sf0001, "word_rules").write.parquet(f"{tmp_path}/word_rules.parquet")
    one, several = (streams.sliding_message_counts(spark, d) for d in (sf0001, str(tmp_path)))
    assert several.count() == one.count() > 0
    assert several.exceptAll(one).isEmpty()
