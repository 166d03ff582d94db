import datetime as dt

from pyspark.sql import functions as F

from lodestar.plans import logins as login_jobs
from lodestar.plans import messaging
from lodestar.sources.tables import SCHEMAS, read_table
from lodestar.streaming import keywords, stateful
from lodestar.streaming.runner import run_to_end
from lodestar.streaming.topics import publish, read_topic


def test_keywords_are_reread_each_batch(spark, scratch):
    # Made-up text records in two files and a keyword list that grows between batches.
    t = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    rec = [("lines", 0, i, None, "alpha beta", t) for i in range(3)]
    spark.createDataFrame(rec[:2], SCHEMAS["messages"]).coalesce(1).write.parquet(scratch + "/in")
    kw_path = scratch + "/kw"
    spark.createDataFrame([("alp", t - dt.timedelta(days=1))], "keyword string, since timestamp").write.parquet(kw_path)
    stream = spark.readStream.schema(SCHEMAS["messages"]).option("maxFilesPerTrigger", 1).parquet(scratch + "/in")
    load = lambda: spark.read.parquet(kw_path)
    keywords.run_keyword_hits(stream, load, scratch + "/out", scratch + "/ckpt", ["kafka_partition", "msg_offset"])
    spark.createDataFrame([("eta", t - dt.timedelta(days=1))], "keyword string, since timestamp").write.mode(
        "append").parquet(kw_path)
    spark.createDataFrame(rec[2:], SCHEMAS["messages"]).coalesce(1).write.mode("append").parquet(scratch + "/in")
    stream = spark.readStream.schema(SCHEMAS["messages"]).option("maxFilesPerTrigger", 1).parquet(scratch + "/in")
    keywords.run_keyword_hits(stream, load, scratch + "/out", scratch + "/ckpt", ["kafka_partition", "msg_offset"])
    got = sorted((r.msg_offset, r.keyword) for r in spark.read.parquet(scratch + "/out").collect())
    assert got == [(0, "alp"), (1, "alp"), (2, "alp"), (2, "eta")]


def test_republish_writes_text_values(spark, sf0001, scratch):
    toks = messaging.word_tokens_space(spark, sf0001)
    lines = messaging._lines(spark, sf0001).select("kafka_partition", "msg_offset", "produced_at")
    toks.join(lines, ["kafka_partition", "msg_offset"]).write.parquet(scratch + "/in")
    stream = spark.readStream.schema(spark.read.parquet(scratch + "/in").schema).parquet(scratch + "/in")
    counted = stateful.running_count_stream(stream, "word", ["produced_at", "kafka_partition", "msg_offset", "pos"])
    counted = counted.withColumn("value", F.concat("word", F.lit(" --> "), F.col("n").cast("string")))
    stateful.run_republish(counted, "value", scratch + "/topic", scratch + "/ckpt")
    got = sorted(r.value for r in spark.read.text(scratch + "/topic").collect())
    want = sorted(r.value for r in messaging.running_word_count_republish(spark, sf0001).collect())
    assert got == want


def test_failure_stream_matches_batch(spark, sf001, scratch):
    logins = read_table(spark, sf001, "logins")
    logins.orderBy("login_at").coalesce(1).write.parquet(scratch + "/in")
    stream = spark.readStream.schema(SCHEMAS["logins"]).parquet(scratch + "/in")
    pairs = stateful.consecutive_failures_stream(stream, login_jobs.is_failure(F.col("login_type")), delay="0 seconds")
    q = (pairs.writeStream.outputMode("append").format("parquet").option("path", scratch + "/out")
         .option("checkpointLocation", scratch + "/ckpt").trigger(availableNow=True).start())
    run_to_end(q)
    got = spark.read.schema(stateful.PAIR_OUTPUT).parquet(scratch + "/out")
    want = login_jobs.consecutive_failures_by_user(spark, sf001)
    last = logins.agg(F.max("login_at")).first()[0]
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0
    assert want.where(F.col("login_at") < F.lit(last)).exceptAll(got).count() == 0


def test_a_batch_published_again_adds_nothing(spark, scratch):
    batches = [[(f"k{i % 7}", f"m{i}", i) for i in range(60)], [(f"k{i % 9}", f"m{i}", i) for i in range(60, 100)]]
    for n in (0, 1, 1):
        rows = spark.createDataFrame(batches[n], "word string, text string, at long")
        publish(rows, scratch + "/topic", n, "word", "text", ["at"], F.floor(F.col("at") / 10), partitions=3)
    found = {}
    for r in read_topic(spark, scratch + "/topic").orderBy("msg_offset").collect():
        found.setdefault(r.kafka_partition, []).append((r.msg_offset, r.msg_key, int(r.value[1:])))
    assert sum(map(len, found.values())) == 100
    for messages in found.values():
        assert [m[0] for m in messages] == list(range(len(messages)))
        assert [m[2] for m in messages] == sorted(m[2] for m in messages)
    keys = [{m[1] for m in messages} for messages in found.values()]
    assert len(set().union(*keys)) == sum(map(len, keys))
