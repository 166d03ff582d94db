
from pyspark.sql import functions as F

from lodestar.plans import alerting, messaging
from lodestar.streaming import stateful
from lodestar.streaming.runner import run_to_end


def _run(stream_df, out, ckpt):
    q = (stream_df.writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    run_to_end(q)


def test_stream_alerts_equal_batch_for_closed_windows(spark, sf001, scratch):
    alerts = alerting._with_thresholds(spark, sf001).select(
        "kafka_partition", "msg_offset", "word", "event_time", "threshold")
    bounds = alerts.agg(F.min("event_time"), F.max("event_time")).first()
    lo, hi = bounds[0], bounds[1]
    # Land the alerts in four time-ordered files, written one after another.
    step = (hi - lo) / 4
    for k in range(4):
        a, b = lo + step * k, lo + step * (k + 1)
        part = alerts.where((F.col("event_time") >= a) & ((F.col("event_time") < b) if k < 3 else F.lit(True)))
        part.coalesce(1).write.mode("append").parquet(scratch + "/in")
    schema = "kafka_partition int, msg_offset bigint, word string, event_time timestamp, threshold int"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(scratch + "/in")
    _run(stateful.hold_and_release_stream(stream), scratch + "/out", scratch + "/ckpt")
    got = spark.read.schema(stateful.ALERT_OUTPUT).parquet(scratch + "/out")
    want = alerting.hold_and_release(spark, sf001)
    closed = F.window("event_time", "5 minutes").end <= F.lit(hi)
    cols = ["kafka_partition", "msg_offset", "word", "event_time", "flag", "released_at"]
    g, w = got.where(closed).select(cols), want.where(closed).select(cols)
    assert w.count() > 0
    assert g.exceptAll(w).count() == 0 and w.exceptAll(g).count() == 0


def test_stream_running_count_single_batch_equals_batch(spark, sf001, scratch):
    toks = messaging.word_tokens_space(spark, sf001)
    lines = messaging._lines(spark, sf001).select("kafka_partition", "msg_offset", "produced_at")
    rows = toks.join(lines, ["kafka_partition", "msg_offset"])
    rows.write.parquet(scratch + "/in")
    stream = spark.readStream.schema(rows.schema).parquet(scratch + "/in")
    counted = stateful.running_count_stream(stream, "word", ["produced_at", "kafka_partition", "msg_offset", "pos"])
    _run(counted, scratch + "/out", scratch + "/ckpt")
    got = spark.read.parquet(scratch + "/out").select("kafka_partition", "msg_offset", "pos", "word", "n")
    want = messaging.running_word_count_republish(spark, sf001).select("kafka_partition", "msg_offset", "pos", "word", "n")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_flag_window_unit():
    t0 = 1_000_000
    out = stateful.flag_window([0] * 5, [1, 2, 3, 4, 5], [t0 + i for i in range(5)], [3] * 5)
    assert list(out["flag"]) == [0, 0, 1, 2, 2]
    assert list(out["released"]) == [t0 + 2, t0 + 2, t0 + 2, t0 + 3, t0 + 4]
