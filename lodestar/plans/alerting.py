"""The threshold alerting job and its stages over alert messages and threshold rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import times
from lodestar.operators import alerts
from lodestar.session import use_utc
from lodestar.sources.messages import topic_records
from lodestar.sources.tables import read_table

_RECORD = ["kafka_partition", "msg_offset"]
_ORDER = ["event_time", *_RECORD]


def parse_alerts(records: DataFrame, keep: list[str] = _RECORD) -> DataFrame:
    """word#&#millis records; missing separator, empty word or non-digit time are left out."""
    v = F.col("value")
    word = times.before_first(v, times.ALERT_SEPARATOR)
    event_time = times.parse_alert_time(times.after_first(v, times.ALERT_SEPARATOR))
    parsed = records.select(*keep, word.alias("word"), event_time.alias("event_time"),
                            (F.instr(v, times.ALERT_SEPARATOR) > 0).alias("__sep"))
    return parsed.where(F.col("__sep") & (F.col("word") != "") & F.col("event_time").isNotNull()).drop("__sep")


def _with_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    parsed = parse_alerts(topic_records(spark, tables_dir, "alerts"))
    rules = read_table(spark, tables_dir, "word_rules").where(F.col("rule") == "threshold")
    ranges = alerts.setting_ranges(rules, "word", "effective_at", "threshold")
    return alerts.attach_as_of(parsed, ranges, "word", "event_time", "threshold")


def threshold_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed alert with the threshold in force for its word at its event time."""
    return _with_thresholds(spark, tables_dir).select("kafka_partition", "msg_offset", "word", "event_time", "threshold")


def _flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.flag_by_threshold(_with_thresholds(spark, tables_dir), "word", "event_time", _ORDER)


def threshold_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flagged(spark, tables_dir).select(
        "kafka_partition", "msg_offset", "word", "event_time", "window_start", "n", "threshold", "flag")


def hold_and_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    released = alerts.released_at(_flagged(spark, tables_dir), "word", "event_time", _ORDER)
    return released.select("kafka_partition", "msg_offset", "word", "event_time", "flag", "released_at")


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alerts emitted by the hold-and-release branches."""
    out = alerts.hold_and_release(_flagged(spark, tables_dir), "word", "event_time")
    return out.select("kafka_partition", "msg_offset", "word", "event_time", "flag", "emitted_at")


_PARSED_SQL = """a AS (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM messages WHERE topic = 'alerts'),
p AS (SELECT kafka_partition, msg_offset, substr(value, 1, strpos(value, '#&#') - 1) AS word,
        substr(value, strpos(value, '#&#') + 3) AS t FROM a WHERE strpos(value, '#&#') > 0),
ev AS (SELECT kafka_partition, msg_offset, word, make_timestamp(CAST(t AS BIGINT) * 1000)::TIMESTAMPTZ AS event_time
       FROM p WHERE word <> '' AND regexp_full_match(t, '[0-9]+')),
s AS (SELECT word, effective_at, max(threshold) AS threshold FROM word_rules WHERE rule = 'threshold' GROUP BY 1, 2),
th AS (SELECT ev.*, (SELECT s.threshold FROM s WHERE s.word = ev.word AND s.effective_at <= ev.event_time
        ORDER BY s.effective_at DESC LIMIT 1) AS threshold FROM ev),
fl AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        row_number() OVER (PARTITION BY word, time_bucket(INTERVAL 5 MINUTE, event_time)
                           ORDER BY event_time, kafka_partition, msg_offset) AS n FROM th),
fg AS (SELECT *, CAST(CASE WHEN threshold IS NULL THEN NULL WHEN n < threshold THEN 0
                           WHEN n = threshold THEN 1 ELSE 2 END AS INTEGER) AS flag FROM fl),
rel AS (SELECT *, CASE WHEN flag IN (1, 2) THEN event_time WHEN flag = 0 THEN
        (SELECT min_by(b.event_time, b.n) FROM fg b WHERE b.word = fg.word AND b.window_start = fg.window_start
         AND b.flag = 1 AND b.n > fg.n) END AS released_at FROM fg)"""
THRESHOLD_AS_OF_SQL = f"WITH {_PARSED_SQL} SELECT kafka_partition, msg_offset, word, event_time, threshold FROM th"
THRESHOLD_FLAGS_SQL = f"""WITH {_PARSED_SQL} SELECT kafka_partition, msg_offset, word, event_time, window_start, n,
  threshold, flag FROM fg"""
HOLD_AND_RELEASE_SQL = f"""WITH {_PARSED_SQL} SELECT kafka_partition, msg_offset, word, event_time, flag, released_at FROM rel"""
THRESHOLD_ALERTS_SQL = f"""WITH {_PARSED_SQL} SELECT kafka_partition, msg_offset, word, event_time, flag,
  released_at AS emitted_at FROM rel WHERE released_at IS NOT NULL"""
