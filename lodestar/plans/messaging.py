"""Jobs over the message bus: tokens, word counts, windows, running counts and event times.

Records are de-duplicated by (topic, kafka_partition, msg_offset) before any counting.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions import times
from lodestar.operators import lookup, sequences, words
from lodestar.session import stored, use_utc, work_dir
from lodestar.sources.messages import read_messages, topic_records
from lodestar.sources.tables import read_table
from lodestar.streaming.topics import publish

_RECORD = ["kafka_partition", "msg_offset"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return topic_records(spark, tables_dir, "lines").where(F.col("value").isNotNull())


def parse_logs(records: DataFrame) -> DataFrame:
    """word = text before the first '|' (whole value if none); event_time from the second field."""
    return records.select(
        *[c for c in records.columns],
        times.before_first(F.col("value"), times.LOG_SEPARATOR).alias("word"),
        times.parse_log_time(times.log_time_field(F.col("value"))).alias("event_time"))


def _log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed logs with a non-empty word and a valid event time."""
    use_utc(spark)
    logs = parse_logs(topic_records(spark, tables_dir, "logs"))
    return logs.where((F.col("word") != "") & F.col("event_time").isNotNull())


# --- tokens and counts -------------------------------------------------------------------------

def word_tokens_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.explode_words(_lines(spark, tables_dir), "value", "space", _RECORD).select(*_RECORD, "pos", "word")


def word_tokens_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.explode_words(_lines(spark, tables_dir), "value", "clean", _RECORD).select(*_RECORD, "pos", "word")


def word_tokens_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.explode_words(_lines(spark, tables_dir), "value", "alpha", _RECORD).select(*_RECORD, "pos", "word")


def batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-separated word over all text records."""
    return words.word_count(words.explode_words(_lines(spark, tables_dir), "value", "space", []))


def _windowed_counts(tokens: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    win = F.window("produced_at", size, slide) if slide else F.window("produced_at", size)
    counts = tokens.groupBy(win.alias("w"), "word").agg(F.count(F.lit(1)).alias("num"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "num")


def sliding_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts in 40-second windows sliding every 20 seconds; no zero rows."""
    toks = words.explode_words(_lines(spark, tables_dir), "value", "space", ["produced_at"])
    return _windowed_counts(toks, "40 seconds", "20 seconds")


def windowed_word_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased a-z words counted per 5-second window and ranked by count, then word."""
    toks = words.explode_words(_lines(spark, tables_dir), "value", "alpha", ["produced_at"])
    counts = _windowed_counts(toks, "5 seconds")
    return words.rank_in_window(counts, ["window_start"]).select(
        "window_start", "window_end", "word", "num", "rank")


def sql_tumbling_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts of cleaned tokens, written as a SQL tumbling-window query."""
    toks = words.explode_words(_lines(spark, tables_dir), "value", "clean", ["produced_at"])
    view = f"lodestar_clean_tokens_{uuid.uuid4().hex[:8]}"
    toks.createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT window.start AS window_start, window.end AS window_end, word, count(*) AS num
        FROM {view} GROUP BY window(produced_at, '1 minute'), word""")


def running_word_count_republish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word occurrence with the word's running count so far, formatted as 'word --> n' and published to a topic.

    The topic is a table in a new work folder; the counts that it was published from are returned.
    """
    toks = words.explode_words(_lines(spark, tables_dir), "value", "space", [*_RECORD, "produced_at"])
    order = ["produced_at", "kafka_partition", "msg_offset", "pos"]
    counted = sequences.running_count(
        toks, ["word"], order, F.date_trunc("hour", "produced_at"), out="n")
    text_of = F.concat(F.col("word"), F.lit(" --> "), F.col("n").cast("string"))
    counts = stored(counted.select(*_RECORD, "produced_at", "pos", "word", "n", text_of.alias("value")), "running-counts")
    publish(counts, work_dir(spark, "running-counts-topic"), 0, "word", "value", order, F.date_trunc("minute", "produced_at"))
    return counts.drop("produced_at")


def running_range_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, records at or before each record's event time; equal times share a value."""
    logs = _log_events(spark, tables_dir)
    counted = sequences.running_count(logs, ["word"], ["event_time"], F.date_trunc("hour", "event_time"),
                                      out="running_total", ties_share=True)
    return counted.select(*_RECORD, "word", "event_time", "running_total")


def early_fire_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute counts per word: a partial total at every 10th record and a final total."""
    logs = _log_events(spark, tables_dir)
    counts = logs.groupBy("word", F.window("event_time", "5 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("c"))
    partial = F.when(F.col("c") >= 10, F.sequence(F.lit(10), F.col("c") - F.col("c") % 10, F.lit(10))).otherwise(
        F.array().cast("array<bigint>"))
    fires = F.concat(
        F.transform(partial, lambda t: F.struct(F.lit(False).alias("final"), t.cast("bigint").alias("total"))),
        F.array(F.struct(F.lit(True).alias("final"), F.col("c").cast("bigint").alias("total"))))
    return counts.select("word", "window_start", F.inline(fires))


def cumulative_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word and 5-minute step with records, the day's total up to the step's end."""
    logs = _log_events(spark, tables_dir)
    steps = logs.groupBy("word", F.window("event_time", "5 minutes").alias("w")).agg(F.count(F.lit(1)).alias("c"))
    steps = steps.select("word", F.to_date(F.col("w.start")).alias("day"), F.col("w.end").alias("step_end"), "c")
    w = Window.partitionBy("word", "day").orderBy("step_end").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("word", "day", "step_end", F.sum("c").over(w).cast("bigint").alias("total"))


# --- event times ---------------------------------------------------------------------------------

def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    recs = topic_records(spark, tables_dir, "logs", "alerts")
    return recs.withColumn("ts", times.embedded_event_time(F.col("topic"), F.col("value")))


def normalize_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embedded event time as a timestamp, ``yyyy-MM-dd HH:mm:ss.SSS`` text and epoch ms."""
    recs = _timed(spark, tables_dir)
    ts_text, epoch_ms = times.text_and_millis(F.col("ts"))
    return recs.select("topic", *_RECORD, "ts", ts_text.alias("ts_text"), epoch_ms.alias("epoch_ms"))


def repair_clock_skew(spark: SparkSession, tables_dir: str, tolerance: str = "10 minutes") -> DataFrame:
    """Keep an embedded time within ``tolerance`` of the produce time, else use the produce time."""
    recs = _timed(spark, tables_dir)
    tol = F.expr(f"INTERVAL {tolerance}")
    now = F.col("produced_at")
    ok = F.coalesce(F.col("ts").between(now - tol, now + tol), F.lit(False))
    return recs.select("topic", *_RECORD, F.when(ok, F.col("ts")).otherwise(now).alias("event_time"),
                       (~ok).alias("repaired"))


def delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed milliseconds from event time to produce time, and the absolute value as text."""
    recs = _timed(spark, tables_dir)
    elapsed = F.unix_millis("produced_at") - F.unix_millis("ts")
    return recs.select("topic", *_RECORD, elapsed.alias("elapsed_ms"),
                       times.elapsed_text(elapsed).alias("elapsed_text"))


def stamp_ingest_time(spark: SparkSession, tables_dir: str,
                      now: dt.datetime | None = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Every row with its batch's arrival time; ``now=None`` uses the query's current time."""
    use_utc(spark)
    ts = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return read_messages(spark, tables_dir).select(
        "topic", *_RECORD, ts.alias("ingest_ts"), F.unix_millis(ts).alias("ingest_ms"))


# --- broadcast configuration -----------------------------------------------------------------------

def _rules(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_rules").where(F.col("rule") == rule)


def membership_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyed record marked in or out of the member word set."""
    recs = read_messages(spark, tables_dir).where(F.col("msg_key").isNotNull())
    recs = recs.dropDuplicates(["topic", *_RECORD])
    flagged = lookup.flag_membership(recs, _rules(spark, tables_dir, "member"), "msg_key", "word")
    return flagged.select("topic", *_RECORD, "msg_key", "is_member")


def keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (record, keyword) where the keyword, in force at produce time, is a substring."""
    lines = _lines(spark, tables_dir)
    kws = _rules(spark, tables_dir, "keyword").groupBy("word").agg(F.min("effective_at").alias("since"))
    return lookup.match_keywords(lines, kws.select(F.col("word").alias("keyword"), "since"), keep=_RECORD)


# --- reference SQL (DuckDB) --------------------------------------------------------------------------

_LINES_SQL = """lines AS (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM messages
  WHERE topic = 'lines' AND value IS NOT NULL)"""
_SPACE_SQL = f"""{_LINES_SQL},
toks AS (SELECT kafka_partition, msg_offset, produced_at, unnest(string_split(rtrim(value, ' '), ' ')) AS word,
  unnest(range(len(string_split(rtrim(value, ' '), ' ')))) AS pos FROM lines)"""
_CLEAN_SQL = f"""{_LINES_SQL},
pieces AS (SELECT kafka_partition, msg_offset, produced_at, unnest(string_split(value, ' ')) AS piece,
  unnest(range(len(string_split(value, ' ')))) AS i FROM lines),
cleaned AS (SELECT *, replace(replace(replace(regexp_replace(piece, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), chr(9), ''), ' ', ''), '.', '') AS word FROM pieces),
ctoks AS (SELECT kafka_partition, msg_offset, produced_at, word,
  row_number() OVER (PARTITION BY kafka_partition, msg_offset ORDER BY i) - 1 AS pos FROM cleaned WHERE word <> '')"""
_ALPHA_SQL = f"""{_LINES_SQL},
atoks AS (SELECT kafka_partition, msg_offset, produced_at, unnest(regexp_extract_all(lower(value), '[a-z]+')) AS word,
  unnest(range(len(regexp_extract_all(lower(value), '[a-z]+')))) AS pos FROM lines)"""
_LOGS_SQL = """logs AS (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM messages WHERE topic = 'logs'),
plogs AS (SELECT *, CASE WHEN strpos(value, '|') > 0 THEN substr(value, 1, strpos(value, '|') - 1) ELSE value END AS word,
  CASE WHEN regexp_full_match(split_part(value, '|', 2), '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND strpos(value, '|') > 0
    THEN try_strptime(split_part(value, '|', 2), '%Y%m%d %H:%M:%S') END AS event_time FROM logs),
ev AS (SELECT * FROM plogs WHERE word <> '' AND event_time IS NOT NULL)"""
_TIMED_SQL = """recs AS (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM messages WHERE topic IN ('logs', 'alerts')),
f AS (SELECT *, CASE WHEN topic = 'logs' AND strpos(value, '|') > 0 THEN split_part(value, '|', 2)
                     WHEN topic = 'alerts' AND strpos(value, '#&#') > 0 THEN substr(value, strpos(value, '#&#') + 3) END AS field FROM recs),
t AS (SELECT *, CASE WHEN topic = 'logs' AND regexp_full_match(field, '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(field, '%Y%m%d %H:%M:%S')::TIMESTAMPTZ
                     WHEN topic = 'alerts' AND regexp_full_match(field, '[0-9]+')
                       THEN make_timestamp(TRY_CAST(field AS BIGINT) * 1000)::TIMESTAMPTZ END AS ts FROM f)"""

WORD_TOKENS_SPACE_SQL = f"WITH {_SPACE_SQL} SELECT kafka_partition, msg_offset, CAST(pos AS INTEGER) AS pos, word FROM toks"
WORD_TOKENS_CLEAN_SQL = f"WITH {_CLEAN_SQL} SELECT kafka_partition, msg_offset, CAST(pos AS INTEGER) AS pos, word FROM ctoks"
WORD_TOKENS_ALPHA_SQL = f"WITH {_ALPHA_SQL} SELECT kafka_partition, msg_offset, CAST(pos AS INTEGER) AS pos, word FROM atoks"
BATCH_WORD_COUNT_SQL = f"WITH {_SPACE_SQL} SELECT word, count(*) AS num FROM toks GROUP BY word"
SLIDING_WORD_COUNTS_SQL = f"""WITH {_SPACE_SQL},
w AS (SELECT word, time_bucket(INTERVAL 20 SECOND, produced_at) AS s FROM toks
      UNION ALL SELECT word, time_bucket(INTERVAL 20 SECOND, produced_at) - INTERVAL 20 SECOND FROM toks)
SELECT s AS window_start, s + INTERVAL 40 SECOND AS window_end, word, count(*) AS num FROM w GROUP BY s, word"""
WINDOWED_WORD_RANK_SQL = f"""WITH {_ALPHA_SQL},
c AS (SELECT time_bucket(INTERVAL 5 SECOND, produced_at) AS s, word, count(*) AS num FROM atoks GROUP BY 1, 2)
SELECT s AS window_start, s + INTERVAL 5 SECOND AS window_end, word, num,
  CAST(row_number() OVER (PARTITION BY s ORDER BY num DESC, word) AS INTEGER) AS rank FROM c"""
SQL_TUMBLING_WORD_COUNT_SQL = f"""WITH {_CLEAN_SQL}
SELECT time_bucket(INTERVAL 1 MINUTE, produced_at) AS window_start,
  time_bucket(INTERVAL 1 MINUTE, produced_at) + INTERVAL 1 MINUTE AS window_end, word, count(*) AS num
FROM ctoks GROUP BY 1, 2, 3"""
RUNNING_WORD_COUNT_REPUBLISH_SQL = f"""WITH {_SPACE_SQL},
r AS (SELECT kafka_partition, msg_offset, CAST(pos AS INTEGER) AS pos, word,
  row_number() OVER (PARTITION BY word ORDER BY produced_at, kafka_partition, msg_offset, pos) AS n FROM toks)
SELECT *, word || ' --> ' || CAST(n AS VARCHAR) AS value FROM r"""
RUNNING_RANGE_TOTAL_SQL = f"""WITH {_LOGS_SQL}
SELECT kafka_partition, msg_offset, word, event_time::TIMESTAMPTZ AS event_time,
  count(*) OVER (PARTITION BY word ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total FROM ev"""
EARLY_FIRE_WINDOW_COUNTS_SQL = f"""WITH {_LOGS_SQL},
c AS (SELECT word, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS c FROM ev GROUP BY 1, 2)
SELECT word, window_start::TIMESTAMPTZ AS window_start, false AS final, t AS total FROM c, unnest(range(10, c + 1, 10)) AS u(t)
UNION ALL SELECT word, window_start::TIMESTAMPTZ, true, c FROM c"""
CUMULATIVE_DAY_COUNTS_SQL = f"""WITH {_LOGS_SQL},
s AS (SELECT word, time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS step_end,
  CAST(time_bucket(INTERVAL 5 MINUTE, event_time) AS DATE) AS day, count(*) AS c FROM ev GROUP BY 1, 2, 3)
SELECT word, day, step_end::TIMESTAMPTZ AS step_end, CAST(sum(c) OVER (PARTITION BY word, day ORDER BY step_end) AS BIGINT) AS total FROM s"""
NORMALIZE_EVENT_TIMES_SQL = f"""WITH {_TIMED_SQL}
SELECT topic, kafka_partition, msg_offset, ts, strftime(ts, '%Y-%m-%d %H:%M:%S.%g') AS ts_text, epoch_ms(ts) AS epoch_ms FROM t"""
REPAIR_CLOCK_SKEW_SQL = f"""WITH {_TIMED_SQL}
SELECT topic, kafka_partition, msg_offset,
  CASE WHEN ts BETWEEN produced_at - INTERVAL 10 MINUTE AND produced_at + INTERVAL 10 MINUTE THEN ts ELSE produced_at END AS event_time,
  NOT coalesce(ts BETWEEN produced_at - INTERVAL 10 MINUTE AND produced_at + INTERVAL 10 MINUTE, false) AS repaired FROM t"""
DELIVERY_DELAY_SQL = f"""WITH {_TIMED_SQL},
e AS (SELECT *, epoch_us(produced_at) // 1000 - epoch_ms(ts) AS ms FROM t)
SELECT topic, kafka_partition, msg_offset, ms AS elapsed_ms,
  CASE WHEN ms IS NOT NULL THEN concat_ws(' ',
    CASE WHEN abs(ms) // 86400000 > 0 THEN CAST(abs(ms) // 86400000 AS VARCHAR) || 'd' END,
    CASE WHEN abs(ms) // 3600000 % 24 > 0 THEN CAST(abs(ms) // 3600000 % 24 AS VARCHAR) || 'h' END,
    CASE WHEN abs(ms) // 60000 % 60 > 0 THEN CAST(abs(ms) // 60000 % 60 AS VARCHAR) || 'min' END,
    CASE WHEN abs(ms) // 1000 % 60 > 0 THEN CAST(abs(ms) // 1000 % 60 AS VARCHAR) || 's' END,
    CASE WHEN abs(ms) % 1000 > 0 THEN CAST(abs(ms) % 1000 AS VARCHAR) || 'ms' END) END AS elapsed_text FROM e"""
STAMP_INGEST_TIME_SQL = """SELECT topic, kafka_partition, msg_offset, TIMESTAMPTZ '2026-03-10 00:00:00+00' AS ingest_ts,
  CAST(1773100800000 AS BIGINT) AS ingest_ms FROM messages"""
MEMBERSHIP_FLAGS_SQL = """WITH r AS (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM messages WHERE msg_key IS NOT NULL)
SELECT topic, kafka_partition, msg_offset, msg_key,
  msg_key IN (SELECT word FROM word_rules WHERE rule = 'member' AND word IS NOT NULL) AS is_member FROM r"""
KEYWORD_HITS_SQL = f"""WITH {_LINES_SQL},
k AS (SELECT word, min(effective_at) AS since FROM word_rules WHERE rule = 'keyword' GROUP BY word)
SELECT kafka_partition, msg_offset, k.word AS keyword FROM lines JOIN k ON contains(lines.value, k.word) AND k.since <= lines.produced_at"""


def read_compact_times(records: DataFrame) -> DataFrame:
    """``records`` with ``ts``, the time that the digits in ``compact`` stand for, and its text to the second."""
    timed = records.withColumn("ts", times.parse_compact_time(F.col("compact")))
    return timed.withColumn("ts_text", F.date_format("ts", "yyyy-MM-dd HH:mm:ss"))
