"""Streaming jobs over the message bus and the change log, replayed from the tables as streams.

Each job runs its stream to the end of the available input (``availableNow``) into a fresh work
folder under the shared root, then reads back what the stream wrote. Against a live bus the same
functions in :mod:`lodestar.streaming` take a stream from :func:`lodestar.sources.messages.read_bus`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions import text
from lodestar.operators import words as wordops
from lodestar.plans.messaging import parse_logs
from lodestar.session import use_utc, work_dir
from lodestar.sources import snapshots
from lodestar.sources.messages import read_messages, stream_table, topic_records
from lodestar.sources.paged import append_by_position, read_pages
from lodestar.sources.tables import read_table
from lodestar.streaming import changes, fanout, windows
from lodestar.streaming import word_counts as wc
from lodestar.streaming.offsets import LEDGER, read_batches, run_along_offsets


def _topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    use_utc(spark)
    return read_messages(spark, tables_dir).where(F.col("topic") == topic)


def kafka_batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch word counts of text records, each record counted in exactly one batch."""
    root = work_dir(spark, "batch-word-count")
    wc.run_batch_word_count(_topic(spark, tables_dir, "lines"), root)
    return read_batches(spark, f"{root}/counts", "word string, num bigint, batch_id bigint").select("batch_id", "word", "num")


def offset_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range each micro-batch consumed from each topic partition (until is exclusive)."""
    root = work_dir(spark, "batch-word-count")
    wc.run_batch_word_count(_topic(spark, tables_dir, "lines"), root)
    return read_batches(spark, f"{root}/ledger", LEDGER).select(
        "batch_id", "topic", "kafka_partition", "from_offset", "until_offset")


def blacklist_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-stream counts of words not blacklisted, and the total of removed occurrences."""
    root = work_dir(spark, "blacklist-word-count")
    blacklist = read_table(spark, tables_dir, "word_rules").where(F.col("rule") == "blacklist")
    wc.run_blacklist_word_count(_topic(spark, tables_dir, "lines"), blacklist, root)
    return wc.blacklist_totals(spark, f"{root}/out")


def sliding_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed messages counted in 10-second windows sliding every 5 seconds, by produce time, each
    window appended once after a 1-second watermark."""
    use_utc(spark)
    root = work_dir(spark, "sliding-message-counts")
    keyed = stream_table(spark, tables_dir, "messages").where(F.col("msg_key").isNotNull())
    counts = windows.finalized_counts(keyed, "msg_key", "produced_at", "10 seconds", "5 seconds", "1 second")
    windows.run_to_files(counts, f"{root}/out", f"{root}/checkpoint")
    schema = "window_start timestamp, window_end timestamp, msg_key string, num bigint"
    return spark.read.schema(schema).parquet(f"{root}/out")


def log_lines_to_table(spark: SparkSession, tables_dir: str, console_rows: int = 20) -> DataFrame:
    """Parse log records into (word, event_time), append each batch to the log table and print it
    to the console, computing each batch once."""
    root = work_dir(spark, "log-lines")
    feed = fanout.fan_out([fanout.to_table(f"{root}/table"), fanout.to_console(console_rows)])

    def each(records: DataFrame, batch_id: int) -> None:
        feed(parse_logs(records).select("kafka_partition", "msg_offset", "word", "event_time"), batch_id)

    run_along_offsets(_topic(spark, tables_dir, "logs"), each, root)
    schema = "kafka_partition int, msg_offset bigint, word string, event_time timestamp, batch_id bigint"
    return read_batches(spark, f"{root}/table", schema).drop("batch_id")


def change_capture_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member table kept in step with the change log: last change per id wins, deletes remove."""
    root = work_dir(spark, "change-capture")
    stream = stream_table(spark, tables_dir, "row_changes")
    changes.run_change_capture(stream, f"{root}/members", ["id"], "seq", f"{root}/checkpoint")
    return changes.current_table(spark, f"{root}/members", stream.schema).select("id", "name", "age", "seq", "changed_at")


def snapshot_word_count(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-05 00:00:00",
                        table_path: str | None = None) -> DataFrame:
    """Word counts by SQL stored as versions: version 0 before ``cutoff``, version 1 over all
    records; both versions read back."""
    use_utc(spark)
    path = table_path or work_dir(spark, "word-count-snapshots")
    lines = topic_records(spark, tables_dir, "lines").where(F.col("value").isNotNull())
    view = f"lodestar_lines_{uuid.uuid4().hex[:8]}"
    lines.createOrReplaceTempView(view)
    sql = f"""SELECT word, count(*) AS num FROM (
                SELECT explode(split(rtrim(value), ' ', -1)) AS word FROM {view} WHERE {{cond}}) GROUP BY word"""
    first = snapshots.write_snapshot(spark.sql(sql.format(cond=f"produced_at < TIMESTAMP '{cutoff}'")), path)
    second = snapshots.write_snapshot(spark.sql(sql.format(cond="true")), path)
    spark.catalog.dropTempView(view)
    old = snapshots.read_snapshot(spark, path, first)
    latest = snapshots.read_snapshot(spark, path)
    return old.unionByName(latest).select("version", "word", "num")


def trailing_batch_counts(spark: SparkSession, tables_dir: str, interval_s: int = 10, n: int = 3) -> DataFrame:
    """At each micro-batch, word counts over that batch and the ``n - 1`` batches before it.

    Records land in micro-batches of ``interval_s`` seconds of produce time (batch id = interval
    number). An interval without records lands no batch, so landed batches are numbered in order, and
    each (batch, word) count is added to its own batch and the next ``n - 1`` landed ones.
    """
    use_utc(spark)
    lines = topic_records(spark, tables_dir, "lines").where(F.col("value").isNotNull())
    landed = lines.select(F.floor(F.unix_seconds("produced_at") / interval_s).alias("batch_id"),
                          F.explode(text.space_tokens(F.col("value"))).alias("word"))
    per_batch = wordops.word_count(landed, ["batch_id"])
    # One row per landed batch: numbering them is small work even for years of batches.
    batches = per_batch.select("batch_id").distinct().withColumn("at", F.row_number().over(Window.orderBy("batch_id")))
    spread = per_batch.join(batches, "batch_id").select(
        F.explode(F.sequence(F.col("at"), F.col("at") + (n - 1))).alias("at"), "word", "num")
    trailing = spread.groupBy("at", "word").agg(F.sum("num").alias("num"))
    return trailing.join(batches, "at").select(F.col("batch_id").cast("bigint"), "word", F.col("num").cast("bigint"))


def warehouse_load(spark: SparkSession, tables_dir: str, page_rows: int = 1000, table: str | None = None) -> DataFrame:
    """Copy the source table by parallel pages over person_id into an empty warehouse table,
    appending by column position, and return the warehouse table's rows."""
    source = read_table(spark, tables_dir, "people")
    name = table or f"lodestar_people_{uuid.uuid4().hex[:8]}"
    location = work_dir(spark, "warehouse")
    spark.sql(f"CREATE TABLE {name} (person_id BIGINT, name STRING) USING parquet LOCATION '{location}'")
    append_by_position(read_pages(source, "person_id", page_rows), name)
    if table:
        return spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its files stay
    return spark.read.schema(source.schema).parquet(location)


SNAPSHOT_WORD_COUNT_SQL = """WITH l AS (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM messages WHERE topic = 'lines' AND value IS NOT NULL),
t AS (SELECT produced_at, unnest(string_split(rtrim(value, ' '), ' ')) AS word FROM l)
SELECT CAST(0 AS BIGINT) AS version, word, count(*) AS num FROM t WHERE produced_at < TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY word
UNION ALL SELECT CAST(1 AS BIGINT), word, count(*) FROM t GROUP BY word"""
BLACKLIST_WORD_COUNT_SQL = """WITH l AS (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM messages WHERE topic = 'lines' AND value IS NOT NULL),
t AS (SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS word FROM l),
b AS (SELECT DISTINCT word FROM word_rules WHERE rule = 'blacklist' AND word IS NOT NULL)
SELECT 'kept' AS kind, word, count(*) AS num FROM t WHERE word NOT IN (SELECT word FROM b) GROUP BY word
UNION ALL SELECT 'dropped_total', NULL, CAST(count(*) AS BIGINT) FROM t WHERE word IN (SELECT word FROM b)"""
LOG_LINES_TO_TABLE_SQL = """WITH logs AS (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM messages WHERE topic = 'logs')
SELECT kafka_partition, msg_offset,
  CASE WHEN strpos(value, '|') > 0 THEN substr(value, 1, strpos(value, '|') - 1) ELSE value END AS word,
  CASE WHEN strpos(value, '|') > 0 AND regexp_full_match(split_part(value, '|', 2), '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(split_part(value, '|', 2), '%Y%m%d %H:%M:%S')::TIMESTAMPTZ END AS event_time FROM logs"""
CHANGE_CAPTURE_APPLY_SQL = """WITH c AS (SELECT DISTINCT ON (seq) * FROM row_changes),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT id, name, age, seq, changed_at FROM l WHERE op <> 'delete'"""
WAREHOUSE_LOAD_SQL = "SELECT person_id, name FROM people"
