"""Live jobs: streams whose results are reported while they run and corrected when rows come late.

Each job replays its table as a stream into a new work folder and returns what the stream reported.
``max_files`` limits the files of a micro-batch; the result doesn't depend on it.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions import text
from lodestar.operators import alerts
from lodestar.operators.sequences import match_sequence
from lodestar.plans.alerting import parse_alerts
from lodestar.session import use_utc, work_dir
from lodestar.sources.messages import stream_table
from lodestar.sources.tables import read_table
from lodestar.streaming.keywords import run_keyword_hits
from lodestar.streaming.offsets import read_batches
from lodestar.streaming.runner import run_to_end
from lodestar.streaming.slices import last_results, run_by_slice
from lodestar.streaming.stateful import early_totals, release_alerts

LOGIN_RULES = os.path.join(os.path.dirname(__file__), "rules", "live_logins.json")
HOUR = 3600
#: Seconds of a time slice that is worked out as a whole.
SLICE = 6 * HOUR


def keyword_hits_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Text messages and the keywords they contain, from a keyword list read anew for every micro-batch.

    A redelivered message gives the same hits again, so they are reduced when the result is read.
    """
    use_utc(spark)
    root = work_dir(spark, "keyword-hits")
    lines = stream_table(spark, tables_dir, "messages", max_files).where("topic = 'lines' AND value IS NOT NULL")

    def keywords() -> DataFrame:
        rules = read_table(spark, tables_dir, "word_rules").where("rule = 'keyword'")
        return rules.groupBy(F.col("word").alias("keyword")).agg(F.min("effective_at").alias("since"))

    run_keyword_hits(lines, keywords, f"{root}/out", f"{root}/checkpoint", ["kafka_partition", "msg_offset", "value"])
    hits = spark.read.schema("kafka_partition int, msg_offset bigint, keyword string, value string").parquet(f"{root}/out")
    return hits.drop("batch_id").dropDuplicates(["kafka_partition", "msg_offset", "keyword"])


def rank_messages(rows: DataFrame, batch_id: int) -> DataFrame:
    """(start, value): one message for each window with new records, its words by falling count."""
    new = rows.where(F.col("batch_id") == batch_id).select("start").distinct()
    # Copies of a record carry one produce time, so they meet in one window.
    records = rows.join(new, "start", "left_semi").dropDuplicates(["start", "kafka_partition", "msg_offset"])
    counts = (records.select("start", F.explode(text.alpha_tokens(F.col("value"))).alias("word"))
              .groupBy("start", "word").agg(F.count(F.lit(1)).alias("n")))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("order"), "word", "n")))
    lines = F.transform(ranked, lambda w: F.concat(w["word"], F.lit(" --> "), w["n"].cast("string")))
    return counts.groupBy("start").agg(F.concat_ws("\n", lines).alias("value"))


def live_word_ranking(spark: SparkSession, tables_dir: str, seconds: int = 5, max_files: int | None = None) -> DataFrame:
    """The last message published for each window of text messages: its words, most frequent first.

    The output topic is a folder here; a late record publishes its window's message again.
    """
    use_utc(spark)
    root = work_dir(spark, "word-ranking")
    lines = stream_table(spark, tables_dir, "messages", max_files).where("topic = 'lines' AND value IS NOT NULL")
    start = F.floor(F.unix_seconds("produced_at") / seconds) * seconds

    def rows_of(batch: DataFrame) -> DataFrame:
        return batch.select("kafka_partition", "msg_offset", "value", start.alias("start"),
                            F.floor(F.unix_seconds("produced_at") / SLICE).alias("slice"))

    run_by_slice(lines, rows_of, rank_messages, root)
    published = read_batches(spark, f"{root}/out", "start bigint, value string, batch_id bigint")
    last = published.groupBy("start").agg(F.max_by("value", "batch_id").alias("value"))
    return last.select(F.timestamp_seconds("start").alias("window_start"),
                       F.timestamp_seconds(F.col("start") + seconds).alias("window_end"), "value")


def daily_totals(rows: DataFrame, step: int) -> DataFrame:
    """(slice, step_end, users): each day's different users up to the end of every step with a login, and at midnight."""
    first = F.min("step_end").over(Window.partitionBy("slice", "user_id"))
    new = (rows.select("slice", "step_end", "user_id").distinct()
           .select("slice", "step_end", (F.col("step_end") == first).cast("bigint").alias("new")))
    midnight = rows.select("slice").distinct().select(
        "slice", ((F.col("slice") + 1) * 24 * HOUR).alias("step_end"), F.lit(0).cast("bigint").alias("new"))
    steps = new.unionByName(midnight).groupBy("slice", "step_end").agg(F.sum("new").alias("new"))
    so_far = Window.partitionBy("slice").orderBy("step_end")  # a day has few steps
    return steps.select("slice", "step_end", F.sum("new").over(so_far).alias("users"))


def live_daily_users(spark: SparkSession, tables_dir: str, step: int = 300, max_files: int | None = None) -> DataFrame:
    """Users seen so far today, reported for every five minutes of the day while it is still open."""
    use_utc(spark)
    root = work_dir(spark, "daily-users")
    second = F.unix_seconds("login_at")

    def rows_of(batch: DataFrame) -> DataFrame:
        return batch.select(F.floor(second / (24 * HOUR)).alias("slice"), "user_id",
                            ((F.floor(second / step) + 1) * step).alias("step_end")).distinct()

    run_by_slice(stream_table(spark, tables_dir, "logins", max_files), rows_of, lambda rows, _: daily_totals(rows, step), root)
    totals = last_results(spark, root, "slice bigint, step_end bigint, users bigint")
    return totals.select(F.to_date(F.timestamp_seconds(F.col("step_end") - step)).alias("day"),
                         F.timestamp_seconds("step_end").alias("step_end"), "users")


def match_rules(logins: DataFrame, rules: list[dict]) -> DataFrame:
    """Matches of the rule in force at each match's last login; a rule applies until the next one's start."""
    found = None
    for rule, after in zip(rules, [*rules[1:], None]):
        steps = [(s["name"], F.expr(s["when"])) for s in rule["steps"]]
        in_force = F.col("login_at") >= F.lit(rule["from"]).cast("timestamp")
        if after:
            in_force &= F.col("login_at") < F.lit(after["from"]).cast("timestamp")
        steps[-1] = steps[-1][0], steps[-1][1] & in_force
        matches = match_sequence(logins, ["slice", "user_id"], "login_at", "login_id", steps, rule["within_ms"])
        matches = matches.withColumn("rule", F.lit(rule["name"]))
        found = matches if found is None else found.unionByName(matches)
    return found.select("slice", "match_id", "rule", "step", "login_id", "user_id", "login_at")


def live_login_rules(spark: SparkSession, tables_dir: str, rules_path: str = LOGIN_RULES,
                     max_files: int | None = None) -> DataFrame:
    """Login patterns found by rules that are read anew for every micro-batch, so they change without a restart.

    The last seconds of each slice are stored with the next one too, where a match may end.
    """
    use_utc(spark)
    root = work_dir(spark, "login-rules")

    def load_rules() -> list[dict]:
        with open(rules_path, encoding="utf-8") as file:
            return sorted(json.load(file), key=lambda rule: rule["from"])

    def rows_of(batch: DataFrame) -> DataFrame:
        reach = max(rule["within_ms"] for rule in load_rules())
        own = F.floor(F.unix_seconds("login_at") / SLICE)
        later = F.floor((F.unix_millis("login_at") + reach) / (1000 * SLICE))
        return batch.select("login_id", "user_id", "login_type", "login_at", F.explode(F.sequence(own, later)).alias("slice"))

    def derive(rows: DataFrame, _: int) -> DataFrame:
        return match_rules(rows.drop("batch_id").dropDuplicates(["slice", "login_id"]), load_rules())

    run_by_slice(stream_table(spark, tables_dir, "logins", max_files), rows_of, derive, root)
    found = last_results(spark, root, "slice bigint, match_id bigint, rule string, step string, login_id bigint, "
                                      "user_id bigint, login_at timestamp")
    return found.dropDuplicates(["match_id", "step"])


def streaming_threshold_alerts(spark: SparkSession, tables_dir: str, max_files: int | None = None,
                               root: str | None = None) -> DataFrame:
    """Alerts of the live feed, held until their word reaches its threshold within five minutes.

    With the ``root`` of an earlier run the stream goes on where that one stopped, held alerts included.
    """
    use_utc(spark)
    root = root or work_dir(spark, "live-alerts")
    rules = read_table(spark, tables_dir, "word_rules").where("rule = 'threshold'")
    ranges = alerts.setting_ranges(rules, "word", "effective_at", "threshold")
    parsed = parse_alerts(stream_table(spark, tables_dir, "alert_feed", max_files), ["feed_offset", "arrived_at"])
    released = release_alerts(alerts.attach_as_of(parsed, ranges, "word", "event_time", "threshold"))
    run_to_end(released.writeStream.format("parquet").option("path", f"{root}/topic")
               .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return spark.read.schema(released.schema).parquet(f"{root}/topic")


def live_early_totals(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Alerts of the live feed per word and five minutes: a total at every tenth alert and one when the window closes.

    Heartbeats are a second input that tells time while no alert arrives. The last one comes after the end of the
    table, when the stream is started again from its checkpoint, and closes the windows that are still open.
    """
    use_utc(spark)
    root = work_dir(spark, "early-totals")
    feed = read_table(spark, tables_dir, "alert_feed")
    last = feed.agg(F.coalesce(F.max("arrived_at"), F.timestamp_seconds(F.lit(0))).alias("at"))
    schema = "feed_offset bigint, arrived_at timestamp, word string, event_time timestamp"
    for at in (F.timestamp_seconds(F.lit(0)), F.col("at") + F.expr("INTERVAL 1 DAY")):
        beat = last.select(F.lit(None).cast("bigint").alias("feed_offset"), at.alias("arrived_at"), F.lit("").alias("word"), at.alias("event_time"))
        beat.write.mode("append").parquet(f"{root}/heartbeats")
        parsed = parse_alerts(stream_table(spark, tables_dir, "alert_feed", max_files), ["feed_offset", "arrived_at"])
        alive = parsed.unionByName(spark.readStream.schema(schema).parquet(f"{root}/heartbeats"))
        run_to_end(early_totals(alive).writeStream.format("parquet").option("path", f"{root}/totals")
                   .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return spark.read.schema("word string, window_start timestamp, final boolean, total bigint").parquet(f"{root}/totals")


# Reference SQL (DuckDB) over views named like the tables.
_LINES_SQL = """lines AS (SELECT DISTINCT ON (kafka_partition, msg_offset) * FROM messages
  WHERE topic = 'lines' AND value IS NOT NULL)"""
KEYWORD_HITS_STREAM_SQL = f"""WITH {_LINES_SQL},
k AS (SELECT word AS keyword, min(effective_at) AS since FROM word_rules WHERE rule = 'keyword' GROUP BY 1)
SELECT kafka_partition, msg_offset, keyword, value FROM lines JOIN k ON since <= produced_at AND contains(value, keyword)"""
LIVE_WORD_RANKING_SQL = f"""WITH {_LINES_SQL},
w AS (SELECT time_bucket(INTERVAL 5 SECOND, produced_at) AS s, unnest(regexp_extract_all(lower(value), '[a-z]+')) AS word FROM lines),
c AS (SELECT s, word, count(*) AS n FROM w GROUP BY 1, 2)
SELECT s AS window_start, s + INTERVAL 5 SECOND AS window_end,
  string_agg(word || ' --> ' || n, chr(10) ORDER BY n DESC, word) AS value FROM c GROUP BY s"""
LIVE_DAILY_USERS_SQL = """WITH l AS (SELECT DISTINCT user_id, date_trunc('day', login_at) AS d,
  time_bucket(INTERVAL 5 MINUTE, login_at) + INTERVAL 5 MINUTE AS e FROM logins),
s AS (SELECT d, e FROM l UNION SELECT d, d + INTERVAL 1 DAY FROM l),
f AS (SELECT d, user_id, min(e) AS e FROM l GROUP BY 1, 2)
SELECT CAST(s.d AS DATE) AS day, s.e AS step_end, count(*) AS users FROM s JOIN f ON f.d = s.d AND f.e <= s.e GROUP BY 1, 2"""
LIVE_LOGIN_RULES_SQL = """WITH l AS (SELECT DISTINCT ON (login_id) *, coalesce(lower(trim(login_type)) = 'fail', false) AS bad FROM logins),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY login_at, login_id) AS r FROM l),
m AS (SELECT c.login_id AS match_id, 'double' AS rule, c.user_id, c.r, 2 AS n FROM o c JOIN o b ON b.user_id = c.user_id AND b.r = c.r - 1
  WHERE c.bad AND b.bad AND c.login_at - b.login_at < INTERVAL 1 SECOND AND c.login_at < TIMESTAMPTZ '2026-03-05 00:00:00+00'
  UNION ALL SELECT c.login_id, 'triple', c.user_id, c.r, 3 FROM o c JOIN o b ON b.user_id = c.user_id AND b.r = c.r - 1
  JOIN o a ON a.user_id = c.user_id AND a.r = c.r - 2
  WHERE c.bad AND b.bad AND a.bad AND c.login_at - a.login_at < INTERVAL 5 SECOND AND c.login_at >= TIMESTAMPTZ '2026-03-05 00:00:00+00')
SELECT match_id, rule, ['begin', 'next', 'last'][o.r - m.r + m.n] AS step, o.login_id, o.user_id, o.login_at
FROM m JOIN o ON o.user_id = m.user_id AND o.r BETWEEN m.r - m.n + 1 AND m.r"""

LIVE_EARLY_TOTALS_SQL = """WITH a AS (SELECT DISTINCT ON (feed_offset) * FROM alert_feed WHERE strpos(value, '#&#') > 1),
p AS (SELECT substr(value, 1, strpos(value, '#&#') - 1) AS word, substr(value, strpos(value, '#&#') + 3) AS t FROM a),
c AS (SELECT word, time_bucket(INTERVAL 5 MINUTE, make_timestamp(CAST(t AS BIGINT) * 1000)::TIMESTAMPTZ) AS window_start,
  count(*) AS n FROM p WHERE regexp_full_match(t, '[0-9]+') GROUP BY 1, 2)
SELECT word, window_start, true AS final, n AS total FROM c UNION ALL
SELECT word, window_start, false, unnest(range(10, n + 1, 10)) FROM c"""
