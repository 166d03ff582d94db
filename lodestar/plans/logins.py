"""Login-stream jobs: failure patterns and run-day tags."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.sequences import match_sequence
from lodestar.session import use_utc
from lodestar.sources.tables import read_table

RULES_DIR = os.path.join(os.path.dirname(__file__), "rules")


def _logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "logins").dropDuplicates(["login_id"])


def is_failure(login_type: Column) -> Column:
    return F.lower(F.trim(login_type)) == "fail"


def load_rule(path: str) -> dict:
    """A pattern rule: named steps with SQL predicates, strict contiguity and a time limit."""
    with open(path, encoding="utf-8") as fh:
        return json.load(fh)


def apply_rule(df: DataFrame, rule: dict, keys: list[str], ts: str, tie: str) -> DataFrame:
    steps = [(s["name"], F.expr(s["when"])) for s in rule["steps"]]
    return match_sequence(df, keys, ts, tie, steps, int(rule["within_ms"]))


def _failure_pairs(spark: SparkSession, tables_dir: str, keys: list[str]) -> DataFrame:
    logins = _logins(spark, tables_dir)
    steps = [("first", is_failure(F.col("login_type"))), ("second", is_failure(F.col("login_type")))]
    m = match_sequence(logins, keys, "login_at", "login_id", steps, 1000)
    firsts = m.where(F.col("step") == "first").select("match_id", F.col("login_id").alias("first_login_id"))
    seconds = m.where(F.col("step") == "second").drop("step")
    return seconds.join(firsts, "match_id")


def login_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring failures under 1 s apart in the whole stream, whoever the users are."""
    return _failure_pairs(spark, tables_dir, []).select(
        "login_id", "first_login_id", "user_id", "ip", "login_type")


def consecutive_failures_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, neighbouring failures under 1 s apart."""
    return _failure_pairs(spark, tables_dir, ["user_id"]).select(
        "login_id", "first_login_id", "user_id", "login_at")


def rule_pattern_alerts(spark: SparkSession, tables_dir: str,
                        rule_path: str = os.path.join(RULES_DIR, "login_failures.json")) -> DataFrame:
    """Run a pattern rule loaded once at start-up over each user's logins."""
    rule = load_rule(rule_path)
    m = apply_rule(_logins(spark, tables_dir), rule, ["user_id"], "login_at", "login_id")
    return m.select("match_id", "step", "login_id", "user_id", "login_at")


def tag_run_day(spark: SparkSession, tables_dir: str,
                now: dt.datetime = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Run-day keys (yyyyMMdd) for today and yesterday, and whether each login is from today."""
    logins = _logins(spark, tables_dir)
    now_ts = F.lit(now).cast("timestamp")
    today = F.to_date(now_ts)
    return logins.select(
        "login_id", F.date_format(today, "yyyyMMdd").alias("today"),
        F.date_format(F.date_sub(today, 1), "yyyyMMdd").alias("yesterday"),
        F.coalesce(F.to_date("login_at") == today, F.lit(False)).alias("is_today"))


_ORDERED_SQL = """l AS (SELECT DISTINCT ON (login_id) *, lower(trim(login_type)) = 'fail' AS bad FROM logins)"""
LOGIN_FAILURE_ALERTS_SQL = f"""WITH {_ORDERED_SQL},
o AS (SELECT *, lag(login_id) OVER w AS pid, lag(bad) OVER w AS pbad, lag(login_at) OVER w AS pat FROM l
      WINDOW w AS (ORDER BY login_at, login_id))
SELECT login_id, pid AS first_login_id, user_id, ip, login_type FROM o
WHERE bad AND pbad AND epoch_us(login_at) - epoch_us(pat) < 1000000"""
CONSECUTIVE_FAILURES_BY_USER_SQL = f"""WITH {_ORDERED_SQL},
o AS (SELECT *, lag(login_id) OVER w AS pid, lag(bad) OVER w AS pbad, lag(login_at) OVER w AS pat FROM l
      WINDOW w AS (PARTITION BY user_id ORDER BY login_at, login_id))
SELECT login_id, pid AS first_login_id, user_id, login_at FROM o
WHERE bad AND pbad AND epoch_us(login_at) - epoch_us(pat) < 1000000"""
RULE_PATTERN_ALERTS_SQL = f"""WITH {_ORDERED_SQL},
o AS (SELECT *, lag(login_id) OVER w AS pid, lag(bad) OVER w AS pbad, lag(login_at) OVER w AS pat FROM l
      WINDOW w AS (PARTITION BY user_id ORDER BY login_at, login_id)),
m AS (SELECT * FROM o WHERE bad AND pbad AND epoch_us(login_at) - epoch_us(pat) < 1000000)
SELECT login_id AS match_id, 'next' AS step, login_id, user_id, login_at FROM m
UNION ALL SELECT m.login_id, 'begin', l.login_id, l.user_id, l.login_at FROM m JOIN l ON l.login_id = m.pid"""
TAG_RUN_DAY_SQL = """SELECT DISTINCT ON (login_id) login_id, '20260305' AS today, '20260304' AS yesterday,
  coalesce(CAST(login_at AS DATE) = DATE '2026-03-05', false) AS is_today FROM logins"""
