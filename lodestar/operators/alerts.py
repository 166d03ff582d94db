"""Threshold alerting: as-of settings, per-window positions, flags, hold and release.

An alert is below (flag 0), at (1) or above (2) its word's threshold count within a tumbling
window. Below-threshold alerts are held and released together with the alert that reaches the
threshold; above-threshold alerts pass straight on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.sequences import next_flagged, running_count


def setting_ranges(settings: DataFrame, key: str, since: str, value: str) -> DataFrame:
    """Validity ranges [valid_from, valid_to) per key; equal start times keep the largest non-null
    value. The last range is open-ended."""
    one = settings.groupBy(key, since).agg(F.max(value).alias(value))
    w = Window.partitionBy(key).orderBy(since)
    return one.select(key, F.col(since).alias("valid_from"), F.lead(since).over(w).alias("valid_to"), value)


def attach_as_of(events: DataFrame, ranges: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Left range join: each event gets the value of the range containing its time, or null.

    Spark broadcasts the ranges if their bytes allow, and otherwise shuffles both sides by the key.
    """
    r = ranges.withColumnRenamed(key, "__k")
    cond = ((F.col(key) == F.col("__k")) & (F.col(ts) >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col(ts) < F.col("valid_to"))))
    return events.join(r, cond, "left").drop("__k", "valid_from", "valid_to")


def _slice(ts: str) -> Column:
    """Windows are counted and searched in slices of ten seconds, so no task sorts the whole window of a busy word."""
    return F.floor(F.unix_seconds(ts) / 10)


def flag_by_threshold(alerts: DataFrame, key: str, ts: str, order: list[str], size: str = "5 minutes") -> DataFrame:
    """Position n within (key, tumbling window) and flag 0/1/2 against the row's own threshold.

    ``order`` starts with ``ts``.
    """
    windows = alerts.withColumn("window_start", F.window(ts, size).start)
    flagged = running_count(windows, [key, "window_start"], order, _slice(ts))
    t = F.col("threshold")
    return flagged.withColumn(
        "flag", F.when(t.isNull(), F.lit(None)).when(F.col("n") < t, 0).when(F.col("n") == t, 1).otherwise(2)
        .cast("int"))


def released_at(flagged: DataFrame, key: str, ts: str, order: list[str]) -> DataFrame:
    """Flags 1 and 2 are released at once; flag 0 at the window's next flag-1 row, if any. ``order`` starts with ``ts``."""
    nxt = next_flagged(flagged, [key, "window_start"], order, _slice(ts), F.col("flag") == 1, ts, "__next")
    rel = (F.when(F.col("flag").isin(1, 2), F.col(ts)).when(F.col("flag") == 0, F.col("__next")))
    return nxt.withColumn("released_at", rel).drop("__next")


def route_rows(df: DataFrame, routes: dict) -> dict[str, DataFrame]:
    """Split rows into named branches by predicate (a row may fall in none)."""
    return {name: df.where(F.coalesce(cond, F.lit(False))) for name, cond in routes.items()}


def hold_and_release(flagged: DataFrame, key: str, ts: str) -> DataFrame:
    """The alerts the job emits, with ``emitted_at``.

    Branches by flag: flag 2 passes on, flag 1 is emitted and releases held rows, flag 0 is held
    in a keyed store until a later flag-1 row of its word and window fetches and removes it.
    Held rows whose window closes without a flag-1 row expire unreleased.
    """
    br = route_rows(flagged, {"held": F.col("flag") == 0, "release": F.col("flag") == 1,
                              "pass": F.col("flag") == 2})
    releases = br["release"].select(
        F.col(key).alias("__k"), F.col("window_start").alias("__w"), F.col("n").alias("__n"),
        F.col(ts).alias("__t"))
    held = br["held"].join(
        releases, (F.col(key) == F.col("__k")) & (F.col("window_start") == F.col("__w")) & (F.col("__n") > F.col("n")))
    first_release = [c for c in br["held"].columns]
    released = (held.groupBy(*first_release).agg(F.min(F.struct("__n", "__t")).alias("__r"))
                .withColumn("emitted_at", F.col("__r.__t")).drop("__r"))
    now = [br["release"].withColumn("emitted_at", F.col(ts)), br["pass"].withColumn("emitted_at", F.col(ts))]
    return released.unionByName(now[0]).unionByName(now[1])
