"""Stateful stream operators built on ``applyInPandasWithState``.

Threshold alerting keeps, per (word, window), the window's alerts in keyed state until the
watermark passes the window's end, then numbers them in event-time order, flags them and emits
held alerts together with the alert that releases them. Because a window is processed only when
it is final, the result equals the batch job's, whatever order the rows arrive in; the state of a
window is removed when it is emitted.

Running counts keep one number per key and number each micro-batch's rows in order.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from lodestar.streaming.runner import run_to_end, with_trigger

_ALERT_STATE = ("parts array<int>, offsets array<bigint>, times array<bigint>, thresholds array<int>, "
                "window_end bigint")
ALERT_OUTPUT = ("kafka_partition int, msg_offset bigint, word string, event_time timestamp, flag int, "
                "released_at timestamp")


def flag_window(parts, offsets, times_us, thresholds) -> pd.DataFrame:
    """Flags and release times of one (word, window), rows in (time, partition, offset) order."""
    order = np.lexsort((np.asarray(offsets), np.asarray(parts), np.asarray(times_us)))
    rows = pd.DataFrame({"kafka_partition": np.asarray(parts)[order], "msg_offset": np.asarray(offsets)[order],
                         "t": np.asarray(times_us)[order], "threshold": pd.array(np.asarray(thresholds, dtype=object)[order],
                                                                                   dtype="Int64")})
    n = np.arange(1, len(rows) + 1)
    th = rows["threshold"]
    flag = pd.array([None if pd.isna(t) else (0 if k < t else (1 if k == t else 2)) for k, t in zip(n, th)],
                    dtype="Int64")
    released = [None] * len(rows)
    pending: list[int] = []
    for i in range(len(rows)):
        f = flag[i]
        if pd.isna(f):
            continue
        if f == 0:
            pending.append(i)
        else:
            released[i] = rows["t"].iloc[i]
            if f == 1:
                for j in pending:
                    released[j] = rows["t"].iloc[i]
                pending = []
    rows["flag"] = flag
    rows["released"] = released
    return rows


def _to_ts(us) -> dt.datetime | None:
    if us is None or pd.isna(us):
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(us))


def _alert_window_fn(key, batches, state):
    word, window_start = key
    if state.hasTimedOut:
        parts, offsets, times_us, thresholds, _ = state.get
        state.remove()
        out = flag_window(parts, offsets, times_us, thresholds)
        yield pd.DataFrame({
            "kafka_partition": out["kafka_partition"].astype("int32"), "msg_offset": out["msg_offset"].astype("int64"),
            "word": word, "event_time": [_to_ts(t) for t in out["t"]],
            "flag": out["flag"], "released_at": [_to_ts(t) for t in out["released"]]})
        return
    parts, offsets, times_us, thresholds, window_end = state.get if state.exists else ([], [], [], [], None)
    parts, offsets, times_us, thresholds = list(parts), list(offsets), list(times_us), list(thresholds)
    for pdf in batches:
        parts += pdf["kafka_partition"].astype(int).tolist()
        offsets += pdf["msg_offset"].astype("int64").tolist()
        times_us += pdf["event_us"].astype("int64").tolist()
        thresholds += [None if pd.isna(t) else int(t) for t in pdf["threshold"]]
        window_end = int(pdf["window_end_ms"].iloc[0])
    state.update((parts, offsets, times_us, thresholds, window_end))
    state.setTimeoutTimestamp(window_end)
    yield pd.DataFrame({c: [] for c in ["kafka_partition", "msg_offset", "word", "event_time", "flag", "released_at"]})


def hold_and_release_stream(alerts: DataFrame, size: str = "5 minutes", delay: str = "0 seconds") -> DataFrame:
    """Streaming hold-and-release over parsed alerts with thresholds attached
    (kafka_partition, msg_offset, word, event_time, threshold). Rows later than the watermark
    (max event time - ``delay``) are dropped."""
    win = F.window("event_time", size)
    prepared = (alerts.withWatermark("event_time", delay)
                .withColumn("window_start", win.start)
                .withColumn("window_end_ms", F.unix_millis(win.end))
                .withColumn("event_us", F.unix_micros("event_time")))
    return prepared.groupBy("word", "window_start").applyInPandasWithState(
        _alert_window_fn, ALERT_OUTPUT, _ALERT_STATE, "append", GroupStateTimeout.EventTimeTimeout)


#: Words share the state of a window in so many parts, as a call of Python for each word costs far more than its few alerts.
PARTS = 8
_HELD = "words array<string>, seen array<bigint>, held array<string>, offsets array<bigint>, times array<bigint>"
_RELEASED = "feed_offset bigint, word string, event_us bigint, window_us bigint, flag int"


def _release(key, batches, state):
    """Number each word's new alerts of a window; emit those at or over the threshold and all they release."""
    _, window_us, end_ms = key
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(list(batches)).sort_values("feed_offset")
    watermark = state.getCurrentWatermarkMs()
    if end_ms <= watermark and not state.exists:
        return  # the window's earlier alerts are forgotten, so a position can't be told
    words, seen, held, offsets, times = map(list, state.get) if state.exists else ([], [], [], [], [])
    codes, names = pd.factorize(np.array([*words, *held, *rows["word"]], dtype=object))
    known, waiting, word = np.split(codes, [len(words), len(words) + len(held)])
    total = np.zeros(len(names), np.int64)
    total[known] = seen
    n = total[word] + pd.Series(word).groupby(word).cumcount().to_numpy() + 1
    total += np.bincount(word, minlength=len(names))
    threshold = rows["threshold"].to_numpy(dtype="float64", na_value=np.nan)
    flag = np.select([n < threshold, n == threshold, n > threshold], [0, 1, 2], -1)
    reached, last = np.flatnonzero(flag == 1), np.full(len(names), -1)
    np.maximum.at(last, word[reached], reached)
    hold = (flag == 0) & (np.arange(len(rows)) > last[word])
    now, freed = (flag >= 0) & ~hold, last[waiting] >= 0
    before = waiting, np.array(offsets, np.int64), np.array(times, np.int64)
    new = word, rows["feed_offset"].to_numpy("int64"), rows["event_us"].to_numpy("int64")
    kept, out = ([np.concatenate([x[i], y[j]]) for x, y in zip(before, new)] for i, j in ((~freed, hold), (freed, now)))
    state.update((names.tolist(), total.tolist(), names[kept[0]].tolist(), kept[1].tolist(), kept[2].tolist()))
    state.setTimeoutTimestamp(int(max(end_ms, watermark + 1)))
    yield pd.DataFrame({"feed_offset": out[1], "word": names[out[0]], "event_us": out[2], "window_us": window_us,
                        "flag": np.concatenate([np.zeros(freed.sum(), np.int64), flag[now]])})


def _part() -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(PARTS))


def release_alerts(alerts: DataFrame, size: str = "5 minutes", delay: str = "70 minutes") -> DataFrame:
    """(feed_offset, word, event_time, window_start, flag) of a live feed's alerts as they are released.

    ``alerts`` has feed_offset, arrived_at, word, event_time and threshold. Of a word's alerts in a window,
    those below the threshold (flag 0) are held in keyed state across micro-batches. The one that reaches it
    (1) releases them, and those above it (2) pass at once. A window is forgotten ``delay`` after its end.
    """
    window = F.window("event_time", size)
    # Copies of an alert carry one arrival time, so the state that finds them needs to last no longer than the delay.
    once = alerts.withWatermark("arrived_at", delay).dropDuplicates(["feed_offset", "arrived_at"])
    rows = once.select("feed_offset", "arrived_at", "word", "threshold", F.unix_micros("event_time").alias("event_us"),
                       F.unix_micros(window.start).alias("window_us"), F.unix_millis(window.end).alias("end_ms"))
    released = rows.withColumn("part", _part()).groupBy("part", "window_us", "end_ms").applyInPandasWithState(
        _release, _RELEASED, _HELD, "append", GroupStateTimeout.EventTimeTimeout)
    return released.select("feed_offset", "word", F.timestamp_micros("event_us").alias("event_time"),
                           F.timestamp_micros("window_us").alias("window_start"), "flag")


def _early_totals(every: int):
    def count(key, batches, state):
        """Add new alerts to their words' totals in a window; report each multiple of ``every``, and the totals at the end."""
        _, window_us, end_ms = key
        totals = dict(zip(*state.get)) if state.exists else {}
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"word": [*totals], "window_us": window_us, "final": True, "total": [*totals.values()]})
            return
        watermark = state.getCurrentWatermarkMs()
        new = Counter(word for batch in batches for word in batch["word"] if word)
        if not state.exists and (not new or end_ms <= watermark):
            return  # heartbeats, or a window that has been reported and forgotten
        reached = []
        for word, n in new.items():
            seen = totals.get(word, 0)
            totals[word] = seen + n
            reached += [(word, total) for total in range(seen - seen % every + every, seen + n + 1, every)]
        state.update(([*totals], [*totals.values()]))
        state.setTimeoutTimestamp(int(max(end_ms, watermark + 1)))
        yield pd.DataFrame({"word": [w for w, _ in reached], "window_us": window_us, "final": False, "total": [t for _, t in reached]})
    return count


def early_totals(alerts: DataFrame, every: int = 10, size: str = "5 minutes", delay: str = "70 minutes") -> DataFrame:
    """(word, window_start, final, total) of a live feed's alerts, reported while their window is still open.

    ``alerts`` has feed_offset, arrived_at, word and event_time. Every ``every``-th alert of a word in a window reports the
    total so far. The final total follows when arrivals are ``delay`` past the window's end; alerts without a word
    only tell that time has passed. State is one number for each word and open window.
    """
    window = F.window("event_time", size)
    once = alerts.withWatermark("arrived_at", delay).dropDuplicates(["feed_offset", "arrived_at"])
    rows = once.select("arrived_at", "word", F.unix_micros(window.start).alias("window_us"), F.unix_millis(window.end).alias("end_ms"))
    totals = rows.withColumn("part", _part()).groupBy("part", "window_us", "end_ms").applyInPandasWithState(
        _early_totals(every), "word string, window_us bigint, final boolean, total bigint",
        "words array<string>, seen array<bigint>", "append",
        GroupStateTimeout.EventTimeTimeout)
    return totals.select("word", F.timestamp_micros("window_us").alias("window_start"), "final", "total")


def _running_fn(order: list[str], key_col: str, out: str):
    def fn(key, batches, state):
        seen = state.get[0] if state.exists else 0
        frames = [pdf for pdf in batches]
        if not frames:
            return
        pdf = pd.concat(frames).sort_values(order, kind="stable")
        pdf[out] = np.arange(seen + 1, seen + 1 + len(pdf), dtype="int64")
        state.update((int(seen + len(pdf)),))
        yield pdf
    return fn


def running_count_stream(stream: DataFrame, key: str, order: list[str], out: str = "n") -> DataFrame:
    """Each row with its key's count so far (state: one number per key); rows of one micro-batch
    are numbered in ``order``, batches in arrival order."""
    schema = T.StructType([*stream.schema.fields, T.StructField(out, T.LongType())])
    return stream.groupBy(key).applyInPandasWithState(
        _running_fn(order, key, out), schema, "n bigint", "append", GroupStateTimeout.NoTimeout)


def run_republish(counted: DataFrame, value: str, out: str, checkpoint: str, fmt: str = "text",
                  options: dict | None = None, trigger: dict | None = None):
    """Publish one text column of a stream: ``fmt='kafka'`` with bus options, or a text folder."""
    writer = (counted.select(F.col(value).alias("value")).writeStream.format(fmt)
              .option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if fmt != "kafka":
        writer = writer.option("path", out)
    return run_to_end(with_trigger(writer, trigger).start())


_PAIR_STATE = "ts array<bigint>, ids array<bigint>, bad array<boolean>, last_ts bigint, last_id bigint, last_bad boolean"
PAIR_OUTPUT = "login_id bigint, first_login_id bigint, user_id bigint, login_at timestamp"


def _pairs_fn(within_us: int):
    def fn(key, batches, state):
        user = key[0]
        if state.exists:
            ts, ids, bad, last_ts, last_id, last_bad = state.get
            ts, ids, bad = list(ts), list(ids), list(bad)
        else:
            ts, ids, bad, last_ts, last_id, last_bad = [], [], [], None, None, None
        for pdf in batches:
            ts += pdf["us"].astype("int64").tolist()
            ids += pdf["login_id"].astype("int64").tolist()
            bad += pdf["bad"].astype(bool).tolist()
        watermark_us = state.getCurrentWatermarkMs() * 1000
        order = sorted(range(len(ts)), key=lambda i: (ts[i], ids[i]))
        done = [i for i in order if ts[i] <= watermark_us]
        rest = [i for i in order if ts[i] > watermark_us]
        out = []
        for i in done:
            if last_bad and bad[i] and ts[i] - last_ts < within_us:
                out.append((ids[i], last_id, user, _to_ts(ts[i])))
            last_ts, last_id, last_bad = ts[i], ids[i], bad[i]
        state.update(([ts[i] for i in rest], [ids[i] for i in rest], [bad[i] for i in rest], last_ts, last_id, last_bad))
        if rest:
            state.setTimeoutTimestamp(max(state.getCurrentWatermarkMs() + 1, min(ts[i] for i in rest) // 1000 + 1))
        elif last_ts is not None:
            # Keep the last login until rows that could follow it within the limit are final.
            state.setTimeoutTimestamp(max(state.getCurrentWatermarkMs() + 1, (last_ts + within_us) // 1000 + 1))
        if state.hasTimedOut and not rest and last_ts is not None and last_ts + within_us <= watermark_us:
            state.remove()
        yield pd.DataFrame(out, columns=["login_id", "first_login_id", "user_id", "login_at"])
    return fn


def consecutive_failures_stream(logins: DataFrame, failure, delay: str = "10 seconds", within_ms: int = 1000) -> DataFrame:
    """Per user, neighbouring failed logins less than ``within_ms`` apart, on a stream.

    Logins are buffered in keyed state until the watermark (max time - ``delay``) makes them
    final, then processed in (time, id) order with the user's previous final login carried in
    state, so the result matches the batch job for rows that are not late.
    """
    prepared = (logins.withWatermark("login_at", delay).dropDuplicates(["login_id", "login_at"])
                .select("user_id", "login_id", "login_at", F.unix_micros("login_at").alias("us"),
                        F.coalesce(failure, F.lit(False)).alias("bad")))
    return prepared.groupBy("user_id").applyInPandasWithState(
        _pairs_fn(within_ms * 1000), PAIR_OUTPUT, _PAIR_STATE, "append", GroupStateTimeout.EventTimeTimeout)
