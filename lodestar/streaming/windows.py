"""Event-time windowed counts on streams, emitted once per window after the watermark passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.sources.messages import RECORD_KEY
from lodestar.streaming.runner import run_to_end, with_trigger


def finalized_counts(stream: DataFrame, key: str, ts: str, size: str, slide: str | None, delay: str) -> DataFrame:
    """Counts per (window, key), each window final once the watermark (max time - ``delay``)
    passes its end; later rows are dropped. Redeliveries are removed first; the dedup key includes
    the event time so its state is released with the watermark."""
    watermarked = stream.withWatermark(ts, delay).dropDuplicates([*RECORD_KEY, ts])
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    counts = watermarked.groupBy(win.alias("w"), key).agg(F.count(F.lit(1)).alias("num"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "num")


def run_to_files(counts: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                 timeout_s: float | None = None):
    """Append final windows to Parquet files (each window written once)."""
    writer = (counts.writeStream.outputMode("append").format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint))
    return run_to_end(with_trigger(writer, trigger).start(), timeout_s)
