"""Feeding one stream to several outputs, computing each micro-batch once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lodestar.streaming.runner import run_to_end, with_trigger, write_batch


def to_table(root: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """An output that stores each batch in its own folder under ``root``."""
    return lambda batch, batch_id: write_batch(batch, root, batch_id, fmt)


def to_console(rows: int = 20) -> Callable[[DataFrame, int], None]:
    """An output that prints the first rows of each batch."""
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}")
        batch.show(rows, truncate=False)
    return show


def fan_out(sinks: list[Callable[[DataFrame, int], None]]) -> Callable[[DataFrame, int], None]:
    """An output that computes each batch once (persisted), hands it to every sink, then releases it."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for sink in sinks:
            sink(batch, batch_id)
        batch.unpersist()
    return each


def run_fan_out(stream: DataFrame, sinks: list[Callable[[DataFrame, int], None]], checkpoint: str,
                trigger: dict | None = None, timeout_s: float | None = None):
    """Feed a stream to several sinks."""
    writer = stream.writeStream.foreachBatch(fan_out(sinks)).option("checkpointLocation", checkpoint)
    return run_to_end(with_trigger(writer, trigger).start(), timeout_s)
