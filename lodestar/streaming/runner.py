"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments; default: process what is available, then stop."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish; raise its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Replace this batch's own output folder (idempotent on replay)."""
    df.write.mode("overwrite").format(fmt).save(batch_path(root, batch_id))
