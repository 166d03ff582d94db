"""Keyword matching on a stream against a keyword list that grows while the stream runs.

Each micro-batch re-reads the keyword table, so keywords added since the previous batch apply at
once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lodestar.operators.lookup import match_keywords
from lodestar.streaming.runner import run_to_end, with_trigger, write_batch


def run_keyword_hits(stream: DataFrame, load_keywords: Callable[[], DataFrame], out_dir: str, checkpoint: str,
                     keep: list[str], trigger: dict | None = None, timeout_s: float | None = None):
    """Match every micro-batch against the keyword list as it is when the batch runs."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(match_keywords(batch, load_keywords(), keep=keep), out_dir, batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run_to_end(with_trigger(writer, trigger).start(), timeout_s)
