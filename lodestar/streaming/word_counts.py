"""Streaming word counts: per-batch counts with an offset ledger, and a blacklist filter with a
running total of removed occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import text
from lodestar.streaming.offsets import read_batches, run_along_offsets
from lodestar.streaming.runner import write_batch


def words_of(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("value").isNotNull()).select(F.explode(text.space_tokens(F.col("value"))).alias("word"))


def run_batch_word_count(messages: DataFrame, root: str, **bounds: int) -> None:
    """Count words within each batch of records, to ``root/counts/batch_id=N``; consumed ranges go to ``root/ledger``.

    ``bounds`` are those of ``run_along_offsets``, which also says how a later run carries on.
    """
    def each(records: DataFrame, batch_id: int) -> None:
        write_batch(words_of(records).groupBy("word").agg(F.count(F.lit(1)).alias("num")), f"{root}/counts", batch_id)

    run_along_offsets(messages, each, root, **bounds)


def run_blacklist_word_count(messages: DataFrame, blacklist: DataFrame, root: str, **bounds: int) -> None:
    """Per batch, to ``root/out/batch_id=N``: counts of words not on the blacklist, and the total occurrences removed.

    Spark broadcasts the blacklist to every task as long as its bytes allow. ``bounds`` are those of
    ``run_along_offsets``, which also says how a later run carries on.
    """
    bl = blacklist.select("word").where(F.col("word").isNotNull()).distinct()

    def each(records: DataFrame, batch_id: int) -> None:
        counts = words_of(records).groupBy("word").agg(F.count(F.lit(1)).alias("num")).persist()
        kept = counts.join(bl, "word", "left_anti").select(F.lit("kept").alias("kind"), "word", "num")
        dropped = counts.join(bl, "word", "left_semi").agg(F.coalesce(F.sum("num"), F.lit(0)).alias("num")).select(
            F.lit("dropped_total").alias("kind"), F.lit(None).cast("string").alias("word"), "num")
        write_batch(kept.unionByName(dropped), f"{root}/out", batch_id)
        counts.unpersist()

    run_along_offsets(messages, each, root, **bounds)


def blacklist_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Whole-stream result from the per-batch outputs: kept counts per word and one dropped total."""
    per_batch = read_batches(spark, out_dir, "kind string, word string, num bigint, batch_id bigint")
    kept = per_batch.where(F.col("kind") == "kept").groupBy("kind", "word").agg(F.sum("num").alias("num"))
    # A global aggregate yields exactly one row, also when nothing was dropped.
    dropped = per_batch.agg(F.coalesce(F.sum(F.when(F.col("kind") == "dropped_total", F.col("num"))), F.lit(0))
                            .cast("bigint").alias("num")).select(
        F.lit("dropped_total").alias("kind"), F.lit(None).cast("string").alias("word"), "num")
    return kept.unionByName(dropped)
