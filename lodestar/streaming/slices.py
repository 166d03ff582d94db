"""Results of a stream that stay right when rows come late, kept slice by slice.

Each micro-batch stores its rows by time slice, beside those of earlier batches. It then works out the
slices it touched anew from all of their rows. The result depends neither on arrival order nor on where
batches begin, no state is held in memory, and a late row costs the work of its slice alone. A replayed
batch overwrites what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.streaming.offsets import read_batches
from lodestar.streaming.runner import run_to_end, with_trigger, write_batch


def run_by_slice(stream: DataFrame, rows_of: Callable[[DataFrame], DataFrame],
                 derive: Callable[[DataFrame, int], DataFrame], root: str, trigger: dict | None = None):
    """Write ``derive(rows, batch_id)`` of every micro-batch's slices to ``root/out``.

    ``rows_of(batch)`` gives the rows to store, with a whole number ``slice``. ``derive`` gets all stored
    rows of the touched slices; their ``batch_id`` tells the new ones.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        rows = rows_of(batch).withColumn("batch_id", F.lit(batch_id))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "slice").parquet(f"{root}/rows"))
        if batch.isEmpty():
            return
        stored = batch.sparkSession.read.schema(rows.schema).parquet(f"{root}/rows")
        touched = stored.where(F.col("batch_id") == batch_id).select("slice").distinct()
        write_batch(derive(stored.join(touched, "slice", "left_semi"), batch_id), f"{root}/out", batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/checkpoint")
    return run_to_end(with_trigger(writer, trigger).start())


def last_results(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """What the last batch that touched a slice found there; ``schema`` names the columns, ``slice`` among them.

    Rows that a later batch no longer found are gone, even if it found none at all.
    """
    stored = read_batches(spark, f"{root}/rows", "slice bigint, batch_id bigint")
    last = stored.groupBy("slice").agg(F.max("batch_id").alias("batch_id"))
    found = read_batches(spark, f"{root}/out", f"{schema}, batch_id bigint")
    return found.join(last, ["slice", "batch_id"], "left_semi").drop("slice", "batch_id")
