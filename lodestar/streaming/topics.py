"""Topics kept as tables: what a job publishes, numbered onward in each partition as a message bus does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.sequences import running_count
from lodestar.streaming.offsets import read_batches
from lodestar.streaming.runner import write_batch

SCHEMA = "kafka_partition int, msg_offset bigint, msg_key string, value string, batch_id bigint"


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """(kafka_partition, msg_offset, msg_key, value, batch_id) of everything published so far."""
    return read_batches(spark, topic, SCHEMA)


def publish(rows: DataFrame, topic: str, batch_id: int, key: str, value: str, order: list[str], bucket: Column,
            partitions: int = 6) -> None:
    """Add a batch of text messages to a topic, in ``order`` within each partition; messages of one key share a partition.

    A batch published again replaces itself and keeps its numbers, so a replay adds nothing. ``bucket`` must not fall
    as ``order`` rises: no task sorts more than one bucket of a partition.
    """
    before = (read_topic(rows.sparkSession, topic).where(F.col("batch_id") < batch_id)
              .groupBy(F.col("kafka_partition").alias("__of"))
              .agg((F.max("msg_offset") + 1).alias("__next")))
    dealt = rows.withColumn("__to", F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int"))
    numbered = running_count(dealt, ["__to"], order, bucket, out="__n")
    messages = numbered.join(F.broadcast(before), F.col("__to") == F.col("__of"), "left").select(
        F.col("__to").alias("kafka_partition"), (F.coalesce("__next", F.lit(0)) + F.col("__n") - 1).cast("bigint").alias("msg_offset"),
        F.col(key).cast("string").alias("msg_key"), F.col(value).alias("value"))
    write_batch(messages, topic, batch_id)
