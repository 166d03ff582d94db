"""Message-bus records: batch and stream readers and record de-duplication.

A record is named by (topic, kafka_partition, msg_offset); a repeat of that name is a redelivery
of the same record, so every job counts it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.tables import SCHEMAS, read_table

RECORD_KEY = ["topic", "kafka_partition", "msg_offset"]


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def distinct_records(messages: DataFrame) -> DataFrame:
    """Each record once. Redeliveries are exact copies, so any copy is the record."""
    return messages.dropDuplicates(RECORD_KEY)


def topic_records(spark: SparkSession, tables_dir: str, *topics: str) -> DataFrame:
    """Distinct records of the given topics (the topic filter reaches the Parquet scan)."""
    msgs = read_messages(spark, tables_dir).where(F.col("topic").isin(*topics))
    return distinct_records(msgs)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet file, or folder of part files, read as a stream from the beginning.

    A stream source takes folders only, or a pattern; the pattern used here matches the table's path alone.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def read_bus(spark: SparkSession, bootstrap: str, topics: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to message-bus topics and decode keys and values as UTF-8 text.

    Needs the Kafka connector on the classpath; the output has the same columns as the
    ``messages`` table so every job runs on either.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
           .option("subscribe", topics).option("startingOffsets", starting_offsets).load())
    return raw.select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("produced_at"))


def write_bus(df: DataFrame, value: str, bootstrap: str, topic: str, checkpoint: str):
    """Publish one text column to a message-bus topic (needs the Kafka connector)."""
    return (df.select(F.col(value).alias("value")).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
