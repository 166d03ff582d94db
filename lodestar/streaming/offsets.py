"""Streams along message offsets: batches of bounded size that a ledger lets any later run carry on from.

The stream source here emits no records but the offset range that each batch covers in each topic partition, so
it holds a few numbers however large the bus is. The records of a range are then read by Spark from the table that
holds them, with the range pushed down to the scan. All deliveries of a record have its offset and so fall into one
batch, where they are made one: no state of records seen is kept.

Progress is in the ledger alone. A batch's ranges are added after its output, so a run that follows a failure
starts where the last whole batch ended and replaces what the broken one left.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.utils import AnalysisException

from lodestar.sources.messages import distinct_records
from lodestar.streaming.runner import write_batch

RANGES = "topic string, kafka_partition int, from_offset bigint, until_offset bigint"
LEDGER = f"{RANGES}, batch_id bigint"

Offsets = dict[str, dict[str, int]]


class OffsetRange(InputPartition):
    def __init__(self, topic: str, partition: str, start: int, end: int):
        self.row = (topic, int(partition), start, end)


class OffsetRangeReader(DataSourceStreamReader):
    """From ``starts`` towards ``ends`` (both ``{topic: {partition: offset}}``), ``limit`` offsets of a partition at a time."""

    def __init__(self, starts: Offsets, ends: Offsets, limit: int):
        self.starts, self.ends, self.limit = starts, ends, limit
        self.at = starts

    def initialOffset(self) -> Offsets:
        return self.starts

    def latestOffset(self) -> Offsets:
        self.at = {topic: {p: max(self.at[topic][p], min(self.at[topic][p] + self.limit, end)) for p, end in ends.items()}
                   for topic, ends in self.ends.items()}
        return self.at

    def partitions(self, start: Offsets, end: Offsets) -> list[OffsetRange]:
        return [OffsetRange(topic, p, start[topic][p], until) for topic, untils in end.items()
                for p, until in untils.items() if start[topic][p] < until]

    def read(self, partition: OffsetRange) -> Iterator[tuple]:
        yield partition.row


class OffsetRanges(DataSource):
    @classmethod
    def name(cls) -> str:
        return "offset_ranges"

    def schema(self) -> str:
        return RANGES

    def streamReader(self, schema) -> OffsetRangeReader:
        return OffsetRangeReader(json.loads(self.options["starts"]), json.loads(self.options["ends"]), int(self.options["limit"]))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """What all batches have written under ``root`` so far; no rows before the first one."""
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def offset_ranges(batch: DataFrame) -> DataFrame:
    """(topic, kafka_partition, from_offset, until_offset) of a batch's records; until is exclusive."""
    return batch.groupBy("topic", "kafka_partition").agg(
        F.min("msg_offset").alias("from_offset"), (F.max("msg_offset") + 1).alias("until_offset"))


def as_offsets(ranges: DataFrame, offset: str) -> Offsets:
    """``{topic: {partition: offset}}``: one number for each topic partition."""
    out: Offsets = {}
    for r in ranges.collect():
        out.setdefault(r.topic, {})[str(r.kafka_partition)] = int(r[offset])
    return out


def starting_offsets(ledger: DataFrame) -> str:
    """The message bus's ``startingOffsets`` that carry on after everything in the ledger."""
    ends = ledger.groupBy("topic", "kafka_partition").agg(F.max("until_offset").alias("until_offset"))
    return json.dumps(as_offsets(ends, "until_offset"))


def run_along_offsets(messages: DataFrame, each: Callable[[DataFrame, int], None], root: str, batches: int = 4,
                      limit: int | None = None) -> None:
    """Hand the records that the ledger under ``root`` doesn't cover to ``each(records, batch_id)``, batch by batch.

    ``messages`` is a table of bus records; offsets of a partition may have gaps. A batch takes at most ``limit``
    offsets of each partition; without a limit, the longest backlog is cut into ``batches``. ``each`` must replace what
    an earlier try of the same batch has written.
    """
    spark = messages.sparkSession
    ledger = read_batches(spark, f"{root}/ledger", LEDGER)
    first_batch = ledger.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
    there = offset_ranges(messages).persist()
    ends, starts = as_offsets(there, "until_offset"), as_offsets(there, "from_offset")
    there.unpersist()
    for topic, offsets in json.loads(starting_offsets(ledger)).items():
        for partition, offset in offsets.items():
            if partition in starts.get(topic, {}):
                starts[topic][partition] = min(offset, ends[topic][partition])
    backlog = max((end - starts[t][p] for t, e in ends.items() for p, end in e.items()), default=0)
    if not backlog:
        return

    def one(ranges: DataFrame, batch_id: int) -> None:
        within = [(F.col("topic") == r.topic) & (F.col("kafka_partition") == r.kafka_partition)
                  & (F.col("msg_offset") >= r.from_offset) & (F.col("msg_offset") < r.until_offset) for r in ranges.collect()]
        records = distinct_records(messages.where(reduce(lambda a, b: a | b, within))).persist()
        each(records, first_batch + batch_id)
        write_batch(offset_ranges(records), f"{root}/ledger", first_batch + batch_id)
        records.unpersist()

    spark.dataSource.register(OffsetRanges)
    query = (spark.readStream.format("offset_ranges").option("starts", json.dumps(starts)).option("ends", json.dumps(ends))
             .option("limit", limit or -(-backlog // batches)).load()
             .writeStream.foreachBatch(one).option("checkpointLocation", f"{root}/runs/{uuid.uuid4().hex[:12]}").start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
