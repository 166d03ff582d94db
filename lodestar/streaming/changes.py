"""Change capture: keep a table in step with a change-log stream as numbered versions.

The table is split into parts by a hash of its keys, and each part has its own versions. A batch reads and writes
only the parts that it has changes for, so its work follows the batch and not the table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lodestar.operators.changes import apply_changes, current_rows
from lodestar.streaming.runner import run_to_end, with_trigger

_PLACE = re.compile(r"(.*/version=(\d+)/part=(\d+))/")


def latest_parts(spark: SparkSession, target: str, until: int | None = None) -> dict[int, str]:
    """The folder of each part's newest version, at most ``until``; from the file listing, no data is read."""
    try:
        files = spark.read.parquet(target).inputFiles()
    except AnalysisException:
        return {}
    places = sorted((int(m[2]), int(m[3]), m[1]) for m in {_PLACE.match(f) for f in files} if m)
    return {part: folder for version, part, folder in places if until is None or version <= until}


def run_change_capture(stream: DataFrame, target: str, keys: list[str], seq: str, checkpoint: str,
                       trigger: dict | None = None, timeout_s: float | None = None, parts: int = 16):
    """Apply each micro-batch of changes to the target as a new version of the parts that it touches.

    Batch N reads each part as of version N at most and writes version N + 1, so a replayed batch rewrites the same
    version. Delete markers stay in the parts so that a late, older change cannot bring a deleted row back. Choose
    ``parts`` so that one fits a task; the number must stay the same for the life of the table.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")).persist()
        touched = [r.part for r in changed.select("part").distinct().collect()]
        present = latest_parts(spark, target, batch_id)
        folders = [present[p] for p in touched if p in present]
        prior = spark.read.option("basePath", target).parquet(*folders).drop("version") if folders else None
        state = apply_changes(prior, changed, ["part", *keys], seq)
        state.repartition(parts, "part").write.mode("overwrite").partitionBy("part").parquet(f"{target}/version={batch_id + 1}")
        changed.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run_to_end(with_trigger(writer, trigger).start(), timeout_s)


def current_table(spark: SparkSession, target: str, schema: str, op: str = "op") -> DataFrame:
    """Live rows of every part's newest version, with the columns of ``schema``; no rows before the first change."""
    folders = latest_parts(spark, target)
    return current_rows(spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema), op)
