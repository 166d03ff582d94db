"""Equi-joins that stay parallel when one key holds a large share of the rows.

A join emits, for each key, (left rows) x (right rows) pairs in the task that owns the key. Keys with more
pairs than one task should make are split: their left rows are spread over numbered parts by a hash of the
row, and their right rows are copied to each part. All other keys are one part. The plan is the same with
and without such keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_join(left: DataFrame, right: DataFrame, key: str, work: DataFrame, per_task: int,
               condition: Column | None = None) -> DataFrame:
    """Inner equi-join on ``key`` (plus an optional ``condition``) with at most about ``per_task`` pairs a part.

    ``work`` has (key, pairs), the pairs that each key makes at most. Only keys beyond ``per_task`` are sent to
    the tasks; each stands for so many pairs that the list stays short beside the join's own work. Both sides
    are dealt over the configured shuffle partitions, which keeps small inputs with a large outcome parallel.
    """
    hot = F.broadcast(work.where(F.col("pairs") > per_task)
                      .select(key, F.ceil(F.col("pairs") / per_task).cast("int").alias("__parts")))
    parts = F.coalesce("__parts", F.lit(1))
    dealt = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), key, "__part"
    row = F.xxhash64(*(F.col(c) for c in left.columns))
    spread = left.join(hot, key, "left").withColumn("__part", F.pmod(row, parts).cast("int")).drop("__parts")
    copied = right.join(hot, key, "left").withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("__parts")
    joined = spread.repartition(*dealt).join(copied.repartition(*dealt), [key, "__part"])
    return (joined if condition is None else joined.where(condition)).drop("__part")
