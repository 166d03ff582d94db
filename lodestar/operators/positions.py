"""Global row positions in a sort order without moving all rows into one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: str, out: str = "pos", buckets: int = 64,
                    relative_error: float = 0.001) -> DataFrame:
    """0-based position of each row in ascending ``order`` (ties by the remaining columns' order
    are not defined; give a unique column for a total order).

    Rows are split into ordered ranges by approximate quantiles of ``order``; each range numbers
    its rows in parallel and adds the row count of all earlier ranges (a small table of one
    count per range).
    """
    splits = sorted(set(df.approxQuantile(order, [i / buckets for i in range(1, buckets)], relative_error)))
    edges = [float("-inf"), *(splits or [0.0]), float("inf")]
    ranged = Bucketizer(splits=edges, inputCol="__o", outputCol="__r").transform(
        df.withColumn("__o", F.col(order).cast("double")))
    counts = ranged.groupBy("__r").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__r", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    inside = Window.partitionBy("__r").orderBy(order)
    numbered = ranged.withColumn("__i", F.row_number().over(inside) - 1)
    return (numbered.join(F.broadcast(offsets), "__r")
            .withColumn(out, (F.col("__off") + F.col("__i")).cast("bigint"))
            .drop("__o", "__r", "__i", "__off"))
