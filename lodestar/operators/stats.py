"""Column statistics of fixed-width numeric arrays: summaries, correlation matrices, chi-square.

Per-dimension aggregates explode each row into (dim, value) and aggregate by dim with partial
aggregation, so each task sends at most one partial row per dimension. Matrices come from Spark
ML's distributed statistics; only the dims-by-dims result reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest, Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def explode_dims(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    return df.select(*(keep or []), F.posexplode(col).alias("dim", "x")).withColumn("dim", F.col("dim").cast("int"))


def summarize(df: DataFrame, col: str) -> DataFrame:
    """(dim, mean, variance): unbiased variance, null for a single row."""
    return explode_dims(df, col).groupBy("dim").agg(F.avg("x").alias("mean"), F.var_samp("x").alias("variance"))


def weighted_summary(df: DataFrame, col: str, weight: str) -> DataFrame:
    """Weighted mean and weighted unbiased variance: sum(w (x - mean)^2) / (W - W2 / W)."""
    rows = explode_dims(df.where(F.col(weight).isNotNull()), col, [weight])
    means = rows.groupBy("dim").agg((F.sum(F.col(weight) * F.col("x")) / F.sum(weight)).alias("__mean"),
                                    F.sum(weight).alias("__w1"), F.sum(F.col(weight) ** 2).alias("__w2"))
    # One row per dimension: the array width bounds this side.
    dev = rows.join(F.broadcast(means), "dim").groupBy("dim", "__mean", "__w1", "__w2").agg(
        F.sum(F.col(weight) * (F.col("x") - F.col("__mean")) ** 2).alias("__ss"))
    divisor = F.col("__w1") - F.col("__w2") / F.col("__w1")
    return dev.select("dim", F.col("__mean").alias("mean"),
                      F.when(divisor != 0, F.col("__ss") / divisor).alias("variance"))


def correlation_matrix(spark: SparkSession, df: DataFrame, col: str, method: str = "pearson") -> DataFrame:
    """(i, j, corr) for every pair of dimensions; 1.0 on the diagonal, null where a dimension is
    constant. Spearman ranks give tied values their average rank. Without rows there are no pairs."""
    vec = df.select(array_to_vector(col).alias("v"))
    matrix = [] if df.isEmpty() else Correlation.corr(vec, "v", method).first()[0].toArray()
    size = len(matrix)
    rows = []
    for i in range(size):
        for j in range(size):
            v = float(matrix[i][j])
            rows.append((i, j, 1.0 if i == j else (None if math.isnan(v) else v)))
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
                           T.StructField("corr", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def chi_square(df: DataFrame, col: str, label: str, dims: list[int]) -> DataFrame:
    """Pearson chi-square independence test of each listed categorical dimension against the label; no results without rows."""
    if df.isEmpty():
        return df.sparkSession.createDataFrame([], "feature int, statistic double, dof int, p_value double")
    vec = df.select(array_to_vector(F.array(*[F.col(col)[d] for d in dims])).alias("v"), F.col(label).alias("y"))
    res = ChiSquareTest.test(vec, "v", "y", flatten=True)
    mapping = F.element_at(F.array(*[F.lit(d) for d in dims]), F.col("featureIndex") + 1)
    return res.select(mapping.cast("int").alias("feature"), F.col("statistic").alias("statistic"),
                      F.col("degreesOfFreedom").cast("int").alias("dof"), F.col("pValue").alias("p_value"))
