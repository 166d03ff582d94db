"""Statistics over the labelled sample vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import stats
from lodestar.sources.tables import read_table

CATEGORICAL_DIMS = [6, 7, 8]


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "samples")


def vector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.summarize(_samples(spark, tables_dir), "features").select("dim", "mean", "variance")


def weighted_vector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.weighted_summary(_samples(spark, tables_dir), "features", "weight")


def pearson_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.correlation_matrix(spark, _samples(spark, tables_dir), "features", "pearson")


def spearman_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.correlation_matrix(spark, _samples(spark, tables_dir), "features", "spearman")


def chi_square_independence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of dimensions 6, 7 and 8 (small-integer categories) against the label."""
    labelled = _samples(spark, tables_dir).where(F.col("label").isNotNull())
    return stats.chi_square(labelled, "features", "label", CATEGORICAL_DIMS)


_DIMS_SQL = "d AS (SELECT sample_id, label, weight, unnest(features) AS x, unnest(range(12)) AS dim FROM samples)"
VECTOR_SUMMARY_SQL = f"WITH {_DIMS_SQL} SELECT CAST(dim AS INTEGER) AS dim, avg(x) AS mean, var_samp(x) AS variance FROM d GROUP BY dim"
WEIGHTED_VECTOR_SUMMARY_SQL = f"""WITH {_DIMS_SQL}, w AS (SELECT * FROM d WHERE weight IS NOT NULL),
m AS (SELECT dim, sum(weight * x) / sum(weight) AS mean, sum(weight) AS W, sum(weight * weight) AS W2 FROM w GROUP BY dim)
SELECT CAST(w.dim AS INTEGER) AS dim, m.mean,
  CASE WHEN m.W - m.W2 / m.W <> 0 THEN sum(weight * (x - m.mean) * (x - m.mean)) / (m.W - m.W2 / m.W) END AS variance
FROM w JOIN m USING (dim) GROUP BY w.dim, m.mean, m.W, m.W2"""
_CORR_SQL = """SELECT CAST(a.dim AS INTEGER) AS i, CAST(b.dim AS INTEGER) AS j,
  CASE WHEN a.dim = b.dim THEN 1.0 WHEN var_pop(a.x) = 0 OR var_pop(b.x) = 0 THEN NULL ELSE corr(a.x, b.x) END AS corr
FROM r a JOIN r b ON a.sample_id = b.sample_id GROUP BY a.dim, b.dim"""
PEARSON_CORRELATION_SQL = f"WITH {_DIMS_SQL}, r AS (SELECT sample_id, dim, x FROM d) {_CORR_SQL}"
SPEARMAN_CORRELATION_SQL = f"""WITH {_DIMS_SQL},
r AS (SELECT sample_id, dim, rank() OVER (PARTITION BY dim ORDER BY x) + (count(*) OVER (PARTITION BY dim, x) - 1) / 2.0 AS x FROM d)
{_CORR_SQL}"""
