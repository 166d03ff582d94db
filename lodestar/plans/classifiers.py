"""Model jobs over samples and snippets: indexing, splitting, logistic regression, boosted trees,
hashed TF-IDF and a text classifier saved and reloaded from shared storage."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import ml
from lodestar.session import work_dir
from lodestar.sources.formats import read_libsvm, write_libsvm
from lodestar.sources.tables import read_table


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "samples")


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = _samples(spark, tables_dir).where(F.col("label").isNotNull())
    out, _ = ml.index_labels(labelled, "label")
    return out.select("sample_id", "label", "indexed_label", "label_back")


def index_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = ml.index_features(_samples(spark, tables_dir), "features", 4)
    return out.select("sample_id", F.col("indexed").alias("features"))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample in 'train' or 'test' (0.8 / 0.2) by a hash of its id."""
    return _samples(spark, tables_dir).select("sample_id", ml.split_by_key(F.col("sample_id"), 0.2).alias("split"))


def logistic_param_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit with defaults (10 iterations, reg 0.01), refit with overrides (30, 0.1, threshold 0.55,
    renamed probability column) and score every sample with both models."""
    samples = _samples(spark, tables_dir).withColumn("vec", array_to_vector("features"))
    train = samples.where(F.col("label").isNotNull())
    lr, first = ml.fit_logistic(train, "vec", "label")
    second = ml.refit_with(lr, train, {"maxIter": 30, "regParam": 0.1, "threshold": 0.55,
                                       "probabilityCol": "myProbability"})
    a = first.transform(samples).select("sample_id", F.lit("first").alias("model"),
                                        ml.positive_probability("probability").alias("probability"),
                                        F.col("prediction"))
    b = second.transform(samples).select("sample_id", F.lit("second").alias("model"),
                                         ml.positive_probability("myProbability").alias("probability"),
                                         F.col("prediction"))
    return a.unionByName(b)


def gbt_label_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees over indexed labels and categorical features; predicted labels for the test
    rows of a key-based 0.8 / 0.2 split. Training reads its rows from a LIBSVM file; the fitted trees are printed."""
    samples = _samples(spark, tables_dir).where(F.col("label").isNotNull())
    data = samples.select("sample_id", "label", array_to_vector("features").alias("features"),
                          ml.split_by_key(F.col("sample_id"), 0.2).alias("split"))
    path = f"{work_dir(spark, 'labelled-vectors')}/train"
    write_libsvm(data.where(F.col("split") == "train"), path)
    model = ml.fit_gbt(data, read_libsvm(spark, path))
    ml.show_trees(model)
    scored = ml.with_label_text(model, model.transform(data.where(F.col("split") == "test")))
    return scored.select("sample_id", "label", "predicted_label")


def hashed_sentence_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    snippets = read_table(spark, tables_dir, "snippets").where(F.col("text").isNotNull())
    return ml.hashed_tfidf(snippets, "snippet_id", "text", 20)


def text_label_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on judged snippets, save the unfitted pipeline and the fitted model, reload the model
    and score the unjudged snippets."""
    snippets = read_table(spark, tables_dir, "snippets").where(F.col("text").isNotNull())
    train = snippets.where(F.col("label").isNotNull())
    folder = model_dir or work_dir(spark, "text-classifier")
    pipeline = ml.text_pipeline()
    pipeline.write().overwrite().save(f"{folder}/pipeline")
    Pipeline.load(f"{folder}/pipeline")
    pipeline.fit(train).write().overwrite().save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")
    scored = model.transform(snippets.where(F.col("label").isNull()))
    return scored.select("snippet_id", "text", ml.positive_probability("probability").alias("probability"),
                         "prediction")


INDEX_LABELS_SQL = """WITH l AS (SELECT sample_id, label, CAST(label AS VARCHAR) AS t FROM samples WHERE label IS NOT NULL),
o AS (SELECT t, row_number() OVER (ORDER BY count(*) DESC, t) - 1 AS idx FROM l GROUP BY t)
SELECT sample_id, label, CAST(idx AS DOUBLE) AS indexed_label, o.t AS label_back FROM l JOIN o USING (t)"""
INDEX_FEATURES_SQL = """WITH d AS (SELECT sample_id, unnest(features) AS x, unnest(range(12)) AS dim FROM samples),
v AS (SELECT DISTINCT dim, x FROM d),
c AS (SELECT dim FROM v GROUP BY dim HAVING count(*) <= 4),
m AS (SELECT v.dim, v.x, CAST(row_number() OVER (PARTITION BY v.dim ORDER BY (v.x <> 0), v.x) - 1 AS DOUBLE) AS idx
      FROM v JOIN c USING (dim)),
r AS (SELECT d.sample_id, d.dim, coalesce(m.idx, d.x) AS y FROM d LEFT JOIN m ON m.dim = d.dim AND m.x = d.x)
SELECT sample_id, list(y ORDER BY dim) AS features FROM r GROUP BY sample_id"""
