"""Model fitting and feature preparation with Spark ML: indexers, splits, classifiers, TF-IDF."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def index_labels(df: DataFrame, col: str, out: str = "indexed_label", back: str = "label_back"):
    """Label text to index (most frequent first, ties alphabetical) and back. Returns the
    transformed frame and the fitted indexer."""
    text = df.withColumn("__label_text", F.col(col).cast("string"))
    indexer = StringIndexer(inputCol="__label_text", outputCol=out, stringOrderType="frequencyDesc").fit(text)
    indexed = indexer.transform(text)
    restored = IndexToString(inputCol=out, outputCol=back, labels=indexer.labels).transform(indexed)
    return restored.drop("__label_text"), indexer


def index_features(df: DataFrame, col: str, max_categories: int = 4, out: str = "indexed") -> DataFrame:
    """Re-code dimensions with at most ``max_categories`` distinct values as category indexes
    (0.0 keeps index 0; other values follow in ascending order); other dimensions are unchanged."""
    vec = df.withColumn("__v", array_to_vector(col))
    model = VectorIndexer(inputCol="__v", outputCol="__iv", maxCategories=max_categories).fit(vec)
    return model.transform(vec).withColumn(out, vector_to_array("__iv")).drop("__v", "__iv")


def split_by_key(key: Column, test_share: float = 0.2) -> Column:
    """'train' or 'test' from a hash of the key alone, so every run and partitioning agrees."""
    bucket = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000.0
    return F.when(bucket < test_share, F.lit("test")).otherwise(F.lit("train"))


def positive_probability(col: str) -> Column:
    return vector_to_array(col)[1]


def fit_logistic(train: DataFrame, features: str = "features", label: str = "label", **params):
    lr = LogisticRegression(featuresCol=features, labelCol=label, maxIter=10, regParam=0.01)
    return lr, lr.fit(train)


def refit_with(lr: LogisticRegression, train: DataFrame, overrides: dict):
    """Fit again with a parameter map that overrides the estimator's own settings."""
    param_map = {getattr(lr, name): value for name, value in overrides.items()}
    return lr.fit(train, param_map)


def fit_gbt(known: DataFrame, train: DataFrame, label: str = "label", features: str = "features", max_iter: int = 10,
            max_categories: int = 4, seed: int = 7) -> PipelineModel:
    """Label indexer, categorical feature indexer and boosted trees.

    The indexers learn from all ``known`` rows, so a category that ``train`` lacks can still be scored.
    """
    indexers = Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="__label_idx", stringOrderType="frequencyDesc"),
        VectorIndexer(inputCol=features, outputCol="__features_idx", maxCategories=max_categories)]).fit(known)
    trees = GBTClassifier(labelCol="__label_idx", featuresCol="__features_idx", maxIter=max_iter, seed=seed,
                          predictionCol="__pred_idx").fit(indexers.transform(train))
    return PipelineModel([*indexers.stages, trees])


def with_label_text(model: PipelineModel, scored: DataFrame, out: str = "predicted_label") -> DataFrame:
    labels = model.stages[0].labels
    return IndexToString(inputCol="__pred_idx", outputCol=out, labels=labels).transform(scored)


def show_trees(model: PipelineModel) -> str:
    """The fitted trees as text, also printed."""
    text = model.stages[2].toDebugString
    print(text)
    return text


def text_pipeline(text: str = "text", label: str = "label", num_features: int = 1000, max_iter: int = 10,
                  reg: float = 0.001) -> Pipeline:
    """Lower-cased whitespace tokens, hashed term counts and logistic regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol=text, outputCol="__tokens", pattern=r"\s+", toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="__tokens", outputCol="__tf", numFeatures=num_features),
        LogisticRegression(featuresCol="__tf", labelCol=label, maxIter=max_iter, regParam=reg),
    ])


def hashed_tfidf(docs: DataFrame, id_col: str, text: str, num_features: int = 20) -> DataFrame:
    """(id, bucket, weight) for every bucket holding at least one token of the document.

    Tokens are hashed with MurmurHash3 (x86, 32-bit, seed 42) into ``num_features`` buckets;
    weight = tf * ln((N + 1) / (df + 1)).
    """
    tok = RegexTokenizer(inputCol=text, outputCol="__tokens", pattern=r"\s+", toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="__tokens", outputCol="__tf", numFeatures=num_features)
    counted = tf.transform(tok.transform(docs))
    idf = IDF(inputCol="__tf", outputCol="__w").fit(counted)
    scored = idf.transform(counted)
    cells = scored.select(id_col, F.posexplode(F.arrays_zip(vector_to_array("__tf").alias("tf"),
                                                            vector_to_array("__w").alias("w"))).alias("bucket", "c"))
    return cells.where(F.col("c.tf") >= 1).select(id_col, F.col("bucket").cast("int"), F.col("c.w").alias("weight"))
