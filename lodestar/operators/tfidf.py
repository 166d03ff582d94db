"""TF-IDF over term lists with a vocabulary of frequent terms, and top terms per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import shared_root


def term_frequencies(docs: DataFrame, id_col: str, terms: str = "terms") -> DataFrame:
    """(id, term, tf): occurrences of each term in each document."""
    return (docs.select(id_col, F.explode(terms).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def vocabulary(tf: DataFrame, id_col: str, size: int = 10000, min_df: int = 2) -> DataFrame:
    """Terms found in at least ``min_df`` documents, the ``size`` most frequent by total count,
    ties by term. Output (term, df). The vocabulary is capped at ``size`` rows, so it is small
    enough to ship to every task."""
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    return (stats.where(F.col("df") >= min_df).orderBy(F.col("total").desc(), F.col("term").asc())
            .limit(size).select("term", "df"))


def vocabulary_tfidf(docs: DataFrame, id_col: str, terms: str = "terms", size: int = 10000,
                     min_df: int = 2, stop_words: DataFrame | None = None) -> DataFrame:
    """(id, term, weight) with weight = tf * ln((N + 1) / (df + 1)); N counts every document,
    empty ones included. Terms in column ``term`` of ``stop_words`` are left out before anything is counted."""
    shared_root(docs.sparkSession)
    n_docs = docs.count()
    tf = term_frequencies(docs, id_col, terms)
    if stop_words is not None:
        tf = tf.join(stop_words, "term", "left_anti").select(id_col, "term", "tf")
    tf = tf.checkpoint()  # the texts are cut into terms once
    vocab = F.broadcast(vocabulary(tf, id_col, size, min_df))
    weight = F.col("tf") * F.log((F.lit(n_docs) + 1) / (F.col("df") + 1))
    return tf.join(vocab, "term").select(id_col, "term", weight.alias("weight"))


def top_terms(weights: DataFrame, id_col: str, k: int = 10) -> DataFrame:
    """(id, keywords): each document's k highest-weighted terms, best first, ties by term."""
    w = Window.partitionBy(id_col).orderBy(F.col("weight").desc(), F.col("term").asc())
    best = weights.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k)
    return best.groupBy(id_col).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("__r", "term"))), lambda s: s["term"]).alias("keywords"))
