"""Folds of documents by id, and bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0)).cast("int")


def sampled(share: Column | float) -> Column:
    """Whether a row is in a sample of ``share`` of all ids, which may be as small as one id in many billions."""
    h = F.xxhash64("doc_id")
    return F.pmod(h, F.lit(1 << 20)) + F.pmod(F.shiftright(h, 20), F.lit(1 << 32)) / float(1 << 32) < share * float(1 << 20)


def known_labels(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """(doc_id, label) of each labelled id outside the held-out fold; of several labels of an id the smallest counts."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold(folds) != held_out))
    return known.select("doc_id", F.col(label).cast("int").alias("label")).groupBy("doc_id").agg(F.min("label").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    max_rows: int) -> DataFrame:
    """(doc_id, text, label) of up to about ``max_rows`` labelled documents outside the held-out fold.

    Rows are chosen by a hash of their id, so the sample is the same in every run; of several labels of
    an id the smallest counts. Only the chosen ids,
    whose number the bound limits, are broadcast, and texts are read for them alone.
    """
    known = known_labels(labels, label, folds, held_out)
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(sampled(share))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
