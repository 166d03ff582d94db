"""Text quality by supervised subword embeddings.

Words and character n-grams are hashed to vectors that training learns together with a softmax layer over
their average. Once trained, each vector's part in the outcome is one number, so a document is scored by one
table look-up for each of its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.samples import fold, labelled_sample
from lodestar.llm.text import add_columns, text_bytes, word_hashes

BUCKET_BITS = 18
DIMENSIONS = 8
EPOCHS = 8
RATE = 0.5
BATCH = 32


def buckets(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of each word and each run of three and of five bytes; case and spaces count."""
    owner, words = word_hashes(data, at, lower=False)
    owners_, found = [owner], [(words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
    where = np.repeat(np.arange(len(at) - 1), np.diff(at))
    for n in (3, 5):
        if len(data) < n:
            continue
        key = np.full(len(data) - n + 1, n, np.uint32)
        for i in range(n):
            key = key * np.uint32(0x01000193) ^ data[i:len(data) - n + 1 + i].astype(np.uint32)
        whole = where[n - 1:] == where[:len(where) - n + 1]
        key = (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        owners_.append(where[:len(where) - n + 1][whole])
        found.append(key[whole].astype(np.int64))
    return np.concatenate(owners_), np.concatenate(found)


@dataclass
class QualityModel:
    """What each bucket adds to the log-odds of a good text, and the log-odds without any."""

    gains: np.ndarray
    bias: float

    def score(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        owner, bucket = buckets(data, at)
        n = len(at) - 1
        mean = np.bincount(owner, self.gains[bucket], n) / np.maximum(np.bincount(owner, minlength=n), 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30)))


def fit_texts(texts: pa.Array, good: np.ndarray, seed: int = 3) -> QualityModel:
    """Train by stochastic gradient descent; a step moves all features of a small batch of texts."""
    share = (good.sum() + 1) / (len(good) + 2)
    if not len(good) or good.all() or not good.any():
        return QualityModel(np.zeros(1 << BUCKET_BITS), float(np.log(share / (1 - share))))
    documents = []
    for i in range(len(texts)):
        bucket, n = np.unique(buckets(*text_bytes(texts.slice(i, 1)))[1], return_counts=True)
        documents.append((bucket.astype(np.int32), (n / max(1, n.sum())).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.log([1 - share, share]).astype(np.float32)
    truth = np.eye(2, dtype=np.float32)[good.astype(int)]
    steps, step = EPOCHS * -(-len(documents) // BATCH), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(documents))
        for first in range(0, len(order), BATCH):
            batch = order[first:first + BATCH]
            rate = np.float32(RATE * (1 - step / steps))
            step += 1
            means = np.stack([documents[i][1] @ vectors[documents[i][0]] for i in batch])
            logits = means @ output + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = truth[batch] - odds / odds.sum(axis=1, keepdims=True)
            back = error @ output.T
            output += rate * means.T @ error / len(batch) * 8
            bias += rate * error.mean(axis=0)
            for i, pull in zip(batch, back):
                bucket, weight = documents[i]
                vectors[bucket] += rate * np.sqrt(weight)[:, None] * pull
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, max_rows: int = 4000) -> QualityModel:
    """A model of up to about ``max_rows`` documents labelled in ``quality``, outside the held-out fold."""
    sample = labelled_sample(docs, labels, "quality", folds, held_out, max_rows).toArrow().sort_by("doc_id")
    return fit_texts(sample["text"].combine_chunks(), sample["label"].to_numpy() == 1)


def score(docs: DataFrame, model: QualityModel, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (doc_id if not given) with ``score``: how likely the whole ``text`` is good.

    Null and empty texts have no feature and get the share of good documents as the model learned it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, columns or ["doc_id"], "score double", lambda _, data, at: [pa.array(shared.value.score(data, at))])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from labels outside the held-out third."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score(docs, fit(docs, labels)).select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                                                 (F.col("score") >= 0.5).cast("int").alias("predicted"))
