"""Quality rules: fixed limits on text statistics, then an isolation forest for what they miss.

The forest learns the statistics of good documents by random splits. A document that few splits set apart
is unlike them; how few is too few is calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.samples import known_labels
from lodestar.llm.text import IS_SPACE, STARTS_CHAR, add_columns, mix, owners, span_hashes, starts_of, sums, word_hashes
from lodestar.session import stored

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
LETTER = UPPER | np.isin(np.arange(256), np.arange(97, 123))
RUN = 8
#: Trees of a forest, and the documents each of them grows from.
TREES, TREE_ROWS = 100, 256
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
OTHERS = ["n_distinct_words", "n_upper", "n_letters", "n_lines"]
STATISTICS = ", ".join(f"{c} bigint" for c in COUNTS + OTHERS)


def _distinct(owner: np.ndarray, h: np.ndarray, texts: int) -> np.ndarray:
    """Per text, the number of its different hashes."""
    order = np.lexsort((h, owner))
    o, v = owner[order], h[order]
    new = np.ones(len(o), bool)
    new[1:] = (o[1:] != o[:-1]) | (v[1:] != v[:-1])
    return np.bincount(o[new], minlength=texts)


def statistics(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The columns of ``STATISTICS`` for a chunk of texts.

    Repeated words are those in runs of 8 words that a text has twice or more, the first time included;
    a duplicate line has a word and equals an earlier line.
    """
    n = len(at) - 1
    owner, h = word_hashes(data, at, lower=False)
    inside = ~IS_SPACE[data]
    covered = np.zeros(len(h) + 1, np.int64)
    if len(h) >= RUN:
        whole = np.flatnonzero(owner[RUN - 1:] == owner[:1 - RUN])
        key = owner[whole].astype(np.uint64)
        for i in range(RUN):
            key = key * np.uint64(0x9E3779B97F4A7C15) + h[whole + i]
        key = mix(key)
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = np.zeros(len(key), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        np.add.at(covered, whole[again], 1)
        np.add.at(covered, whole[again] + RUN, -1)
    repeated = owner[np.cumsum(covered)[:-1] > 0]
    # Lines: the byte values count from 1 and the line feed as 0, so it doesn't enter the line's hash.
    text = data != 10
    heads = starts_of(text, at)
    lines = span_hashes(np.where(text, data.astype(np.uint64) + np.uint64(1), np.uint64(0)), heads)
    worded = np.add.reduceat(inside.astype(np.int64), heads) > 0 if len(heads) else np.zeros(0, bool)
    line_owner = owners(heads, at)[worded]
    n_lines = np.bincount(line_owner, minlength=n)
    return [np.bincount(owner, minlength=n), sums(inside & STARTS_CHAR[data], at), sums(SYMBOLS[data], at),
            n_lines - _distinct(line_owner, lines[worded], n), np.bincount(repeated, minlength=n),
            _distinct(owner, h, n), sums(UPPER[data], at), sums(LETTER[data], at), n_lines]


def features(columns: list[np.ndarray]) -> np.ndarray:
    """Ratios that don't depend on a text's length, and the length itself on a log scale."""
    words, chars, symbols, dup_lines, repeats, distinct, upper, letters, lines = (c.astype(np.float64) for c in columns)
    per_word = np.maximum(words, 1)
    return np.stack([np.log1p(words), chars / per_word, symbols / per_word, dup_lines / np.maximum(lines, 1), repeats / per_word,
                     distinct / per_word, upper / np.maximum(letters, 1), lines / per_word], axis=1)


def base_failed(columns: list[np.ndarray]) -> np.ndarray:
    return (columns[0] < 20) | (100 * columns[4] > 30 * columns[0])


class IsolationForest:
    """Trees of random splits; ``score`` nears 1 for rows that few splits set apart and is under 0.5 for usual ones.

    Each tree grows from a few rows of its own, drawn from all ``rows``, or given in ``drawn``.
    """

    def __init__(self, rows: np.ndarray | None = None, trees: int = TREES, sample: int = TREE_ROWS, seed: int = 5,
                 drawn: list[np.ndarray] | None = None) -> None:
        rng = np.random.default_rng(seed)
        if drawn is None:
            drawn = [rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)] for _ in range(trees)]
        trees, most = len(drawn), max(map(len, drawn))
        self.depth = int(np.ceil(np.log2(max(2, most))))
        size = 2 << self.depth
        self.feature, self.split = np.zeros((trees, size), np.int64), np.full((trees, size), np.inf)
        self.length = np.zeros((trees, size))
        for t in range(trees):
            self._grow(t, 1, 0, drawn[t], rng)
        self.usual = self._rest(most)

    @staticmethod
    def _rest(n: int) -> float:
        """The mean path length of a random tree of n rows."""
        return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    def _grow(self, t: int, node: int, depth: int, rows: np.ndarray, rng: np.random.Generator) -> None:
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        if depth == self.depth or len(rows) < 2 or not (low < high).any():
            self._leaf(t, node, depth, depth + self._rest(len(rows)))
            return
        f = int(rng.choice(np.flatnonzero(low < high)))
        self.feature[t, node], self.split[t, node] = f, rng.uniform(low[f], high[f])
        right = rows[:, f] > self.split[t, node]
        self._grow(t, 2 * node, depth + 1, rows[~right], rng)
        self._grow(t, 2 * node + 1, depth + 1, rows[right], rng)

    def _leaf(self, t: int, node: int, depth: int, length: float) -> None:
        """Rows in a leaf go on left to the lowest level, where lengths are read."""
        self.length[t, node << (self.depth - depth)] = length

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, place = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, length in zip(self.feature, self.split, self.length):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (rows[place, feature[node]] > split[node])
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / max(self.usual, 1e-9))


@dataclass
class QualityRules:
    forest: IsolationForest | None = None
    threshold: float = 1.0

    def anomaly(self, columns: list[np.ndarray]) -> np.ndarray:
        return self.forest.score(features(columns)) if self.forest else np.zeros(len(columns[0]))


def fit(docs: DataFrame, labels: DataFrame) -> QualityRules:
    """A forest of the good ones among all labelled documents that pass the fixed limits.

    Each tree draws its few documents from all good ones. The threshold is where most of all the labelled documents
    are judged right. Without a good document all pass.
    """
    measured = add_columns(docs, ["doc_id"], STATISTICS, lambda _, data, at: [pa.array(c) for c in statistics(data, at)])
    known = measured.join(known_labels(labels, "quality", 3, 1), "doc_id")
    passed = stored(known.where("n_words >= 20 AND 100 * n_repeat_words <= 30 * n_words"), "statistics")
    good = passed.where("label = 1")
    n = good.count()
    if not n:
        return QualityRules()
    model = QualityRules(IsolationForest(drawn=_drawn(good, n)))
    model.threshold = _best_threshold(_anomalies(passed, model))
    return model


def _drawn(good: DataFrame, n: int) -> list[np.ndarray]:
    """The features of ``TREE_ROWS`` random documents for each tree, or of all if there are fewer."""
    order = F.xxhash64("doc_id", "tree")
    chance = min(1.0, 1.5 * TREE_ROWS / n)  # enough of them for every tree; the first in random order are taken
    found = good.select("*", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).withColumn("order", order)
    if chance < 1:
        found = found.where(F.col("order") < int((2 * chance - 1) * (1 << 63)))
    table = found.toArrow().sort_by([("tree", "ascending"), ("order", "ascending"), ("doc_id", "ascending")])
    rows, tree = features([table[c].to_numpy() for c in COUNTS + OTHERS]), table["tree"].to_numpy()
    ends = np.searchsorted(tree, np.arange(TREES + 1))
    return [rows[a:min(b, a + TREE_ROWS)] for a, b in zip(ends[:-1], ends[1:])]


def _anomalies(measured: DataFrame, model: QualityRules) -> DataFrame:
    """(anomaly, label) of documents whose statistics are known."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anomaly = shared.value.anomaly([batch.column(c).to_numpy() for c in COUNTS + OTHERS])
            yield pa.RecordBatch.from_arrays([pa.array(anomaly), batch.column("label")], ["anomaly", "label"])

    return measured.select("label", *COUNTS, *OTHERS).mapInArrow(run, "anomaly double, label int")


def _best_threshold(scored: DataFrame, slices: int = 4096) -> float:
    """The largest anomaly up to which the good documents outnumber all others by most.

    Anomalies lie between 0 and 1. They are counted up in slices, of which only the sums and the best places are collected.
    """
    net = scored.groupBy("anomaly").agg(F.sum(F.when(F.col("label") == 1, 1).otherwise(-1)).alias("net"))
    cut = net.withColumn("slice", F.floor(F.col("anomaly") * slices))
    so_far = F.sum("net").over(Window.partitionBy("slice").orderBy("anomaly"))
    best = cut.withColumn("ahead", so_far).groupBy("slice").agg(
        F.sum("net").alias("net"), F.max(F.struct("ahead", "anomaly")).alias("best")).orderBy("slice").collect()
    before = np.cumsum([0, *(r.net for r in best)])
    return max((int(b) + r.best.ahead, r.best.anomaly) for b, r in zip(before, best))[1]


def judge(docs: DataFrame, model: QualityRules) -> DataFrame:
    """(doc_id, statistics, base_failed, anomaly, kept) of the whole ``text`` of every row.

    ``base_failed``: under 20 words, or over 30% of them in repeated runs; null and empty texts fail so.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(_: pa.Array, data: np.ndarray, at: np.ndarray) -> list[pa.Array]:
        columns = statistics(data, at)
        failed, anomaly = base_failed(columns), shared.value.anomaly(columns)
        return [pa.array(c) for c in (*columns, failed, anomaly, ~failed & (anomaly <= shared.value.threshold))]

    return add_columns(docs, ["doc_id"], f"{STATISTICS}, base_failed boolean, anomaly double, kept boolean", compute)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict for every document."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge(docs, fit(docs, labels)).select("doc_id", *COUNTS, "base_failed", "kept", F.col("anomaly"))
