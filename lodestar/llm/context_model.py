"""Language-model scores by context-tree weighting over bytes.

Each byte is coded as eight binary decisions. For every decision there is a tree of contexts: none, the last
byte, the last two and so on. Each context predicts by the Krichevsky-Trofimov estimate of its counts, and
the tree mixes the depths by how well each explained the corpus. Counts are taken over the whole training
corpus in Spark. The mixed predictions of all byte runs that occur are worked out once and sent to the tasks, so
the runs of the training corpus must fit in a task's memory.

Texts are modelled as their tokens are: letters A to Z in lower case, words parted by one space, then one end.
Beside the model's score there is a simple base for comparison: word counts with additive smoothing. Words so
frequent that only a bounded number can be are looked up in each task; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.samples import fold
from lodestar.llm.text import IS_SPACE, LOWER, chunks, mix, owners, starts_of, word_hashes
from lodestar.session import shared_root

DEPTH = 5
#: Never part of UTF-8: stands before and behind each text.
EDGE = 0xFF
SMOOTHING = 0.1
MAX_FREQUENT = 1_000_000
#: Different keys that a task counts in memory before it hands them on.
MOST_HELD = 1_500_000


def runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, run) of every byte of the texts' tokens and of each end; a run is the byte behind its context."""
    inside = ~IS_SPACE[data]
    starts = starts_of(inside, at)
    owner = owners(starts, at)
    kept = inside.copy()
    kept[starts[1:][owner[1:] == owner[:-1]] - 1] = True  # one space before each word but a text's first
    low = np.where(inside, LOWER[data], 32)[kept]
    before = np.concatenate([[0], np.cumsum(kept)])
    at = before[at]
    n = len(at) - 1
    owner = np.repeat(np.arange(n), np.diff(at))
    padded = np.full(len(low) + DEPTH * (n + 1), EDGE, np.int64)
    place = np.arange(len(low)) + DEPTH * (owner + 1)
    padded[place] = low
    place = np.concatenate([place, at[1:] + DEPTH * np.arange(1, n + 1)])
    run = np.zeros(len(padded), np.int64)
    for back in range(DEPTH + 1):
        run[back:] |= padded[:len(padded) - back] << (8 * back)
    return np.concatenate([owner, np.arange(n)]), run[place]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series eight steps up."""
    steps = x.copy()
    for k in range(1, 8):
        steps *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y) - np.log(steps)


def _tally(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys and the sums of their counts."""
    key, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[heads], np.add.reduceat(n, heads) if len(key) else n


def _marked(run: np.ndarray, depth: int, context: bool = False) -> np.ndarray:
    """Table keys of the runs' last ``depth`` + 1 bytes, or of the context in them."""
    if context:
        return ((run >> 8) & ((1 << 8 * depth) - 1)) | (1 << 8 * depth) | (1 << 62)
    return (run & ((1 << 8 * (depth + 1)) - 1)) | (1 << 8 * (depth + 1))


class RunTable:
    """Numbers by 64-bit key, read for many keys at once by open addressing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.bits = max(4, int(1.5 * len(keys)).bit_length())
        self.keys, self.values = np.zeros(1 << self.bits, np.int64), np.zeros(1 << self.bits, np.float32)
        slot, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[left[free]]  # of keys that want one slot the last stays
            placed = self.keys[slot] == keys[left]
            self.values[slot[placed]] = values[left[placed]]
            left, slot = left[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(found, value) of each key."""
        slot, left = self._slots(keys), np.arange(len(keys))
        found, out = np.zeros(len(keys), bool), np.zeros(len(keys), np.float64)
        while len(left):
            there = self.keys[slot]
            hit = there == keys[left]
            found[left[hit]], out[left[hit]] = True, self.values[slot[hit]]
            on = ~hit & (there != 0)
            left, slot = left[on], (slot[on] + 1) & ((1 << self.bits) - 1)
        return found, out


class ContextTree:
    """log10 probabilities of bytes behind their contexts, from the counts of runs."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(keys)
        runs_, n = [keys[order]], [counts[order].astype(np.float64)]
        for d in range(DEPTH - 1, -1, -1):
            key, total = _tally([runs_[0] & ((1 << 8 * (d + 1)) - 1)], [n[0]])
            runs_.insert(0, key)
            n.insert(0, total)
        logs = [np.zeros(len(r)) for r in runs_]
        for bit in range(8 if len(keys) else 0):
            self._decide(bit, runs_, n, logs)
        table_keys, table_values = [], []
        self.never = float(-np.log10(256))
        for d, (run, log) in enumerate(zip(runs_, logs)):
            table_keys.append(_marked(run, d))
            table_values.append(log)
            heads = np.flatnonzero(np.diff(run >> 8, prepend=-1))
            if not len(heads):
                continue
            left = np.maximum(1 - np.add.reduceat(10.0 ** log, heads), 1e-9)
            if d:  # what a context leaves for other bytes, against what the shorter one leaves for them
                shorter = logs[d - 1][np.searchsorted(runs_[d - 1], run & ((1 << 8 * d) - 1))]
                table_keys.append(_marked(run[heads], d, context=True))
                table_values.append(np.log10(left / np.maximum(1 - np.add.reduceat(10.0 ** shorter, heads), 1e-9)))
            else:
                self.never = float(np.log10(left[0] / max(1, 256 - len(run))))
        self.table = RunTable(np.concatenate(table_keys), np.concatenate(table_values))

    @staticmethod
    def _decide(bit: int, runs_: list[np.ndarray], n: list[np.ndarray], logs: list[np.ndarray]) -> None:
        """Add to ``logs`` the mixed prediction of one bit of each run's byte, at each depth taken as the last.

        A context's evidence is that of its own estimate and that of its longer contexts, half each; their
        shares in it weigh the predictions.
        """
        nodes, heads, zero, one = [], [], [], []
        for run, count in zip(runs_, n):
            node = run >> (8 - bit)
            heads.append(np.flatnonzero(np.diff(node, prepend=-1)))
            nodes.append(node[heads[-1]])
            up = (run >> (7 - bit)) & 1
            one.append(np.add.reduceat(count * up, heads[-1]))
            zero.append(np.add.reduceat(count, heads[-1]) - one[-1])
        parents = [np.searchsorted(nodes[d - 1], nodes[d] & ((1 << (8 * (d - 1) + bit)) - 1)) for d in range(1, DEPTH + 1)]
        below, own_share = None, [np.ones(len(nodes[DEPTH]))]
        for d in range(DEPTH, -1, -1):
            own = _log_gamma(zero[d] + 0.5) + _log_gamma(one[d] + 0.5) - _log_gamma(zero[d] + one[d] + 1) - np.log(np.pi)
            if below is not None:
                both = np.logaddexp(own, np.bincount(parents[d], below, len(own))) - np.log(2)
                own_share.insert(0, np.exp(own - np.log(2) - both))
                own = both
            below = own
        mixed, rest = np.zeros(len(nodes[0])), np.ones(len(nodes[0]))
        for d in range(DEPTH + 1):
            estimate = (one[d] + 0.5) / (zero[d] + one[d] + 1)
            p = mixed + rest * estimate
            size = np.diff(np.append(heads[d], len(runs_[d])))
            up = ((runs_[d] >> (7 - bit)) & 1).astype(bool)
            p = np.repeat(p, size)
            logs[d] += np.log10(np.where(up, p, 1 - p))
            if d < DEPTH:
                mixed, rest = (mixed + rest * own_share[d] * estimate)[parents[d]], (rest * (1 - own_share[d]))[parents[d]]

    def score(self, run: np.ndarray) -> np.ndarray:
        """log10 probability of each run's byte; one never seen behind a context is left to the shorter contexts."""
        out, left = np.zeros(len(run)), np.arange(len(run))
        for d in range(DEPTH, -1, -1):
            found, value = self.table.get(_marked(run[left], d))
            out[left] += value
            left = left[~found]
            if d and len(left):
                out[left] += self.table.get(_marked(run[left], d, context=True))[1]
        out[left] += self.never
        return out


def corpus_counts(docs: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word ('w', by hash) and each run ('r') occurs, and the texts ('t')."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = 0, {"w": ([], []), "r": ([], [])}

        def rows(kind: str, key: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            for i in range(0, len(key), 50_000):
                part = pa.array(key[i:i + 50_000]), pa.array(n[i:i + 50_000].astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(part[0])), *part], ["kind", "key", "n"])

        for part, data, at in chunks(batches):
            texts += part.num_rows
            for kind, found in (("w", word_hashes(data, at)[1].view(np.int64)), ("r", runs(data, at)[1])):
                keys, counts = held[kind]
                key, n = np.unique(found, return_counts=True)
                keys.append(key)
                counts.append(n)
                if sum(map(len, keys)) > MOST_HELD:
                    key, n = _tally(keys, counts)
                    if len(key) > MOST_HELD // 2:
                        yield from rows(kind, key, n)
                        key, n = key[:0], n[:0]
                    held[kind] = [key], [n]
        for kind, (keys, counts) in held.items():
            if keys:
                yield from rows(kind, *_tally(keys, counts))
        yield from rows("t", np.zeros(1, np.int64), np.array([texts]))

    return docs.select("text").mapInArrow(run, "kind string, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) of every row of ``docs``.

    ``score`` is the log10 probability of the whole ``text`` and its end under the model of ``training``, and
    ``bits_per_byte`` its code length. Tokens are lower-cased words and one end; ``n_known`` of them occur in
    the training texts, which have ``train_tokens``. Null texts are empty. Without a training text every byte
    is as likely as another, no token is known, and ``base_score`` is that of a single token never seen.
    """
    spark = docs.sparkSession
    shared_root(spark)
    counts = corpus_counts(training).checkpoint()
    totals = counts.where("kind = 'w'").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    texts = counts.where("kind = 't'").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    tokens, floor = totals[0] + texts, SMOOTHING
    size = tokens + SMOOTHING * (totals[1] + (texts > 0) + 1)
    codes = counts.where("kind = 'r'").select("key", "n").toArrow()
    often = max(2, -(-tokens // MAX_FREQUENT))  # no more than MAX_FREQUENT words can reach it
    frequent = counts.where(f"kind = 'w' AND n >= {often}").select("key", "n").toArrow().sort_by("key")
    model = spark.sparkContext.broadcast((
        ContextTree(codes["key"].to_numpy(), codes["n"].to_numpy()), frequent["key"].to_numpy(), frequent["n"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, known, often_seen = model.value
        known = np.append(known, np.iinfo(np.int64).max)
        gain = np.append(np.log10((often_seen + floor) / size), 0.0)
        for part, data, at in chunks(batches):
            n = part.num_rows
            owner, run_ = runs(data, at)
            total, length = np.bincount(owner, tree.score(run_), n), np.bincount(owner, minlength=n)
            owner, h = word_hashes(data, at)
            h = h.view(np.int64)
            where = np.searchsorted(known, h)
            hit = known[where] == h
            base = np.bincount(owner[hit], gain[where[hit]], n) + np.log10((texts + floor) / size)
            found = np.bincount(owner[hit], minlength=n) + int(texts > 0)
            rare, cuts = h[~hit], np.searchsorted(owner[~hit], np.arange(n + 1))
            # Each text leads its list with a value of its own, so that its totals travel even without a rare word.
            rare = np.insert(rare, cuts[:-1], mix(at[:-1].astype(np.uint64) + np.uint64(1)).view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(cuts + np.arange(n + 1), pa.int32()), pa.array(rare))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.bincount(owner, minlength=n) + 1), pa.array(found), pa.array(base),
                 pa.array(total), pa.array(length), lists], ["doc_id", "n_tokens", "found", "base", "score", "n_bytes", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, found bigint, base double, score double, n_bytes bigint, rare array<bigint>")
    own = ["doc_id", "n_tokens", "found", "base", "score", "n_bytes"]
    listed = scored.select("*", F.monotonically_increasing_id().alias("row")).select("*", F.posexplode("rare").alias("pos", "key"))
    listed = listed.select("row", "pos", "key", *(F.when(F.col("pos") == 0, F.col(c)).alias(c) for c in own))
    words = counts.where(f"kind = 'w' AND n < {often}").select("key", "n")
    rare = F.when(F.col("pos") > 0, F.log10((F.coalesce("n", F.lit(0)) + floor) / size))
    return (listed.join(words, "key", "left").groupBy("row")
            .agg(*(F.max(c).alias(c) for c in own), F.coalesce(F.sum(rare), F.lit(0.0)).alias("rest"),
                 F.count(F.when((F.col("pos") > 0) & F.col("n").isNotNull(), 1)).alias("rare_known"))
            .select("doc_id", "n_tokens", (F.col("found") + F.col("rare_known")).alias("n_known"),
                    F.lit(tokens).cast("bigint").alias("train_tokens"), (F.col("base") + F.col("rest")).alias("base_score"), "score",
                    (F.col("score") * float(-np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score(docs, docs.where(fold(10) != 0)).select(
        "doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
