"""Toxic text found by compression distance between two zstandard dictionaries.

One dictionary is trained on windows of toxic documents, the other on windows of ordinary ones. A text is cut into short windows, each compressed with both. Ordinary text gains nothing, or the
same, from either dictionary; a window that the toxic one shortens more counts as evidence. Thresholds
for windows and texts are calibrated on labelled documents that took no part in the dictionaries.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.samples import fold, labelled_sample
from lodestar.llm.text import add_columns

#: Shorter than what zstandard would entropy-code, so that lengths tell of matches alone.
WINDOW = 62
MATCH = 6
#: Ends both dictionaries and starts every window. Its match pays what a first match costs, so that one
#: telling word is enough to show in the length.
MARK = b"0123456789ABCDEF"
#: A telling word stands behind this many different words in toxic text; in copies of one text it wouldn't.
CONTEXTS = 8
LIFT = 15
#: Bytes that the trainer takes at once, and the most it may take in all. The ordinary dictionary is small:
#: it only has to outweigh chance matches with the toxic one.
SEGMENT = 200
MAX_DICTIONARY = 32 << 10
MAX_ORDINARY = 512
THRESHOLD = 0.3

#: Lower-case letters and bytes beyond ASCII stay, all other bytes become spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def windows(text: bytes) -> Iterator[bytes]:
    """Runs of whole words of up to ``WINDOW`` bytes, a space at both ends; longer words are cut."""
    text = b" " + b" ".join(text.translate(LETTERS).split()) + b" "
    at, end = 0, len(text)
    while end - at > 1:
        to = min(end, at + WINDOW)
        if to < end:
            space = text.rfind(b" ", at + 1, to)
            to = space + 1 if space > 0 else to
        yield text[at:to]
        at = to - 1 if text[to - 1] == 32 else to


def runs(word: bytes) -> set[bytes]:
    return {word[i:i + MATCH] for i in range(len(word) - MATCH + 1)}


def trained(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary trained on ``samples``; too few to train on are its content themselves."""
    random.Random(0).shuffle(samples)  # the trainer picks one segment from each stretch of its samples
    try:
        return zstandard.train_dictionary(size, samples, k=SEGMENT, d=MATCH).as_bytes()
    except zstandard.ZstdError:
        return b"".join(sorted(set(samples)))[-size:]


def dictionaries(texts: list[bytes], toxic: list[bool]) -> tuple[bytes, bytes]:
    """(toxic, ordinary) dictionaries of one length, each trained on short windows of its own texts.

    Most of a toxic text is ordinary, so its windows are the words that toxic texts have far more often.
    Those of ordinary texts are the words that partly match them.
    """
    seen = {True: Counter(), False: Counter()}
    before: dict[bytes, set[bytes]] = defaultdict(set)
    for text, bad in zip(texts, toxic):
        words = text.translate(LETTERS).split()
        seen[bad].update(set(words))
        if bad:
            for a, b in zip(words, words[1:]):
                before[b].add(a)
    lift = LIFT * max(1, sum(toxic)) / max(1, len(toxic) - sum(toxic))
    telling = {w for w, n in seen[True].items() if len(before[w]) >= CONTEXTS and n >= lift * (seen[False][w] + 1)}
    shared = set().union(*(runs(b" %b " % w) for w in telling))
    alike = {w for w in seen[False] if not shared.isdisjoint(runs(b" %b " % w))}
    samples = [[b" %b " % w for w in sorted(words) for _ in range(seen[bad][w])] for bad, words in ((True, telling), (False, alike))]
    contents = trained(samples[0], MAX_DICTIONARY), trained(samples[1], MAX_ORDINARY)
    size = max(64, *map(len, contents))
    return contents[0].rjust(size, b"~") + MARK, contents[1].rjust(size, b"~") + MARK


@dataclass
class ToxicityModel:
    """Dictionary contents, the least gain of a telling window, and the score of each sum of gains."""

    toxic: bytes
    ordinary: bytes
    least_gain: int = 1
    levels: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.5, 0.7, 0.9]))

    def gains(self, text: bytes) -> np.ndarray:
        """Bytes by which the toxic dictionary compresses each window better than the ordinary one."""
        if not hasattr(self, "_pair"):
            options = zstandard.ZstdCompressionParameters(
                window_log=16, chain_log=15, hash_log=15, search_log=6, min_match=MATCH, strategy=zstandard.STRATEGY_LAZY2,
                write_content_size=0, write_checksum=0, write_dict_id=0)
            self._pair = [zstandard.ZstdCompressor(compression_params=options, dict_data=zstandard.ZstdCompressionDict(
                x, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress for x in (self.ordinary, self.toxic)]
        ordinary, toxic = self._pair
        return np.array([len(ordinary(MARK + w)) - len(toxic(MARK + w)) for w in windows(text)], np.int64)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_pair"}

    def score(self, text: bytes) -> float:
        gains = self.gains(text)
        total = int(gains[gains >= self.least_gain].sum())
        return float(self.levels[min(total, len(self.levels) - 1)])


def fit_texts(texts: list[bytes], toxic: list[bool]) -> ToxicityModel:
    """Dictionaries from two thirds of the texts, thresholds from the others.

    A sum of gains scores the share of toxic texts among those with about that sum, made to rise with it.
    """
    held = [i for i in range(len(texts)) if i % 3 == 0]
    rest = [i for i in range(len(texts)) if i % 3]
    model = ToxicityModel(*dictionaries([texts[i] for i in rest], [toxic[i] for i in rest]))
    truth = np.array([toxic[i] for i in held], bool)
    if truth.all() or not truth.any():
        return model
    gains = [model.gains(texts[i]) for i in held]
    best = (-1.0, 0, truth, truth)
    for least in (1, 2, 3):
        sums = np.array([g[g >= least].sum() for g in gains])
        for cut in range(1, 12):
            right = float(((sums >= cut) == truth).mean())
            if right > best[0]:
                best = (right, least, sums, truth)
    _, model.least_gain, sums, _ = best
    size, levels = 12, []
    for level in range(size + 1):
        alike = truth[sums == level] if level < size else truth[sums >= size]
        levels.append((alike.sum() + truth.mean()) / (len(alike) + 1))
    # Ties and small groups must not turn the order round: pool neighbours until the shares rise.
    weights = [float(max(1, (sums == i).sum())) for i in range(size + 1)]
    blocks: list[list[float]] = []
    for value, weight in zip(levels, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    model.levels = np.concatenate([np.full(int(n), value) for value, _, n in blocks])
    return model


def fit(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, max_rows: int = 7000) -> ToxicityModel:
    """A model of up to about ``max_rows`` documents labelled in ``toxic``, outside the held-out fold."""
    sample = labelled_sample(docs, labels, "toxic", folds, held_out, max_rows).where("text IS NOT NULL").toArrow().sort_by("doc_id")
    return fit_texts([x.encode() for x in sample["text"].to_pylist()], [x == 1 for x in sample["label"].to_pylist()])


def score(docs: DataFrame, model: ToxicityModel, columns: list[str] | None = None, name: str = "toxicity") -> DataFrame:
    """``columns`` of ``docs`` (doc_id if not given) with column ``name``: toxicity, 0 to 1, of the whole ``text``.

    Null and empty texts have no telling window and get the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(_: pa.Array, data: np.ndarray, at: np.ndarray) -> list[pa.Array]:
        raw = data.tobytes()
        return [pa.array([shared.value.score(raw[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.float64())]

    return add_columns(docs, columns or ["doc_id"], f"{name} double", compute)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those whose toxicity reaches ``threshold``."""
    scored = score(docs, fit(docs, labels), docs.columns, "__toxicity")
    return scored.where(F.col("__toxicity") < threshold).drop("__toxicity")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out quarter."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs, fit(docs, labels))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
