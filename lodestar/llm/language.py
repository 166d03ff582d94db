"""Language identification by n-gram filters that hold one bit for each language.

Training files each language's usual byte n-grams in Bloom filters of equal size and hashes. The
filters are bit-sliced: slot i of one table holds, as a bit mask, bit i of every language's filter. Two
reads and an AND thus return all languages that contain an n-gram. A text's n-grams are counted by
language, the counts are corrected for the filters' false positives, and the largest decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.samples import fold, sampled
from lodestar.llm.text import LOWER, add_columns, text_bytes

UNKNOWN = "und"
N = 4
SLOT_BITS = 21
#: Languages whose bits share one table.
MASK = 64
#: Documents of each language that the sample holds at least, if there are so many.
LEAST_ROWS = 60
#: An n-gram belongs to a language if it makes up at least this share of the language's n-grams ...
LEAST_SHARE = 1e-5
#: ... and at least this part of its share in the language where it is most frequent.
LEAST_OF_MOST = 0.2


def ngrams(data: np.ndarray) -> np.ndarray:
    """The n-gram of lower-cased bytes at each position but the last three, as 32-bit numbers."""
    low = LOWER[data].astype(np.uint32)
    return low[:-3] | low[1:-2] << np.uint32(8) | low[2:-1] << np.uint32(16) | low[3:] << np.uint32(24)


def slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent table slots of each n-gram."""
    shift = np.uint32(32 - SLOT_BITS)
    return (grams * np.uint32(0x9E3779B1)) >> shift, ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> shift


@dataclass
class LanguageFilters:
    languages: list[str]
    table: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, langs: list[str]) -> LanguageFilters:
        """File the n-grams of labelled texts; a language's n-grams must be usual for it."""
        names = sorted(set(langs), key=lambda x: (-langs.count(x), x))
        of = np.array(langs, dtype=object)
        found = []
        for name in names:
            data, _ = text_bytes(texts.filter(pa.array(of == name)))
            grams, n = np.unique(ngrams(data) if len(data) >= N else np.zeros(0, np.uint32), return_counts=True)
            found.append((grams, n / max(1, n.sum())))
        every = np.unique(np.concatenate([g for g, _ in found])) if found else np.zeros(0, np.uint32)
        most = np.zeros(len(every))
        for grams, share in found:
            at = np.searchsorted(every, grams)
            most[at] = np.maximum(most[at], share)
        table = np.zeros((-(-len(names) // MASK), 1 << SLOT_BITS), np.uint64)
        for i, (grams, share) in enumerate(found):
            usual = grams[(share >= LEAST_SHARE) & (share >= LEAST_OF_MOST * most[np.searchsorted(every, grams)])]
            for at in slots(usual):
                table[i // MASK, at] |= np.uint64(1 << i % MASK)
        filled = [float(((table[i // MASK] >> np.uint64(i % MASK)) & np.uint64(1)).mean()) for i in range(len(names))]
        return cls(names, table, np.array(filled) ** 2)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """(texts, languages): n-grams of each text that each language contains, without false positives."""
        if len(data) < N:
            return np.zeros((len(offsets) - 1, len(self.languages)))
        a, b = slots(ngrams(data))
        masks = np.zeros(len(data), np.uint64)
        ends = np.maximum(offsets[1:] - (N - 1), offsets[:-1])  # an n-gram lies within one text
        total = np.zeros(len(data) + 1, np.int64)
        out = []
        for i, rate in enumerate(self.false_positives):
            if i % MASK == 0:
                masks[:len(a)] = self.table[i // MASK, a] & self.table[i // MASK, b]
            np.cumsum((masks >> np.uint64(i % MASK)) & np.uint64(1), out=total[1:])
            hits = total[ends] - total[offsets[:-1]]
            out.append(np.maximum(0, hits - rate * (ends - offsets[:-1])) / (1 - min(rate, 0.99)))
        return np.stack(out, axis=1)


def fit(docs: DataFrame, folds: int = 4, held_out: int = 2, max_rows: int = 6000) -> LanguageFilters:
    """Filters learned from documents with a language, outside the held-out fold.

    Up to about ``max_rows`` are drawn over all languages together, and up to about ``LEAST_ROWS`` of each language
    that would have fewer.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold(folds) != held_out))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n")).collect()
    share = min(1.0, max_rows / max(1, sum(r.n for r in sizes)))
    least = docs.sparkSession.createDataFrame([(r.lang, max(share, min(1.0, LEAST_ROWS / r.n))) for r in sizes], "lang string, share double")
    rows = known.select("doc_id", "text", "lang").join(F.broadcast(least), "lang").where(sampled(F.col("share")))
    sample = rows.select("text", "lang").toArrow()
    return LanguageFilters.fit(sample["text"].combine_chunks(), sample["lang"].to_pylist())


def identify(docs: DataFrame, filters: LanguageFilters, columns: list[str] | None = None,
             names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``columns`` of ``docs`` (doc_id if not given) with the language of the whole ``text`` and its score.

    A null text or one without a letter is ``und`` with score 0, and so is every text if no language was
    learned. A text of which no n-gram is known gets the most frequent language with score 0; equal
    counts go to the more frequent language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def compute(texts: pa.Array, data: np.ndarray, at: np.ndarray) -> list[pa.Array]:
        model = shared.value
        languages = np.array([*model.languages, UNKNOWN], dtype=object)
        known = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        best, score = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
        if model.languages:
            counts = model.counts(data, at)
            best = np.where(known, counts.argmax(axis=1), best)
            score = np.where(known, counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1e-9), 0.0)
        return [pa.array(languages[best], pa.string()), pa.array(score, pa.float64())]

    return add_columns(docs, columns or ["doc_id"], f"{names[0]} string, {names[1]} double", compute)


def drop_unknown(docs: DataFrame) -> DataFrame:
    """``docs`` without those in no language: null texts and texts without a letter."""
    found = identify(docs, fit(docs), docs.columns, ("__lang", "__score"))
    return found.where(F.col("__lang") != UNKNOWN).drop("__lang", "__score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify(docs, fit(docs)).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")
