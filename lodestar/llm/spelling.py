"""Spelling variants: each word of a corpus with the far more frequent word that it is one letter away from.

Two words that differ by one inserted, deleted or replaced letter share their first or their last half, so words
are filed under both halves and only compared inside a file. There, a bit-sliced index holds for each position
and letter the set of words that have this letter at this position, one bit a word. A word is looked up letter by
letter: one recurrence of bit operations carries the set of words that agree so far, the set with one letter
replaced and, one position further on, the set with one letter more. 64 words are compared by each operation.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.groups import whole_groups
from lodestar.session import stored

LETTERS = "[A-Za-zÀ-ÿ]"
#: Words whose index is built together.
INDEXED = 4096
#: Words of one file that one task looks up, and that it looks them up in.
BLOCK = 1 << 15


def one_letter_less(word: Column, at: Column) -> Column:
    """``word`` without its code point ``at``, counted from 0."""
    return F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5, damage: int | None = None) -> DataFrame:
    """(word, n): runs of letters in the whole texts, A to Z in lower case, with their number of occurrences.

    Shorter and rarer words are left out. ``damage`` makes about one in so many runs lose a letter, always the same one
    for a run in a document: misspellings to measure the grouping with. A null text has no words; a null id
    counts as an empty one.
    """
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"),
                       F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))).alias("run"))
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    words = runs.select("doc", word.alias("word"))
    if damage:
        h = F.crc32(F.concat_ws(":", "doc", "word"))
        at = (h % F.length("word")).cast("int")
        words = words.select(F.when(h % damage == 0, one_letter_less(F.col("word"), at)).otherwise(F.col("word")).alias("word"))
    return (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def filed_words(words: DataFrame) -> DataFrame:
    """(size, tail, half, cell, looks, word, n): ``words`` under their halves, to look up (``looks``) and to be found.

    A file of ``size`` letters looks up words of that length among those of that length or one letter more. Files of
    more than ``BLOCK`` words are cut into cells, one for each block of words to look up and block to be found.
    """
    length = F.length("word")
    sized = words.select("word", "n", F.inline(F.array(
        F.struct(length.alias("size"), F.lit(True).alias("looks")), F.struct(length.alias("size"), F.lit(False).alias("looks")),
        F.struct((length - 1).alias("size"), F.lit(False).alias("looks")))))
    head = F.floor(F.col("size") / 2).cast("int")
    halves = F.array(F.struct(F.lit(False).alias("tail"), F.substring(F.col("word"), F.lit(1), head).alias("half")),
                     F.struct(F.lit(True).alias("tail"), F.expr("right(word, size - CAST(floor(size / 2) AS INT))").alias("half")))
    files = sized.where("size > 0").select("word", "n", "size", "looks", F.inline(halves))
    key = ["size", "tail", "half"]
    large = (files.groupBy(*key).agg(F.count("*").alias("rows")).where(F.col("rows") > BLOCK)
             .select(*key, F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own, every = F.pmod(F.xxhash64("word"), blocks).cast("int"), F.sequence(F.lit(0), blocks - 1)
    cells = F.transform(every, lambda other: F.when(F.col("looks"), own * blocks + other).otherwise(other * blocks + own))
    return files.join(large, key, "left").select(*key, F.explode(cells).alias("cell"), "looks", "word", "n")


def _letters(words: list[str], size: int) -> np.ndarray:
    """Code points of words, one row each, zero beyond a word's end."""
    return np.array(words, f"<U{size}").view(np.uint32).reshape(len(words), size)


def one_letter_apart(looked_up: list[str], among: list[str], allowed: tuple[np.ndarray, np.ndarray],
                     size: int, tail: bool) -> tuple[np.ndarray, np.ndarray]:
    """(i, j): word i of ``looked_up``, all of ``size`` letters, is one letter replaced or inserted away from word j of ``among``.

    ``allowed`` holds, for each word looked up, the range of ``among`` to search. ``tail`` leaves out words that
    also share the first half, as those are found under it.
    """
    n = -(-len(among) // 64) * 64
    points = np.zeros((n, size + 1), np.uint32)
    points[:len(among)] = _letters(among, size + 1)
    sought = _letters(looked_up, size)
    alphabet = np.unique(sought)
    sliced = np.packbits(points.T[:, None, :] == alphabet[None, :, None], axis=2, bitorder="little").view(np.uint64)
    longer = np.packbits(points[:, size] != 0, bitorder="little").view(np.uint64)
    places = np.arange(n)
    same = np.packbits((places >= allowed[0][:, None]) & (places < allowed[1][:, None]), axis=1, bitorder="little").view(np.uint64)
    replaced, inserted, head = np.zeros_like(same), np.zeros_like(same), np.zeros_like(same)
    for at, letter in enumerate(np.searchsorted(alphabet, sought).T):
        if tail and at == size // 2:
            head = same
        here, ahead = sliced[at][letter], sliced[at + 1][letter]
        inserted = (inserted | same) & ahead
        replaced = (replaced & here) | (same & ~here)
        same = same & here
    near = ((replaced & ~longer) | ((inserted | same) & longer)) & ~head
    i, block = np.nonzero(near)
    hit, bit = np.nonzero(np.unpackbits(near[i, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return i[hit], block[hit] * 64 + bit


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) of each two words of ``words`` (word, n; each once) that are one letter apart, both ways."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in whole_groups(batches, ["size", "tail", "half", "cell"], INDEXED):
            looks = rows.column("looks").to_numpy()
            size, tail = rows.column("size").to_numpy(), rows.column("tail").to_numpy()
            for kind in np.unique(size * 2 + tail):
                here = size * 2 + tail == kind
                for query, found in _blocks(np.flatnonzero(here & looks), np.flatnonzero(here & ~looks)):
                    yield from _pairs(rows, group, query, found, int(kind) // 2, bool(kind % 2))

    files = filed_words(words)
    key = ["size", "tail", "half", "cell"]
    return files.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "word string, near string, near_n bigint")


def _blocks(query: np.ndarray, found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for i in range(0, len(query), INDEXED):
        for j in range(0, len(found), INDEXED):
            yield query[i:i + INDEXED], found[j:j + INDEXED]


def _pairs(rows: pa.Table, group: np.ndarray, query: np.ndarray, found: np.ndarray, size: int,
           tail: bool) -> Iterator[pa.RecordBatch]:
    allowed = np.searchsorted(group[found], group[query]), np.searchsorted(group[found], group[query], "right")
    some = allowed[0] < allowed[1]
    query, allowed = query[some], (allowed[0][some], allowed[1][some])
    if not len(query):
        return
    word, n = rows.column("word"), rows.column("n")
    i, j = one_letter_apart(word.take(query).to_pylist(), word.take(found).to_pylist(), allowed, size, tail)
    a, b = query[i], found[j]
    back = np.array([len(w) > size for w in word.take(b).to_pylist()], bool)  # the longer word isn't looked up in this file
    a, b = np.concatenate([a, b[back]]), np.concatenate([b, a[back]])
    yield from pa.table([word.take(a), word.take(b), n.take(b)], ["word", "near", "near_n"]).combine_chunks().to_batches()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the word at the end of each chain of forms.

    Each round doubles the steps that a word has taken; chains are short, as each form is more frequent than the last.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        roots = moved.drop("further")
        if moved.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each row of ``words`` (word, n; each word once).

    ``form`` is the most frequent word one letter away, the first in code-point order among equals, if it is at least
    ``times`` as frequent; else null. ``root`` follows forms to the last and is the word itself without any.
    ``n_near`` counts all words one letter away. An empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    named = stored(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")
    roots = last_forms(named.where("form IS NOT NULL"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, one run in 199 misspelt on purpose."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return spelling_variants(count_words(docs, damage=199))
