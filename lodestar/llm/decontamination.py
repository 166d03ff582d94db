"""Documents that contain or paraphrase benchmark passages, found by latent semantic retrieval.

Benchmark texts are cut into overlapping passages. A long run of a passage's words in unbroken order is a copy by
itself. To find paraphrases, passages are weighted by TF-IDF. A randomised singular value decomposition,
summed over Spark's tasks, gives the passages' latent space. Every document is read in overlapping word
windows; a window is a candidate where its cosine with a passage is high, or where it holds most of a short passage. Such a candidate counts only if the
longest common subsequence of words covers enough of the passage, and of its answer too.

The benchmark is the query set: it is taken in groups of no more passages than the latent space has dimensions,
so that each passage lies whole in it. A few groups at a time are sent to every task, and each document is
compared where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.text import add_columns, chunks, mix, text_bytes, word_hashes

STEP = 16  # words; windows are two steps long, so a run of one step lies whole in some window
PASSAGE = 60
LEAST_WORDS = 8  # of a passage whose paraphrases are told from chance; a shorter one is found word by word
RUN = 13  # words in unbroken order that make a copy; of a shorter passage, all
RANK = 256
#: Groups of up to RANK passages sent to the tasks together, each of 15 MB at most.
GROUPS = 8
SLOTS = 1 << 18
#: Least cosine of a candidate, or else the share of a passage's weight in it; then the least shares of passage and
#: answer in the common subsequence.
COSINE = 0.42
HELD = 0.5
COVERED = 0.6
MATCHES = "array<struct<item_id:bigint,share:double>>"


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit of a number for each word of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        if hit := row & places.get(x, 0):
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequencies by word slot, counted over all documents; Spark sums the tasks' counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS + 1, np.int64)  # the last counts the texts
        for part, data, at in chunks(batches):
            owner, h = word_hashes(data, at)
            pairs = np.sort(owner.astype(np.int64) * SLOTS + (h % np.uint64(SLOTS)).astype(np.int64))
            seen[:SLOTS] += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % SLOTS, minlength=SLOTS)
            seen[SLOTS] += part.num_rows
        slot = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(seen[slot])], ["slot", "n"])

    counts = docs.select("text").mapInArrow(run, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(SLOTS + 1, np.int64)
    seen[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    return np.log((seen[SLOTS] + 1) / (seen[:SLOTS] + 0.5)).clip(0.01).astype(np.float32)


def run_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words that begin at each place."""
    out = np.zeros(len(h) - length + 1, np.uint64)
    for k in range(length):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += h[k:k + len(out)]
    return mix(out)


def runs_of(words: list[list[int]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length, the sorted hashes of the runs that make a copy, and the passage of each."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for j, passage in enumerate(words):
        length = min(RUN, len(passage))
        keys = run_hashes(np.array(passage, np.uint64), length)
        found.setdefault(length, []).append((keys, np.full(len(keys), j)))
    out = {}
    for length, parts in found.items():
        keys, passages = map(np.concatenate, zip(*parts))
        order = np.argsort(keys, kind="stable")
        out[length] = keys[order], passages[order]
    return out


@dataclass
class Passages:
    """A group of benchmark passages in their latent space."""

    items: list[int]
    words: list[list[int]]
    answers: list[list[int]]
    idf: np.ndarray
    vocabulary: np.ndarray
    space: np.ndarray
    latent: np.ndarray
    least: np.ndarray  # weight that a window shares with each passage if it holds most of it
    runs: dict[int, tuple[np.ndarray, np.ndarray]]

    def known(self, h: np.ndarray) -> np.ndarray:
        """Each word's place in the vocabulary, or -1."""
        known = np.minimum(np.searchsorted(self.vocabulary, h), len(self.vocabulary) - 1)
        known[self.vocabulary[known] != h] = -1
        return known

    def copies(self, owner: np.ndarray, h: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first word, last word, passage) of the runs that are in a passage word by word."""
        strange = np.concatenate([[0], np.cumsum(known < 0)])
        for length, (keys, passages) in self.runs.items():
            if length > len(h):
                continue
            last = len(h) - length + 1
            starts = np.flatnonzero((strange[length:] == strange[:last]) & (owner[length - 1:] == owner[:last]))
            code = run_hashes(h, length)[starts]
            first = np.searchsorted(keys, code)
            for i in np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == code):
                for j in passages[first[i]:np.searchsorted(keys, code[i], "right")]:
                    yield int(starts[i]), int(starts[i]) + length, int(j)

    def candidates(self, owner: np.ndarray, h: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first word, last word, passage) of the windows that resemble a passage."""
        n = len(h)
        heads = np.flatnonzero(np.diff(owner, prepend=-1))
        place = np.arange(n) - np.repeat(heads, np.diff(np.append(heads, n)))
        starts = np.flatnonzero(place % STEP == 0)
        if not len(starts):
            return
        after = np.append(starts[1:], n)
        second = np.append(after[1:], n)  # end of the step behind, which counts if it is of the same text
        joined = np.append(owner[starts[1:]] == owner[starts[:-1]], False)
        ends = np.where(joined, second, after)
        weight = self.idf[(h % np.uint64(SLOTS)).astype(np.int64)]
        mass = np.concatenate([[0.0], np.cumsum(weight.astype(np.float64) ** 2)])
        shared = np.concatenate([[0.0], np.cumsum(np.where(known >= 0, weight, 0).astype(np.float64) ** 2)])
        norm2 = mass[ends] - mass[starts]
        # A window shares no more weight with a passage than it has in the passages' vocabulary.
        likely = np.flatnonzero((shared[ends] - shared[starts]) >= np.minimum(COSINE ** 2 * norm2, self.least.min() ** 2))
        for at in range(0, len(likely), 1024):
            some = likely[at:at + 1024]
            steps = np.union1d(some, some[joined[some]] + 1)  # windows overlap, so each step is summed once
            length = after[steps] - starts[steps]
            begin = np.cumsum(length) - length
            index = np.repeat(starts[steps] - begin, length) + np.arange(length.sum())
            rows = np.repeat(np.arange(len(steps)), length)
            inside = known[index] >= 0
            index, rows = index[inside], rows[inside]
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            products = np.zeros((len(steps) + 1, len(self.latent)), np.float32)  # the last stands for no second step
            products[rows[first]] = np.add.reduceat(self.space[known[index]] * weight[index, None], first, axis=0) @ self.latent.T
            here = np.searchsorted(steps, some)
            products = products[here] + products[np.where(joined[some], here + 1, -1)]
            enough = np.minimum(COSINE * np.sqrt(norm2[some])[:, None], self.least)
            for i, j in zip(*np.nonzero(products >= enough)):
                yield int(starts[some[i]]), int(ends[some[i]]), int(j)

    def match(self, owner: np.ndarray, h: np.ndarray, found: list[dict[int, float]]) -> None:
        """Add to each text's ``found`` the benchmark items it holds, with the largest covered share of a passage."""
        known = self.known(h)
        copies = ((*place, True) for place in self.copies(owner, h, known))
        for start, end, j, copy in chain(copies, ((*place, False) for place in self.candidates(owner, h, known))):
            doc, item, passage = int(owner[start]), self.items[j], self.words[j]
            if found[doc].get(item, 0) == 1:
                continue
            room = len(passage)
            first = max(int(np.searchsorted(owner, doc)), start - room)
            last = min(int(np.searchsorted(owner, doc, "right")), end + room)
            near = h[first:last].tolist()
            spans = [near]
            if room <= STEP:  # a short passage's words must stand close together, or chance brings enough of them
                spans = [near[k:k + 2 * room] for k in range(0, max(1, len(near) - room), max(1, room // 2))]
            share = max(common_words(passage, span) for span in spans) / room
            answer = self.answers[j]
            if copy or share >= COVERED and common_words(answer, near) >= COVERED * len(answer):
                found[doc][item] = max(share, found[doc].get(item, 0))


def _vectors(words: list[list[int]], vocabulary: np.ndarray, idf: np.ndarray) -> np.ndarray:
    out = np.zeros((len(words), len(vocabulary)), np.float32)
    for i, passage in enumerate(words):
        h = np.array(passage, np.uint64)
        np.add.at(out[i], np.searchsorted(vocabulary, h), idf[(h % np.uint64(SLOTS)).astype(np.int64)])
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def latent_space(passages: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, rank: int = RANK) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix, by randomised subspace iteration.

    Each round multiplies the matrix, row by row in Spark's tasks, with the present basis and sums A'(AQ).
    ``passages`` has a column ``words`` of word hashes.
    """
    def product(basis: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                a = _vectors([[x % (1 << 64) for x in w] for w in batch.column("words").to_pylist()], vocabulary, idf)
                total += a.T @ (a @ basis)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

        parts = passages.select("words").mapInArrow(run, "part binary").toLocalIterator()
        return sum(np.frombuffer(p.part, np.float32).reshape(basis.shape) for p in parts)

    q = np.random.default_rng(7).standard_normal((len(vocabulary), min(rank, len(vocabulary)))).astype(np.float32)
    for _ in range(3):
        q = np.linalg.qr(product(np.ascontiguousarray(q)))[0].astype(np.float32)
    return np.ascontiguousarray(q)


def passages_of(text: str, answer: str | None = None) -> list[tuple[list[int], list[int]]]:
    """(words, answer) of each passage, as hashes. Without a given answer it is a passage's last sentence.

    A long text is cut evenly, and once more half a passage further on, so that what lies across a cut is whole too.
    """
    def hashed(s: str) -> list[int]:
        return word_hashes(*text_bytes(pa.array([s])))[1].tolist()

    words = text.split()
    n = -(-len(words) // PASSAGE)
    out = []
    for i in range(2 * n - 1):
        part = words[i * len(words) // (2 * n):(i + 2) * len(words) // (2 * n)]
        last = max((k + 1 for k, w in enumerate(part[:-1]) if w[-1] in ".?!"), default=0)
        out.append((hashed(" ".join(part)), hashed(answer) if answer else hashed(" ".join(part[last:]))))
    return out


def index(benchmark: DataFrame, idf: np.ndarray, texts: int) -> Iterator[Passages]:
    """Passages of (item_id, text and, if present, answer), in groups of up to RANK.

    A few words are no trace of the benchmark if some of ``texts`` documents would hold them all by chance.
    """
    def weights(passage: list[int]) -> tuple[np.ndarray, np.ndarray]:
        different, n = np.unique(np.array(passage, np.uint64), return_counts=True)
        return idf[(different % np.uint64(SLOTS)).astype(np.int64)], n

    def passages() -> Iterator[tuple[int, list[int], list[int]]]:
        for row in benchmark.toLocalIterator():
            for passage, answer in passages_of(row.text or "", row["answer"] if "answer" in benchmark.columns else None):
                if len(passage) >= LEAST_WORDS or weights(passage)[0].sum() > np.log(max(1, texts)):
                    yield row.item_id, passage, answer

    spark, left = benchmark.sparkSession, passages()
    while group := list(islice(left, RANK)):
        items, words, answers = map(list, zip(*group))
        vocabulary = np.unique(np.concatenate([np.array(w, np.uint64) for w in words]))
        signed = [([x - (1 << 64) if x >> 63 else x for x in w],) for w in words]
        space = latent_space(spark.createDataFrame(signed, "words array<bigint>"), vocabulary, idf)
        latent = _vectors(words, vocabulary, idf) @ space
        least = np.array([HELD * np.linalg.norm(np.prod(weights(w), axis=0)) for w in words], np.float32)
        short = np.array([len(w) < LEAST_WORDS for w in words])
        latent[short], least[short] = 0, np.inf
        yield Passages(items, words, answers, idf, vocabulary, space, latent, least, runs_of(words))


def _merged(matches: Column) -> Column:
    """One match for each item, with its largest share."""
    def best(item: Column) -> Column:
        shares = F.transform(F.filter(matches, lambda m: m["item_id"] == item), lambda m: m["share"])
        return F.struct(item.alias("item_id"), F.array_max(shares).alias("share"))

    return F.transform(F.array_sort(F.array_distinct(matches["item_id"])), best)


def search(docs: DataFrame, benchmark: DataFrame, columns: list[str] | None = None, name: str = "matches") -> DataFrame:
    """``columns`` of ``docs`` (doc_id if not given) with column ``name``: the benchmark items in the whole ``text``.

    Each match has the item's id and the share of a passage's words found in order. Items under eight words match
    word by word only, and not at all if their words are so common that they meet by chance. Null and empty texts
    and items without an id or text match nothing; repeated items match once.
    """
    columns = [c for c in columns or ["doc_id"] if c != name]
    spark, idf = docs.sparkSession, rarity(docs)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())]))
    found, blocks = docs, []
    groups = index(benchmark.where("item_id IS NOT NULL"), idf, docs.count())
    while block := list(islice(groups, GROUPS)):
        shared = spark.sparkContext.broadcast(block)

        def compute(_: pa.Array, data: np.ndarray, at: np.ndarray, shared=shared) -> list[pa.Array]:
            owner, h = word_hashes(data, at)
            matches: list[dict[int, float]] = [{} for _ in range(len(at) - 1)]
            for group in shared.value:
                group.match(owner, h, matches)
            return [pa.array([[{"item_id": i, "share": s} for i, s in sorted(m.items())] for m in matches], kind)]

        blocks.append(f"__block{len(blocks)}")
        found = add_columns(found, [*dict.fromkeys([*columns, "text"]), *blocks[:-1]], f"{blocks[-1]} {MATCHES}", compute)
    every = _merged(F.concat(*blocks)) if len(blocks) > 1 else F.col(blocks[0]) if blocks else F.array().cast(MATCHES)
    return found.select(*(found[f"`{c}`"] for c in columns), every.alias(name))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    return search(docs, benchmark, docs.columns, "__matches").where(F.size("__matches") == 0).drop("__matches")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, item_id, share): each benchmark item found in a document, over all documents."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return search(docs, benchmark).select("doc_id", F.inline("matches"))
