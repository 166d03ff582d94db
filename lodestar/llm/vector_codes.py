"""Vector codes: each of a vector's parts is replaced by the number of its nearest codebook entry.

Vectors are cut into equal consecutive parts. The distinct parts at one position, in lexicographic order,
are the leaves of a trie whose levels are the part's dimensions. A depth-first walk carries the squared
distances to all entries of the codebook from each node to its children, so a prefix that many parts share is
compared once. At a leaf the least distance names the entry, and the part counts as often as it occurs.

Spark reduces the vectors to distinct parts once and keeps them in order; each round of learning walks them in
parallel and brings back one sum for each codebook component, however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import shared_root

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Scaled components stay below this, so that squared distances fit 64 bits.
LIMIT = 1 << 26
#: Nodes whose children are worked out together; it bounds the walk's memory.
SIBLINGS = 4096


def whole_vectors(vectors: DataFrame, parts: int = 8) -> DataFrame:
    """``vectors`` with ``embedding`` as whole numbers: floor(4096 * x), zeros added up to a multiple of ``parts``.

    Rows go whose vector is null or empty, holds a null, a non-finite or a too large component (16,384 or more
    either way), or has another length than the vector of the smallest ``vec_id``.
    """
    within = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LIMIT // SCALE))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.coalesce(within, F.lit(False)))
    first = kept.select("vec_id", F.size("embedding").alias("n")).orderBy(F.col("vec_id").asc_nulls_last(), "n").first()
    length = first.n if first else parts
    return kept.where(F.size("embedding") == length).withColumn(
        "embedding", F.concat(whole, F.array_repeat(F.lit(0), -length % parts)))


def leaf_distances(parts: np.ndarray, book: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Depth-first over the trie of ``parts`` (distinct rows in order): (first leaf, distances to ``book``) of runs of leaves."""
    last = parts.shape[1] - 1
    branch = np.concatenate([[0], (parts[1:] != parts[:-1]).argmax(axis=1)])  # the level at which a leaf leaves the one before
    stack = [(0, np.zeros(1, np.int64), len(parts), np.zeros((1, len(book)), np.int64))]
    while stack:
        level, nodes, end, distances = stack.pop()
        begins = branch[nodes[0]:end] <= level
        begins[nodes - nodes[0]] = True
        children = np.flatnonzero(begins) + nodes[0]
        parent = np.searchsorted(nodes, children, "right") - 1
        reached = distances[parent] + (parts[children, level, None] - book[:, level]) ** 2
        if level == last:
            yield int(nodes[0]), reached
            continue
        for i in reversed(range(0, len(children), SIBLINGS)):
            stop = children[i + SIBLINGS] if i + SIBLINGS < len(children) else end
            stack.append((level + 1, children[i:i + SIBLINGS], int(stop), reached[i:i + SIBLINGS]))


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of each of ``parts`` (distinct rows in order); of equally near entries the first."""
    entry, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for first, found in leaf_distances(parts, book):
        here = slice(first, first + len(found))
        entry[here], distance[here] = found.argmin(axis=1), found.min(axis=1)
    return entry, distance


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def distinct_parts(whole: DataFrame, parts: int = 8) -> DataFrame:
    """(position, part, n): how often each part occurs at each position, in trie order over the partitions."""
    width = F.size("embedding") / parts
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)),
                      lambda p: F.slice("embedding", (p * width + 1).cast("int"), width.cast("int")))
    counted = whole.select(F.posexplode(cut).alias("position", "part")).groupBy("position", "part").agg(F.count("*").alias("n"))
    return counted.repartitionByRange("position", "part").sortWithinPartitions("position", "part")


def learn_codebooks(whole: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (position, entry, component) for ``whole_vectors``, in whole numbers.

    They start as the parts of the vectors of the smallest ids (of one id, the smaller vector first); each round
    replaces an entry by the mean, rounded down, of the parts nearest to it. An entry without parts stays. Fewer
    vectors than ``entries`` make fewer entries.
    """
    shared_root(whole.sparkSession)
    first = whole.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([r.embedding for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    leaves = distinct_parts(whole, parts).checkpoint()
    for _ in range(rounds):
        for position, entry, sums in _sums(leaves, books):
            books[position, entry] = sums[1:] // sums[0]
    return books


def _sums(leaves: DataFrame, books: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """(position, entry, [count, sum of each component]) of the parts nearest to each entry that has any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            positions, n = (batch.column(c).to_numpy() for c in ("position", "n"))
            values = _matrix(batch.column("part"))
            for p in np.unique(positions):
                here = positions == p
                entry, _ = nearest_entries(values[here], books[p])
                weighed = np.column_stack([n[here], values[here] * n[here, None]])
                np.add.at(sums[p], entry, weighed)
        used = np.argwhere(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[:, 0], pa.int32()), pa.array(used[:, 1], pa.int32()),
             pa.array([sums[p, e].tolist() for p, e in used], pa.list_(pa.int64()))], ["position", "entry", "sums"])

    found = (leaves.mapInArrow(run, "position int, entry int, sums array<bigint>")
             .select("position", "entry", F.posexplode("sums").alias("i", "value"))
             .groupBy("position", "entry", "i").agg(F.sum("value").alias("value"))
             .groupBy("position", "entry").agg(F.sort_array(F.collect_list(F.struct("i", "value"))).alias("sums")))
    return [(r.position, r.entry, np.array([s.value for s in r.sums], np.int64)) for r in found.collect()]


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``whole`` with ``code`` (entry numbers, two hex digits a part) and ``error`` (squared distance) for ``embedding``."""
    others = [c for c in whole.columns if c not in ("embedding", "code", "error")]
    rows = whole.select(*(f"`{c}`" for c in others), "embedding")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("embedding")).reshape(batch.num_rows, len(books), -1)
            codes, error = np.zeros((batch.num_rows, len(books)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for p, book in enumerate(books):
                distinct, leaf = np.unique(values[:, p], axis=0, return_inverse=True)
                entry, distance = nearest_entries(distinct, book)
                codes[:, p] = entry[leaf.ravel()]
                error += distance[leaf.ravel()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)],
                [*others, "code", "error"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "embedding")
    return rows.mapInArrow(run, f"{kinds}, code string, error bigint")


def decode(code: str, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for, in the embedding's own scale."""
    return np.concatenate([book[entry] for book, entry in zip(books, bytes.fromhex(code))]) / SCALE


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by position, entry and place in the part, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of each row that ``whole_vectors`` keeps.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. ``label_error`` sums the errors over
    rows of an equal label, null ones together. Repeated rows are coded alike; an empty table gives no rows.
    """
    whole = whole_vectors(vectors.select("vec_id", "embedding", "label"))
    books = learn_codebooks(whole)
    coded = encode(whole, books).checkpoint()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings: 8 parts, 16 entries each, six rounds of learning."""
    return compressed_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
