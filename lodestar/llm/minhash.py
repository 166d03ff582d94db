"""Near-duplicate documents by the similarity of their word shingles, found through MinHash signatures.

A signature has one 16-bit value for each of ``VALUES`` hash functions: the least hash over a document's shingles. Two
documents disagree in a value about as often as a shingle of either is missing in the other. Signatures are cut
into chunks; if two differ in at most ``MAX_DISTANCE`` values, some chunk differs in one at most (pigeonhole).
So each document is filed, for each chunk, under the chunk without its first, second, ... value, and meets there
every document within that distance. Documents that meet are held against the complete distance, and what
this joins is held against the full shingle sets. A pair at the least similarity stays within the distance but for
about one in 80,000.

Documents of an equal shingle set are one class from the start, so copies cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.linking import Similar, group_links
from lodestar.llm.text import add_columns, chunks, mix, word_hashes
from lodestar.operators.graph import connected_components
from lodestar.session import stored

CHUNKS, CHUNK_VALUES = 10, 5
VALUES = CHUNKS * CHUNK_VALUES
#: One error for each chunk, and one less than would allow two in all of them.
MAX_DISTANCE = 2 * CHUNKS - 1
#: Odd factors, one for each hash function.
FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_STEP = 0xC2B2AE3D27D4EB4F


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int = 5) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct 64-bit hashes of its runs of ``shingle`` words, A to Z in lower case.

    A text of fewer words is one run; one without words has none.
    """
    text, words = word_hashes(data, offsets)
    ends = np.searchsorted(text, np.arange(len(offsets) - 1), "right").tolist()
    runs = np.zeros(len(words), np.uint64)
    for i in range(min(shingle, len(words))):
        factor = np.uint64(pow(_STEP, i + 1, 1 << 64))
        runs[:len(words) - i] += words[i:] * factor
    first = 0
    for end in ends:
        if end - first >= shingle:
            yield np.unique(mix(runs[first:end - shingle + 1]))
        elif end > first:
            own = sum(int(w) * pow(_STEP, i + 1, 1 << 64) for i, w in enumerate(words[first:end].tolist()))
            yield mix(np.array([own % (1 << 64)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
        first = end


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest 16 bits of the least value of each hash function over a set that isn't empty."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i:i + 4096, None] * FACTORS).min(axis=0), out=least)
    return least.astype("<u2")


def _described(texts: pa.Array, data: np.ndarray, at: np.ndarray, shingle: int) -> list[pa.Array]:
    sets = list(shingle_sets(data, at, shingle))
    return [pa.array([len(s) for s in sets], pa.int64()), pa.array([_digest(s) for s in sets], pa.binary()),
            pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())]


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def similar_signatures(column: pa.ChunkedArray) -> Similar:
    values = np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, VALUES)
    return lambda row, others: (values[others] != values[row]).sum(axis=1) <= MAX_DISTANCE


def similar_sets(percent: int):
    """Compares sets by ``100 * shared >= percent * all``, in whole numbers."""
    def matcher(column: pa.ChunkedArray) -> Similar:
        sets = [np.frombuffer(s, np.uint64) for s in column.to_pylist()]
        size = np.array([len(s) for s in sets], np.int64)
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        codes = np.split(codes, np.cumsum(size)[:-1])
        marked = np.zeros(1 + max(int(c.max()) for c in codes), bool)

        def similar(row: int, others: np.ndarray) -> np.ndarray:
            hit = 100 * np.minimum(size[others], size[row]) >= percent * np.maximum(size[others], size[row])
            close = others[hit]
            if len(close):
                marked[codes[row]] = True
                starts = np.cumsum(size[close]) - size[close]
                shared = np.add.reduceat(marked[np.concatenate([codes[i] for i in close])], starts, dtype=np.int64)
                marked[codes[row]] = False
                hit[hit] = 100 * shared >= percent * (size[close] + size[row] - shared)
            return hit

        return similar

    return matcher


def filed_signatures(classes: DataFrame) -> DataFrame:
    """(group, id, bytes): each class under every chunk of its signature, one value of the chunk left out."""
    keys = F.expr(f"""transform(sequence(0, {VALUES - 1}), i -> xxhash64(i,
        substring(signature, 2 * {CHUNK_VALUES} * (i DIV {CHUNK_VALUES}) + 1, 2 * (i % {CHUNK_VALUES})),
        substring(signature, 2 * i + 3, 2 * ({CHUNK_VALUES} - 1 - i % {CHUNK_VALUES}))))""")
    return classes.select(F.explode(keys).alias("group"), "id", F.lit(2 * VALUES).cast("long").alias("bytes"))


def _sets_of(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``wanted`` (doc_id, text_hash, others) with ``value``, the shingle set of the document it names."""
    texts = docs.select(F.col("doc_id").alias("of"), "text", F.xxhash64("text").alias("hash"))
    rows = wanted.join(texts, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")))
    kept = [c for c in wanted.columns if c not in ("doc_id", "text_hash")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, at in chunks(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(data, at, shingle)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), sets], [*kept, "value"])

    kinds = ", ".join(f"{c} {wanted.schema[c].dataType.simpleString()}" for c in kept)
    return rows.select(*kept, "text").mapInArrow(run, f"{kinds}, value binary")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs`` (doc_id, text; others are ignored).

    Documents are linked whose sets of ``shingle``-word runs share at least ``percent`` of all runs in either.
    ``component_id`` is the smallest doc_id that can be reached over links, itself included, and ``kept`` marks the
    document of that id. Texts without words are linked with nothing. Repeated rows share a component; a null
    doc_id never names one, so it is null, and kept, for a component of rows without ids.
    """
    marked = stored(add_columns(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), ["doc_id", "text_hash"],
                                "n_shingles bigint, digest binary, signature binary",
                                lambda texts, data, at: _described(texts, data, at, shingle)), "shingles")
    first = F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "text_hash"))
    sets = marked.where("n_shingles > 0").groupBy("digest").agg(
        first.alias("first"), F.min("signature").alias("signature"), F.min("n_shingles").alias("n"))
    classes = stored(sets.select("digest", "first.doc_id", "first.text_hash", "signature", "n",
                                 F.monotonically_increasing_id().alias("id")), "classes")
    near = group_links(filed_signatures(classes), lambda cells: cells.join(
        classes.select("id", F.col("signature").alias("value")), "id"), similar_signatures)
    candidates = connected_components(near.select(F.col("src").alias("id")), near)
    members = candidates.join(classes, "id").select(F.col("component").alias("group"), "id", (F.col("n") * 8).alias("bytes"))
    links = group_links(members, lambda cells: _sets_of(docs, cells.join(
        classes.select("id", "doc_id", "text_hash"), "id"), shingle), similar_sets(percent))
    joined = connected_components(links.select(F.col("src").alias("id")), links)
    named = classes.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = named.join(smallest, "component").select("digest", "component_id", F.lit(True).alias("known"))
    component = F.when(F.col("known"), F.col("component_id")).otherwise(F.col("doc_id"))
    return marked.join(known, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_shingle_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: at least 85% of their 5-word runs in common."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
