"""Near-duplicate documents by SimHash fingerprints, linked through multi-index hashing.

Equal fingerprints are reduced to one row before anything is compared, so thousands of exact copies
cost one comparison. A fingerprint is cut into so many segments that two fingerprints within the bit
distance differ by at most one bit in some segment. Each fingerprint is filed under its segments'
values; it looks up those values and all that lack one of its set bits. Of two segments that differ by
one bit exactly one has that bit set, so every link is found, from one side. Matches are then held
against the complete distance, and linked fingerprints are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.text import LOWER, chunks
from lodestar.operators.graph import connected_components
from lodestar.session import shared_root

SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a lower-cased UTF-8 text over all its runs of ``shingle`` words, repeats included.

    A bit is set if more than half of the runs' XXH64 values have it. A text of fewer words is one run;
    a text without words has fingerprint 0.
    """
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > n
    return int(np.packbits(ones, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, fp): the fingerprint of each row's whole ``text`` as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in chunks(batches):
            text = LOWER[data].tobytes()
            fps = [fingerprint(text[a:b], shingle) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_hash"), pa.array(fps, pa.int64())],
                                             ["doc_id", "text_hash", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, f"doc_id {kind}, text_hash bigint, fp bigint")


def near_fingerprints(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """(src, dst): each pair of different values of ``fp`` at most ``max_bits`` bits apart, once or more.

    ``fps`` holds each fingerprint once.
    """
    segments = max_bits // 2 + 1
    width = -(-BITS // segments)
    parts = []
    for i in range(segments):
        mask = (1 << min(width, BITS - i * width)) - 1
        value = F.shiftrightunsigned("fp", i * width) if i else F.col("fp")
        parts.append(F.struct(F.lit(i).alias("part"), value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("value")))
    filed = fps.select("fp", F.inline(F.array(*parts)))
    # bit -1 looks up the value itself, the others the value without that bit.
    bits = F.sequence(F.lit(-1), F.lit(width - 1 if max_bits else -1))
    looked_up = (filed.select(F.col("fp").alias("dst"), "part", "value", F.explode(bits).alias("bit"))
                 .where("bit < 0 OR (shiftrightunsigned(value, bit) & 1) = 1")
                 .selectExpr("dst", "part", "bit", "IF(bit < 0, value, value ^ shiftleft(1L, bit)) AS value"))
    # The lookups are many times the fingerprints whose size the planner knows, so they must never be broadcast.
    return (filed.withColumnRenamed("fp", "src").hint("merge").join(looked_up, ["part", "value"])
            .where("bit_count(src ^ dst) <= %d AND (bit >= 0 OR src < dst)" % max_bits)
            .select("src", "dst"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text; others are ignored).

    Documents whose fingerprints differ by at most ``max_bits`` bits are linked; ``component_id`` is the
    smallest doc_id that can be reached over links, itself included. Null, empty and blank texts have
    fingerprint zero and are linked like any others. Repeated rows share a component; a null doc_id
    never names one, so it is null for a component of rows without ids. An empty table gives no rows.
    """
    return _components(docs, shingle, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def _components(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """(doc_id, text_hash, fp, component, component_id): ``component`` names each group, also one without ids."""
    shared_root(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = near_fingerprints(distinct.select("fp"), max_bits).checkpoint()
    joined = connected_components(links.select(F.col("src").alias("fp")), links, "fp")
    named = distinct.join(joined, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest, "component").select("fp", "component", "component_id")
    return marked.join(classes, "fp", "left").select("doc_id", "text_hash", "fp", "component", "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one of the smallest doc_id.

    Rows are told apart by id and text, so different texts that share an id, or have none, are groups of their own.
    """
    row = F.struct(F.isnull("doc_id").alias("none"), "doc_id", "text_hash")
    first = _components(docs, shingle, max_bits).groupBy("component").agg(F.min(row).alias("row")).select(
        F.col("row.doc_id").alias("__id"), F.col("row.text_hash").alias("__hash"))
    marked = docs.withColumn("__text", F.xxhash64("text"))
    kept = marked.join(first, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__hash")), "left_semi")
    return kept.dropDuplicates(["doc_id", "__text"]).select(docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word runs, fingerprints at most 3 bits apart."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
