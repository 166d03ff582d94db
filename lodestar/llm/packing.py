"""Fixed-length training sequences by harmonic packing.

A piece of length L belongs to class j if j pieces of its length fill a sequence, and every sequence of a
class takes exactly j of its pieces. Lengths that would leave a gap are cut first, to one class's full
length and a rest. Because a class's sequences all take the same count, a worker needs to know only how
many pieces of the class lie before its own to place them; nothing is sorted or gathered. The pieces
behind a class's last full sequence, at most j - 1, are few at any scale and are packed together.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.text import chunks
from lodestar.session import shared_root

#: The vocabulary's published split of a text into the stretches that tokens never cross.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0
MAX_KNOWN = 400_000
PIECE = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, class int, worker int, place bigint"


class Encoder:
    """Token ids of whole texts as little-endian 32-bit numbers; words met before are looked up."""

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as whole:
            self.added = {t["content"]: t["id"] for t in json.load(whole)["added_tokens"]}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.added)
        self.opens = np.zeros(max(ranks.values()) + 1, bool)
        self.opens[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode words as they stand behind a space: in one text, cut again before each id that opens with one."""
        if len(self.known) + len(words) > MAX_KNOWN:
            self.known.clear()
        ids = np.array(self.encoding.encode_ordinary(" " + " ".join(words)), "<u4")
        raw, at = ids.tobytes(), (np.flatnonzero(self.opens[ids]) * 4).tolist()
        self.known.update(zip(words, (raw[a:b] for a, b in zip(at, [*at[1:], len(raw)]))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text. A space between two other characters always begins a new stretch.

        Added tokens, which stand for themselves wherever they occur, are left to the whole text's encoding.
        """
        parts = [None if "  " in t or t[-1:] == " " or any(a in t for a in self.added) else t.split(" ") for t in texts]
        words = {w for p in parts if p for w in p[1:]}
        if new := [w for w in words if w not in self.known]:
            self.learn(new)
            if missing := [w for w in words if w not in self.known]:
                self.learn(missing)
        for text, part in zip(texts, parts):
            if part is None:
                yield self.ids(text)
            else:
                yield self.ids(part[0]) + b"".join(map(self.known.__getitem__, part[1:]))


@lru_cache(maxsize=2)
def encoder(folder: str) -> Encoder:
    return Encoder(folder)


@lru_cache(maxsize=None)
def cuts(length: int, capacity: int) -> tuple[int, ...]:
    """Lengths of the pieces that a rest shorter than ``capacity`` is cut into; a class may leave 2% unused."""
    out = []
    while length:
        count = capacity // length
        if capacity - count * length > capacity // 50 and capacity // (count + 1):
            out.append(capacity // (count + 1))
        else:
            out.append(length)
        length -= out[-1]
    return tuple(out)


def pieces(docs: DataFrame, folder: str, capacity: int) -> DataFrame:
    """The documents' pieces, numbered by class within each task (``worker``, ``place``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, placed = TaskContext.get().partitionId(), defaultdict(int)
        for part, data, at in chunks(batches):
            raw = data.tobytes()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            rows, owner = [], []
            for i, ids in enumerate(encoder(folder).encode(texts)):
                ids += END.to_bytes(4, "little")
                n, start = len(ids) // 4, 0
                for length in (capacity,) * (n // capacity) + cuts(n % capacity, capacity):
                    kind = capacity // length
                    rows.append((start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), n, kind, worker, placed[kind]))
                    owner.append(i)
                    placed[kind] += 1
                    start += length
            columns = [pa.array(c, pa.int32() if k in (4, 5) else pa.int64()) for k, c in enumerate(zip(*rows))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(owner)), *columns],
                                             ["doc_id", *(x.split()[0] for x in PIECE.split(", "))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {PIECE}")


def _pack_rest(rows: pa.Table, capacity: int) -> pa.Table:
    """First fit, longest first, for the few pieces behind the classes' last full sequences."""
    rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
    filled: list[int] = []
    where, offsets = [], []
    for length in rows["length"].to_pylist():
        k = next((k for k, used in enumerate(filled) if used + length <= capacity), len(filled))
        if k == len(filled):
            filled.append(0)
        where.append(k)
        offsets.append(filled[k])
        filled[k] += length
    return (rows.append_column("sequence_id", pa.array(where, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64())))


def pack(docs: DataFrame, folder: str, capacity: int = 1024) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) with their sequence and their offset in it.

    A document is its text's ids and the end id 0; a null or empty text is the end id alone. Each id lies
    in one piece: ``start`` and ``length`` in the document, ``ids_crc32`` of its ids, ``doc_tokens`` in all.
    Sequence ids below the number of rest sequences belong to those; class j numbers its own from j * 2**40.
    ``folder`` holds the vocabulary. Repeated rows are packed once each; an empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    cut = pieces(docs, folder, capacity).checkpoint()
    counts = cut.groupBy("class", "worker").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("class").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("class", "worker", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
                          F.sum("n").over(Window.partitionBy("class")).alias("total"))
    placed = cut.join(first, ["class", "worker"]).withColumn("place", F.col("first") + F.col("place"))
    full = F.expr("place < total - total % class")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    kind = F.col("class").cast("bigint")
    same = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    regular = (placed.where(full).withColumn("sequence_id", F.shiftleft(kind, 40) + F.expr("place DIV class"))
               .withColumn("offset", F.coalesce(F.sum("length").over(same), F.lit(0))))
    shape = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.select(columns).schema.fields)
    rest = (placed.where(~full).select(columns).groupBy()
            .applyInArrow(lambda rows: _pack_rest(rows, capacity), f"{shape}, sequence_id bigint, offset bigint"))
    return regular.select(*columns, "sequence_id", "offset").unionByName(rest)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens; the vocabulary's folder is in TOKENIZER_DIR."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
