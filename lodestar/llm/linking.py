"""Components of similar rows inside groups, at any group size and without listing every similar pair.

Callers name groups of rows that may be similar and say how rows are compared. What comes back is a set of links
that joins the same rows into components as all similar pairs would: at most one link less than rows for each block.

A large group is cut into blocks. Some of its rows, the anchors, go into every block, so a dense group is joined
across its blocks at once. Then only the rows outside the group's largest component are compared with all
others. So a group of near copies costs time in proportion to its size, and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.groups import whole_groups
from lodestar.operators.graph import connected_components
from lodestar.session import stored

BLOCK_ROWS = 2048
BLOCK_BYTES = 16 << 20
ANCHORS = 256

#: ``similar(row, others)`` tells which of the rows ``others`` are similar to ``row``; rows are numbered in their task.
Similar = Callable[[int, np.ndarray], np.ndarray]


def spanning_links(rows: np.ndarray, similar: Similar) -> Iterator[tuple[int, np.ndarray]]:
    """(row, rows linked to it): a tree for each component of ``rows``; a row is compared until it has a link."""
    left = rows
    while len(left) > 1:
        open_rows, left = [int(left[0])], left[1:]
        while open_rows and len(left):
            row = open_rows.pop()
            hit = similar(row, left)
            if hit.any():
                yield row, left[hit]
                open_rows.extend(left[hit].tolist())
                left = left[~hit]


def links_between(probes: np.ndarray, rows: np.ndarray, labels: np.ndarray, similar: Similar) -> Iterator[tuple[int, np.ndarray]]:
    """(probe, rows linked to it), one row for each component other than the probe's own."""
    for probe in probes.tolist():
        others = rows[labels[rows] != labels[probe]]
        hit = others[similar(probe, others)] if len(others) else others
        if len(hit):
            yield probe, hit[np.unique(labels[hit], return_index=True)[1]]


def _task(matcher: Callable[[pa.ChunkedArray], Similar]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in whole_groups(batches, ["group", "cell"], BLOCK_ROWS):
            ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
            probe = rows.column("probe").to_numpy()
            similar, found = matcher(rows.column("value")), []
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(group)]):
                here = np.arange(a, b)
                if probe[a:b].any():
                    found += links_between(here[probe[a:b]], here[~probe[a:b]], labels, similar)
                else:
                    found += spanning_links(here, similar)
            if found:
                src = np.repeat([row for row, _ in found], [len(hit) for _, hit in found])
                dst = np.concatenate([hit for _, hit in found])
                yield pa.RecordBatch.from_arrays([pa.array(ids[src]), pa.array(ids[dst])], ["src", "dst"])

    return run


def group_links(members: DataFrame, attach: Callable[[DataFrame], DataFrame],
                matcher: Callable[[pa.ChunkedArray], Similar]) -> DataFrame:
    """(src, dst): links between similar members of a group, enough to join what all of them would join.

    ``members`` has (group, id, bytes), all long and never null. ``attach`` adds to rows with ``id`` the column ``value``
    of about so many bytes, and ``matcher`` turns the values of one task's rows into their comparison.
    """
    key = ["group", "cell"]

    def compare(cells: DataFrame) -> DataFrame:
        rows = attach(cells).select(*key, "id", "label", "probe", "value")
        return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(_task(matcher), "src bigint, dst bigint")

    size = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("bytes") / BLOCK_BYTES)
    sizes = (members.groupBy("group").agg(F.count("*").alias("rows"), F.ceil(size).cast("int").alias("blocks"))
             .where("rows > 1"))
    sized = stored(members.join(sizes, "group"), "members")
    every, own = F.sequence(F.lit(0), F.col("blocks") - 1), F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    anchor = F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("rows") / ANCHORS)) == 0
    cells = sized.select("group", F.explode(F.when((F.col("blocks") > 1) & anchor, every).otherwise(F.array(own))).alias("cell"),
                         "id", F.col("id").alias("label"), F.lit(False).alias("probe"))
    links = stored(compare(cells).distinct(), "links")
    large = sized.where("blocks > 1")
    if large.isEmpty():
        return links

    joined = connected_components(large.select("id"), links).withColumnRenamed("component", "label")
    large = large.join(joined, "id")
    main = (large.groupBy("group", "label").agg(F.count("*").alias("n"))
            .groupBy("group").agg(F.max_by("label", F.struct("n", "label")).alias("main")))
    apart = large.join(main, "group").withColumn("apart", F.col("label") != F.col("main"))
    chunks = apart.groupBy("group").agg(F.ceil(F.greatest(F.count_if("apart") / BLOCK_ROWS, F.sum(F.when(F.col("apart"), F.col("bytes"))) / BLOCK_BYTES)).cast("int").alias("chunks")).where("chunks > 0")
    dealt = apart.join(chunks, "group")
    chunk, all_chunks = F.pmod(F.xxhash64("id", F.lit(2)), F.col("chunks")).cast("int"), F.sequence(F.lit(0), F.col("chunks") - 1)
    found = dealt.select("group", F.explode(F.transform(all_chunks, lambda c: own * F.col("chunks") + c)).alias("cell"),
                         "id", "label", F.lit(False).alias("probe"))
    probes = dealt.where("apart").select("group", F.explode(F.transform(every, lambda b: b * F.col("chunks") + chunk)).alias("cell"),
                                         "id", "label", F.lit(True).alias("probe"))
    return links.union(stored(compare(found.union(probes)).distinct(), "links"))
