"""Shards of bounded size by extendible hashing.

A directory maps hash prefixes to shards. It starts from one shard; a shard over the byte limit is split on
one more bit, all others stay as they are. A growing corpus therefore moves only the rows of shards that
overflow. Sizes by prefix are summed in Spark, so no row is moved to find the directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import shared_root

#: Bits of the hash that the key decides; rows of one key part only below them.
KEY_BITS = 40
BITS = 62
#: Bits looked at in one pass beyond those split so far.
PASS_BITS = 12


def _prefix(bits: int) -> str:
    return f"shiftright(hash, {BITS - bits})"


def assign(docs: DataFrame, max_bytes: int = 8 << 20, key: str = "doc_id",
           columns: list[Column] | None = None) -> DataFrame:
    """(key, n_bytes, shard, shard_bits, shard_bytes) of every row; ``shard`` is a prefix of ``shard_bits`` bits.

    A row's size is that of its ``text`` in UTF-8, 0 for null. The hash's first bits come from the key, the
    others from the row's place, so a key repeated beyond the limit, or null, is split like any other. Only
    a single row larger than ``max_bytes`` makes a larger shard, which it has for itself but for empty rows.
    ``columns`` are carried along, behind the key.
    """
    shared_root(docs.sparkSession)
    low = BITS - KEY_BITS
    mask = (1 << low) - 1
    rows = (docs.select(key, *(columns or []), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
            .withColumn("place", F.monotonically_increasing_id())
            .withColumn("hash", F.expr(f"shiftleft(shiftrightunsigned(xxhash64(`{key}`), {64 - KEY_BITS}), {low}) "
                                       f"| (xxhash64(place) & {mask}L)"))
            .drop("place").checkpoint())
    own = [c for c in rows.columns if c != "hash"]
    whole = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("rows")).first()
    if whole.n <= max_bytes:
        return rows.select(*own, F.lit(0).cast("bigint").alias("shard"), F.lit(0).alias("shard_bits"),
                           F.lit(whole.n).cast("bigint").alias("shard_bytes"))
    # Each pass looks PASS_BITS further into the shards that are still too large.
    left, done, found = rows.select("n_bytes", "hash"), 0, None
    while True:
        depth = min(BITS, done + PASS_BITS)
        sums = left.groupBy(F.expr(_prefix(depth)).alias("prefix")).agg(F.sum("n_bytes").alias("n"), F.count(F.lit(1)).alias("rows"))
        levels = sums.select("n", "rows", "prefix", F.explode(F.sequence(F.lit(done + 1), F.lit(depth))).alias("shard_bits"))
        nodes = (levels.groupBy("shard_bits", F.expr(f"shiftright(prefix, {depth} - shard_bits)").alias("shard"))
                 .agg(F.sum("n").alias("shard_bytes"), F.sum("rows").alias("rows")))
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("rows") == 1) | (F.col("shard_bits") == BITS)
        # The first prefix that fits is the shard; its own prefixes fit too, and its parent did not.
        parent = nodes.where(~fits).select((F.col("shard_bits") + 1).alias("shard_bits"), F.shiftleft("shard", 1).alias("even"))
        children = parent.select("shard_bits", F.explode(F.array("even", F.col("even") + 1)).alias("shard"))
        leaves = nodes.where(fits).join(children, ["shard_bits", "shard"], "left_semi")
        leaves = leaves.unionByName(nodes.where(fits & (F.col("shard_bits") == done + 1))).distinct().drop("rows")
        found = leaves if found is None else found.unionByName(leaves)
        over = nodes.where(~fits & (F.col("shard_bits") == depth)).select(F.col("shard").alias("over"))
        if over.isEmpty():
            break
        left = left.join(over, F.expr(_prefix(depth)) == F.col("over"), "left_semi")
        done = depth
    directory = found.checkpoint()
    depths = [r.shard_bits for r in directory.select("shard_bits").distinct().collect()]
    tried = rows.select("*", F.explode(F.array(*map(F.lit, sorted(depths)))).alias("shard_bits"))
    return (tried.withColumn("shard", F.expr(f"shiftright(hash, {BITS} - shard_bits)"))
            .join(directory, ["shard_bits", "shard"]).select(*own, "shard", "shard_bits", "shard_bytes"))


def write_shards(docs: DataFrame, folder: str, max_bytes: int = 8 << 20, key: str = "doc_id") -> None:
    """Write all columns of ``docs`` as Parquet, each shard one file in a folder named for its hash prefix.

    The prefix is read back as column ``shard``; a column of that name in ``docs`` is left out.
    """
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns if c != "shard")).alias("row")
    prefix = F.expr("concat('prefix-', IF(shard_bits = 0, '', lpad(bin(shard), shard_bits, '0')))").alias("shard")
    placed = assign(docs, max_bytes, key, [row]).select("row", prefix)
    placed.repartition("shard").select("row.*", "shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, each of at most 8 MiB of text."""
    return assign(spark.read.parquet(f"{tables_dir}/documents.parquet"))
