"""Item-to-item similarity and user recommendations over preference rows.

Input is ``prefs(userid, itemid, pref)``. ``n_ij`` is the number of distinct users with both
items, ``n_i`` the number of preference **rows** for item i (repeats count), and ``U`` the number
of distinct users. Pairs are expanded once in one order and mirrored at the end, so
the quadratic part of the work is done for half the pairs only.

Scale notes: items are dealt into blocks, and each pair of blocks is a cell. A cell gets those parts of the
users' item sets that lie in its blocks, and makes and sums up all of its pairs by itself, so item sets are
shuffled and pairs never are. A user or an item with very many rows is spread over many cells. Counts per item
travel with the items. Recommendation scoring is a product of two sparse matrices, preferences by user and item and
similarities by item and item, which is added up in blocks before it is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators import pairs, products
from lodestar.operators.lookup import enrich_lookup

# Pairs of single users that a task holds at once, about.
PAIRS_PER_TASK = 1 << 21
# Items are dealt into BLOCKS blocks, or fewer of SMALL_BLOCK_ROWS rows. Each row is copied once for each block, so there
# are more blocks only where one would hold over BLOCK_ROWS rows.
BLOCKS = 8
SMALL_BLOCK_ROWS = 20_000
BLOCK_ROWS = 4_000_000

COSINE_SUMS = {"dot": lambda x, y: x * y, "ss_i": lambda x, y: x * x, "ss_j": lambda x, y: y * y}
DISTANCE_SUMS = {"sq": lambda x, y: (x - y) ** 2}


def to_preferences(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                   pref: str = "rating") -> DataFrame:
    """Typed (userid, itemid, pref) rows; rows without a rating are dropped, all others kept."""
    return ratings.select(
        F.col(user).try_cast("bigint").alias("userid"),
        F.col(item).try_cast("bigint").alias("itemid"),
        F.col(pref).try_cast("double").alias("pref"),
    ).where(F.col("pref").isNotNull())


def user_baskets(prefs: DataFrame) -> DataFrame:
    """Sorted distinct items per user: (user_id, items)."""
    return (prefs.groupBy("userid").agg(F.sort_array(F.collect_set("itemid")).alias("items"))
            .withColumnRenamed("userid", "user_id"))


def user_item_means(prefs: DataFrame) -> DataFrame:
    """One value per (user, item): the mean of that user's preferences for the item."""
    return prefs.groupBy("userid", "itemid").agg(F.avg("pref").alias("x"))


def item_row_counts(prefs: DataFrame) -> DataFrame:
    """``n``: preference rows per item, repeats included."""
    return prefs.groupBy("itemid").agg(F.count(F.lit(1)).alias("n"))


def co_rated_pairs(prefs: DataFrame, counted: bool = False, sums: dict[str, Callable] | None = None,
                   nearest: int | None = None) -> DataFrame:
    """(item_i, item_j, n_ij, *sums): each pair of items that a user has, once and in either order.

    ``sums`` are added up over a pair's users; each is a function of the users' mean preferences for both items.
    ``counted`` adds ``n_i`` and ``n_j``, the preference rows of the items. ``nearest`` keeps, of counted pairs, only
    those that can be among so many of the highest co-occurrence similarities of one of their items.
    """
    size = prefs.count()
    blocks = max(math.ceil(size / BLOCK_ROWS), min(BLOCKS, math.ceil(size / SMALL_BLOCK_ROWS)), 1)
    rows = user_item_means(prefs).where("x IS NOT NULL") if sums else prefs.select("userid", "itemid").distinct()
    rows = rows.where("userid IS NOT NULL AND itemid IS NOT NULL")
    rows = rows.join(item_row_counts(prefs), "itemid") if counted else rows
    values = [c for c in rows.columns if c != "userid"]
    parts = (rows.groupBy("userid", F.pmod(F.xxhash64("itemid"), F.lit(blocks)).cast("int").alias("block"))
             .agg(F.collect_list(F.struct(*values)).alias("items")))
    # One array for each value is about half as long as an array of structs, once it is compressed.
    parts = parts.select("userid", "block", F.struct(*(F.col(f"items.{c}").alias(c) for c in values)).alias("items"))
    dealt = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    dealt = dealt.select(
        (high * (high + 1) / 2 + low).cast("int").alias("cell"), "userid", (low == high).alias("same"),
        F.when(F.col("block") <= F.col("other"), F.col("items")).alias("left"),
        F.when(F.col("block") > F.col("other"), F.col("items")).alias("right"))
    met = (dealt.repartitionById(blocks * (blocks + 1) // 2, "cell").groupBy("cell", "same", "userid")
           .agg(*(F.get(F.collect_list(side), F.lit(0)).alias(side) for side in ("left", "right"))))
    met = met.where("left IS NOT NULL AND (same OR right IS NOT NULL)").select("cell", "left", "right")
    item = rows.schema["itemid"].dataType.simpleString()
    schema = f"item_i {item}, item_j {item}, n_ij bigint" + ", n_i bigint, n_j bigint" * counted
    return met.groupBy("cell").applyInArrow(
        pairs.summed_pairs(sums or {}, counted, nearest, PAIRS_PER_TASK), schema + "".join(f", {name} double" for name in sums or {}))


def item_pair_counts(prefs: DataFrame) -> DataFrame:
    """(item_i, item_j, n_ij) for i < j: distinct users having both items."""
    return co_rated_pairs(prefs).select(
        F.least("item_i", "item_j").alias("item_i"), F.greatest("item_i", "item_j").alias("item_j"), "n_ij")


def mirror_pairs(upper: DataFrame, symmetric: list[str], sided: Sequence[str] = ()) -> DataFrame:
    """Both orders of each (item_i, item_j) row, reading the input once.

    ``symmetric`` columns are copied to both orders unchanged; of each name in ``sided``, the columns ``name_i`` and
    ``name_j`` are exchanged. The orders come in runs, as files of rows that alternate are about twice as large.
    """
    rows = upper.select("item_i", "item_j", *symmetric, *(f"{name}_{side}" for name in sided for side in "ij"))
    return rows.mapInArrow(pairs.both_orders(rows.columns), rows.schema)


def cooccurrence_similarity(prefs: DataFrame, nearest: int | None = None) -> DataFrame:
    """similarity = n_ij / sqrt(n_i * n_j), both orders.

    With ``nearest``, pairs may be missing that aren't among so many most similar ones of either item.
    """
    upper = co_rated_pairs(prefs, counted=True, nearest=nearest).select("item_i", "item_j",
                         (F.col("n_ij") / F.sqrt(F.col("n_i") * F.col("n_j"))).alias("similarity"))
    return mirror_pairs(upper, ["similarity"])


def cosine_similarity(prefs: DataFrame) -> DataFrame:
    """sum(x_i x_j) / (sqrt(sum x_i^2) sqrt(sum x_j^2)) over common users; null on a zero norm."""
    agg = co_rated_pairs(prefs, sums=COSINE_SUMS)
    denom = F.sqrt("ss_i") * F.sqrt("ss_j")
    upper = agg.select("item_i", "item_j",
                       F.when(denom != 0, F.col("dot") / denom).alias("similarity"))
    return mirror_pairs(upper, ["similarity"])


def euclidean_similarity(prefs: DataFrame) -> DataFrame:
    """n_ij / (1 + sqrt(sum (x_i - x_j)^2)) over common users; may exceed 1."""
    agg = co_rated_pairs(prefs, sums=DISTANCE_SUMS)
    upper = agg.select("item_i", "item_j",
                       (F.col("n_ij") / (F.lit(1.0) + F.sqrt("sq"))).alias("similarity"))
    return mirror_pairs(upper, ["similarity"])


def association_rules(prefs: DataFrame) -> DataFrame:
    """support, confidence (i implies j), lift and co-occurrence similarity, both orders."""
    # U is one number; it is computed first and carried as a literal.
    total_users = prefs.agg(F.countDistinct("userid")).first()[0] or 0
    counts = co_rated_pairs(prefs, counted=True)
    rules = mirror_pairs(counts, ["n_ij"], ["n"]).withColumn("U", F.lit(total_users).cast("double"))
    return rules.select(
        "item_i", "item_j",
        (F.col("n_ij") / F.col("U")).alias("support"),
        (F.col("n_ij") / F.col("n_i")).alias("confidence"),
        ((F.col("n_ij") / F.col("n_i")) / (F.col("n_j") / F.col("U"))).alias("lift"),
        (F.col("n_ij") / F.sqrt(F.col("n_i") * F.col("n_j"))).alias("similarity"),
    )


def top_neighbours(sim: DataFrame, k: int = 20) -> DataFrame:
    """Each item's k most similar items, ties by smaller item_j (a partial top-k runs before the
    shuffle)."""
    w = Window.partitionBy("item_i").orderBy(F.col("similarity").desc(), F.col("item_j").asc())
    return (sim.where(F.col("similarity").isNotNull())
            .withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).drop("__r"))


def all_similarities(prefs: DataFrame) -> DataFrame:
    """(item_i, item_j, cooccurrence, cosine, euclidean), both orders, from one expansion of the pairs."""
    sums = co_rated_pairs(prefs, counted=True, sums=COSINE_SUMS | DISTANCE_SUMS)
    norms = F.sqrt("ss_i") * F.sqrt("ss_j")
    upper = sums.select(
        "item_i", "item_j", (F.col("n_ij") / F.sqrt(F.col("n_i") * F.col("n_j"))).alias("cooccurrence"),
        F.when(norms != 0, F.col("dot") / norms).alias("cosine"),
        (F.col("n_ij") / (F.lit(1.0) + F.sqrt("sq"))).alias("euclidean"))
    return mirror_pairs(upper, ["cooccurrence", "cosine", "euclidean"])


def recommend(sim: DataFrame, prefs: DataFrame, items: int | None = None, about: DataFrame | None = None) -> DataFrame:
    """(userid, itemid, pref): sum over the user's preference rows of pref * sim(i, j), for items
    j the user has no row for. Null similarities add nothing; scores are not normalised. For ``about`` see ``score_items``."""
    scored = score_items(sim.where(F.col("similarity").isNotNull()), prefs, ["similarity"], items, about)
    return scored.withColumnRenamed("similarity", "pref")


def recommend_titled(sim: DataFrame, prefs: DataFrame, movies: DataFrame, cols: list[str]) -> DataFrame:
    """``recommend`` with movie fields by itemid; a missing movie or null field gives the empty string.

    There is a row for nearly each user and item, so the fields are sent to where rows are made, and rows aren't joined.
    """
    about = movies.select(F.col("movie_id").cast("bigint").alias("itemid"), *cols).dropDuplicates(["itemid"])
    return recommend(sim, prefs, about=about).withColumns({c: F.coalesce(c, F.lit("")) for c in cols})


def score_items(sim: DataFrame, prefs: DataFrame, measures: list[str], items: int | None = None,
                about: DataFrame | None = None) -> DataFrame:
    """(userid, itemid, *measures): the score of every item the user has no row for, by each similarity in
    ``measures``. A score is null where all of the similarities that would add to it are; a row has one score at least.

    ``items`` is the number of different items in ``sim``, if they aren't those of ``prefs``. The fields of ``about``,
    which has each itemid once, are added to an item's rows.
    """
    user_item = prefs.groupBy("userid", "itemid").agg(F.sum("pref").alias("r"))
    there = prefs.agg(F.count_distinct("userid").alias("users"), F.count_distinct("itemid").alias("items")).first()
    if items:
        sim = sim.join(F.broadcast(user_item.select(F.col("itemid").alias("item_i")).distinct()), "item_i", "left_semi")
    whole = there.items <= products.SHARED
    terms = products.multiply(
        user_item.select(F.col("userid").alias("row"), F.col("itemid").alias("shared"), F.col("r").alias("weight")),
        sim.select(F.col("item_i").alias("shared"), F.col("item_j").alias("column"), *measures),
        measures, there.users, there.items, items or there.items, new_only=whole,
        about=about.withColumnRenamed("itemid", "column") if about and whole else None)
    terms = terms.withColumnsRenamed({"row": "userid", "column": "itemid"})
    if whole:
        return terms
    scored = _unrated(terms, user_item, measures)
    return scored.join(about, "itemid", "left") if about else scored


def _unrated(terms: DataFrame, user_item: DataFrame, measures: list[str]) -> DataFrame:
    """Sums of ``terms`` for each user and item without a row in ``user_item``."""
    # Rated pairs join the same aggregation as markers, so excluding them costs no extra join.
    marks = user_item.select("userid", "itemid", *(F.lit(None).cast("double").alias(m) for m in measures),
                             F.lit(True).alias("rated"))
    scored = terms.withColumn("rated", F.lit(False)).unionByName(marks)
    scored = scored.groupBy("userid", "itemid").agg(*(F.sum(m).alias(m) for m in measures), F.max("rated").alias("rated"))
    return scored.where(~F.col("rated")).drop("rated")


def recommend_nearby(neighbours: DataFrame, prefs: DataFrame) -> DataFrame:
    """``recommend`` for short lists of neighbours, whose terms are few enough to be joined one by one."""
    user_item = prefs.groupBy("userid", "itemid").agg(F.sum("pref").alias("r"))
    terms = user_item.join(neighbours.withColumnRenamed("item_i", "itemid"), "itemid").select(
        "userid", F.col("item_j").alias("itemid"), (F.col("r") * F.col("similarity")).alias("pref"))
    return _unrated(terms, user_item, ["pref"])


def with_titles(recs: DataFrame, movies: DataFrame, cols: list[str]) -> DataFrame:
    """Attach movie fields by itemid; a missing movie or null field gives the empty string."""
    dim = movies.select(F.col("movie_id").alias("itemid"), *cols)
    return enrich_lookup(recs, dim, "itemid", cols, default="")


def top_per_user(recs: DataFrame, k: int = 5, score: str = "pref") -> DataFrame:
    """Best k items per user by score, ties by smaller itemid; adds ``rank``."""
    w = Window.partitionBy("userid").orderBy(F.col(score).desc(), F.col("itemid").asc())
    return recs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_rows(df: DataFrame, order: list, n: int = 20) -> DataFrame:
    """The first n rows in a mixed-direction order, numbered 1..n in ``rank``."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
