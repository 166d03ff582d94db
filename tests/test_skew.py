from pyspark.sql import functions as F

from lodestar.operators import recommend as rec
from lodestar.operators.skew import split_join


def test_split_join_equals_plain_join_with_a_hot_key(spark):
    # Made-up rows: key 1 holds most rows on both sides, so it is split.
    left = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 1), (3, 5), (3, 5)], "k long, a long")
    right = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 7), (4, 1)], "k long, b long")
    work = left.groupBy("k").agg((F.count("a") * 50).alias("pairs"))
    want = left.join(right, "k")
    for per_task in (500, 10**9):
        got = split_join(left, right, "k", work, per_task)
        assert got.count() == want.count() == 300 * 50 + 1
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    some = split_join(left, right, "k", work, 500, F.col("a") < F.col("b"))
    assert some.exceptAll(want.where("a < b")).count() == 0 and some.count() == want.where("a < b").count()


def test_pairs_with_a_dominant_user(spark, monkeypatch):
    monkeypatch.setattr(rec, "PAIRS_PER_TASK", 5000)
    # Made-up baskets: one user rated 400 items, others a few.
    rows = [(1, i, 1.0) for i in range(400)] + [(u, i, 2.0) for u in range(2, 30) for i in range(u, u + 4)]
    prefs = spark.createDataFrame(rows, "userid long, itemid long, pref double")
    pairs = {(r.item_i, r.item_j): r.n_ij for r in rec.item_pair_counts(prefs).collect()}
    baskets = {}
    for u, i, _ in rows:
        baskets.setdefault(u, set()).add(i)
    want = {}
    for items in baskets.values():
        s = sorted(items)
        for x in range(len(s)):
            for y in range(x + 1, len(s)):
                want[(s[x], s[y])] = want.get((s[x], s[y]), 0) + 1
    assert pairs == want
