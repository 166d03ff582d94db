from itertools import pairwise

import pytest

from lodestar.operators import recommend as rec

# Made-up ratings of four users on three items.
SMALL = [("u1", "a", 5.0), ("u1", "b", 3.0), ("u2", "a", 4.0), ("u2", "b", 1.0), ("u2", "c", 2.0),
         ("u3", "a", 1.0), ("u4", "c", 5.0)]
IDS = {"u1": 1, "u2": 2, "u3": 3, "u4": 4, "a": 10, "b": 20, "c": 30}


@pytest.fixture()
def small_prefs(spark):
    rows = [(IDS[u], IDS[i], p) for u, i, p in SMALL]
    return spark.createDataFrame(rows, "userid long, itemid long, pref double")


def _as_map(df, col="similarity"):
    return {(r.item_i, r.item_j): r[col] for r in df.collect()}


def test_small_similarities(small_prefs):
    cooc = _as_map(rec.cooccurrence_similarity(small_prefs))
    assert cooc[(10, 20)] == pytest.approx(0.816497, abs=1e-6)
    assert cooc[(20, 10)] == pytest.approx(0.816497, abs=1e-6)
    assert cooc[(10, 30)] == pytest.approx(0.408248, abs=1e-6)
    assert cooc[(20, 30)] == pytest.approx(0.5, abs=1e-6)
    cos = _as_map(rec.cosine_similarity(small_prefs))
    assert cos[(10, 20)] == pytest.approx(0.938343, abs=1e-6)
    assert cos[(10, 30)] == pytest.approx(1.0)
    euc = _as_map(rec.euclidean_similarity(small_prefs))
    assert euc[(10, 20)] == pytest.approx(0.434259, abs=1e-6)
    assert euc[(20, 30)] == pytest.approx(0.5)
    rules = {(r.item_i, r.item_j): r for r in rec.association_rules(small_prefs).collect()}
    assert rules[(10, 20)].support == pytest.approx(0.5)
    assert rules[(10, 20)].confidence == pytest.approx(0.666667, abs=1e-6)
    assert rules[(20, 10)].confidence == pytest.approx(1.0)
    assert rules[(10, 20)].lift == pytest.approx(1.333333, abs=1e-6)


def test_small_recommendations(small_prefs):
    got = {(r.userid, r.itemid): r.pref
           for r in rec.recommend(rec.cooccurrence_similarity(small_prefs), small_prefs).collect()}
    assert got.keys() == {(1, 30), (3, 20), (3, 30), (4, 10), (4, 20)}
    assert got[(1, 30)] == pytest.approx(3.541241, abs=1e-6)
    assert got[(4, 20)] == pytest.approx(2.5)


def test_duplicates_lower_cooccurrence(spark):
    # A repeated rating row raises n_i but not n_ij, so the score drops below 1.
    prefs = spark.createDataFrame([(1, 10, 1.0), (1, 10, 1.0), (1, 20, 1.0)],
                                  "userid long, itemid long, pref double")
    sim = _as_map(rec.cooccurrence_similarity(prefs))
    assert sim[(10, 20)] == pytest.approx(1 / 2 ** 0.5)


def test_cosine_zero_norm_is_null(spark):
    prefs = spark.createDataFrame([(1, 10, 0.0), (1, 20, 3.0)], "userid long, itemid long, pref double")
    assert _as_map(rec.cosine_similarity(prefs))[(10, 20)] is None
    assert rec.recommend(rec.cosine_similarity(prefs), prefs).count() == 0


def test_pairs_and_scores_are_summed_before_they_are_shuffled(spark, small_prefs, capsys):
    prefs = small_prefs.checkpoint()
    rec.cooccurrence_similarity(prefs).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan.split("Exchange")[0] and "item_i" not in "".join(plan.split("Exchange")[1:])
    listed = spark.createDataFrame([(10, 20, 0.5)], "item_i long, item_j long, similarity double")
    rec.recommend(listed, prefs).explain()
    assert "Exchange" not in capsys.readouterr().out.split("FlatMapCoGroups")[0]


def test_titles_are_attached_without_shuffling_recommendations(spark, small_prefs, capsys):
    prefs = small_prefs.checkpoint()
    listed = spark.createDataFrame([(10, 20, 0.5), (10, 30, 0.25)], "item_i long, item_j long, similarity double")
    movies = spark.createDataFrame([(20, "Made up", None), (99, "Unseen", "Drama")], "movie_id long, title string, genres string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # a catalogue too large to be broadcast
    try:
        titled = rec.recommend_titled(listed, prefs, movies, ["title", "genres"])
        titled.explain()
        assert "Exchange" not in capsys.readouterr().out.split("FlatMapCoGroups")[0]
        found = {(r.userid, r.itemid, r.title, r.genres, r.pref) for r in titled.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == {(1, 30, "", "", 1.25), (3, 20, "Made up", "", 0.5), (3, 30, "", "", 0.25)}


@pytest.mark.parametrize("job", [rec.cooccurrence_similarity, rec.association_rules, rec.cosine_similarity,
                                 rec.euclidean_similarity])
def test_pairs_of_single_users_are_never_rows(small_prefs, capsys, job):
    job(small_prefs.checkpoint()).explain()
    plan = capsys.readouterr().out
    assert "FlatMapGroupsInArrow" in plan and "explode(left" not in plan and "explode(right" not in plan


def test_entries_are_packed_before_they_are_copied(spark, small_prefs, capsys):
    listed = spark.createDataFrame([(10, 20, 0.5)], "item_i long, item_j long, similarity double")
    rec.recommend(listed, small_prefs.checkpoint()).explain()
    users = capsys.readouterr().out.split("FlatMapCoGroups")[1].split("explode(")[1]
    assert "collect_list" in users


@pytest.mark.parametrize("job", [rec.association_rules, rec.cooccurrence_similarity, rec.cosine_similarity,
                                 rec.euclidean_similarity])
def test_orders_of_pairs_come_in_runs(spark, job):
    prefs = spark.createDataFrame([(1, item, 1.0 + item % 3) for item in range(40)], "userid long, itemid long, pref double")
    found = [(r.item_i, r.item_j) for r in job(prefs).collect()]
    assert sorted(found) == [(i, j) for i in range(40) for j in range(40) if i != j]
    assert sum(a == b[::-1] for a, b in pairwise(found)) <= 1


def test_similarities_are_packed_before_they_are_shuffled(spark, small_prefs, capsys):
    prefs = small_prefs.checkpoint()
    rec.recommend(rec.euclidean_similarity(prefs), prefs).explain()
    sides = capsys.readouterr().out.split("FlatMapCoGroups")[1].split("Exchange hashpartitioning(__block")
    assert "MapInArrow pack(" in sides[2].split("Exchange")[0]
