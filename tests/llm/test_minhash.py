"""Near-duplicates by shingle sets against all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np

from lodestar.llm import linking, minhash

SCHEMA = "doc_id long, text string, digest string, signature long"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    linked = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 85 * len(a | b)] for a in sets]
    for _ in texts:
        component = [min([c, *(component[j] for j in linked[i])]) for i, c in enumerate(component)]
    return [(i, len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, component))]


def changed(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def test_components_match_all_pairs(spark):
    rng = random.Random(4)
    base = [" ".join(f"{rng.choice('abcdef')}{rng.randrange(40)}" for _ in range(rng.choice([4, 30, 200, 900]))) for _ in range(12)]
    texts = [*base, *(changed(rng, t, rng.randint(1, 1 + len(t.split()) // 60)) for t in base * 6)]
    texts += [None, "", " \n", "one", "ONE", "one two three", "one two three", "É a b c d e f", "é a b c d e f", "long text " * 90_000]
    got = minhash.near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    assert list(map(tuple, got)) == expected(texts)


def test_large_groups_are_cut_without_losing_links(spark, monkeypatch):
    """Copies of one text with one to four changed words: some are linked to few others, some to none."""
    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    monkeypatch.setattr(linking, "ANCHORS", 3)
    rng = random.Random(5)
    text = " ".join(f"t{i}" for i in range(150))
    texts = [changed(rng, text, rng.choice([1, 1, 2, 3, 4])) for _ in range(120)]
    want = expected(texts)
    assert 1 < len({w[2] for w in want}) < 60
    got = minhash.near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    assert list(map(tuple, got)) == want


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = frame(spark, ["a b c d e f", "a b c d e f", "other words"]).drop("digest")
    twice = docs.union(docs).union(spark.createDataFrame([(None, "a b c d e f", 1), (None, "alone", 1)], docs.schema))
    got = sorted(map(tuple, minhash.near_duplicates(twice).collect()), key=str)
    assert got == sorted([(0, 2, 0, True), (1, 2, 0, False), (2, 1, 2, True)] * 2 + [(None, 2, 0, False), (None, 1, None, True)], key=str)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_of_similar_sets_stay_within_the_distance():
    rng = np.random.default_rng(6)
    far = 0
    for _ in range(3000):
        union = rng.integers(0, 1 << 63, 200).astype(np.uint64)
        a, b = minhash.signature(np.sort(union[:185])), minhash.signature(np.sort(union[15:]))  # 170 of 200 in common
        far += (a != b).sum() > minhash.MAX_DISTANCE
    assert far <= 1
