"""Vector codes against distances to every entry."""

import collections
import hashlib

import numpy as np

from lodestar.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def expected(vectors, rounds=6):
    """Codes and errors of kept (id, vector) rows, and the codebooks, by comparing every part with every entry."""
    rows = np.floor(np.array([v for _, v in vectors], np.float64) * 4096).astype(np.int64)
    rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).reshape(len(rows), 8, -1)
    books = rows[:16].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distance = ((rows[:, :, None] - books) ** 2).sum(axis=-1)
        entry = distance.argmin(axis=-1)
        for p in range(0 if last else 8):
            for e in set(entry[:, p].tolist()):
                books[p, e] = rows[entry[:, p] == e, p].sum(axis=0) // (entry[:, p] == e).sum()
    return ["".join(f"{e:02x}" for e in row) for row in entry.tolist()], distance.min(axis=-1).sum(axis=1).tolist(), books


def check(spark, rows, kept):
    got = sorted(vector_codes.compressed_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    codes, errors, books = expected([r[:2] for r in kept])
    total = collections.Counter()
    for row, error in zip(kept, errors):
        total[row[2]] += error
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    assert [tuple(r) for r in got] == [(r[0], c, e, total[r[2]], digest) for r, c, e in zip(kept, codes, errors)]


def test_codes_match_all_distances(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "SIBLINGS", 3)
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(300, 24)), 1).astype(np.float32)  # rounded, so that parts share beginnings and tie
    vectors[100:150] = vectors[7]
    rows = [(i, v.tolist(), [None, 1, 2][i % 3], "x") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1e9] * 24, [0.5] * 16]
    check(spark, rows[::-1] + [(1000 + i, v, 1, "x") for i, v in enumerate(odd)], rows)


def test_few_vectors_and_lengths_that_do_not_divide(spark):
    rows = [(i, [0.1 * i, -0.25, 3.0, float(i)] + [0.5] * 6, 1, "x") for i in range(5)]
    check(spark, rows, rows)
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compressed_vectors(empty).count() == 0
    assert vector_codes.compressed_vectors(spark.createDataFrame([(1, None, 1, "x")], SCHEMA)).count() == 0


def test_decoded_vectors_are_near(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(12, 16))[rng.integers(0, 12, 200)]).astype(np.float32)  # as many kinds as entries
    whole = vector_codes.whole_vectors(spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)], SCHEMA))
    books = vector_codes.learn_codebooks(whole, entries=64)
    for row in vector_codes.encode(whole, books).collect():
        assert np.abs(vector_codes.decode(row.code, books) - vectors[row.vec_id]).max() <= 1 / 4096
