import math

import pytest
from pyspark.sql import functions as F

from lodestar.plans import classifiers as jobs
from lodestar.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["index_labels", "index_features"])
def test_against_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, name.upper() + "_SQL"))


def test_split_share_and_repeatability(spark, sf001):
    a = jobs.train_test_split(spark, sf001)
    n = a.count()
    share = a.where(F.col("split") == "test").count() / n
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / n) + 1 / n
    b = jobs.train_test_split(spark, sf001).repartition(5)
    assert a.exceptAll(b).count() == 0 and a.select("sample_id").distinct().count() == n


def _accuracy(df, label_col="label", pred_col="prediction"):
    return df.agg(F.avg((F.col(pred_col) == F.col(label_col)).cast("double"))).first()[0]


def test_logistic_models_accuracy(spark, sf001):
    scored = jobs.logistic_param_override(spark, sf001)
    labels = read_table(spark, sf001, "samples").select("sample_id", "label").where("label is not null")
    joined = scored.join(labels, "sample_id")
    for model in ("first", "second"):
        assert _accuracy(joined.where(F.col("model") == model)) >= 0.68
    thresholds = scored.where(F.col("model") == "second").where(
        (F.col("probability") > 0.55) != (F.col("prediction") == 1.0)).count()
    assert thresholds == 0
    assert scored.count() == 2 * read_table(spark, sf001, "samples").count()


def test_gbt_accuracy(spark, sf001):
    out = jobs.gbt_label_classifier(spark, sf001)
    acc = out.agg(F.avg((F.col("predicted_label") == F.col("label").cast("string")).cast("double"))).first()[0]
    assert acc >= 0.65


def test_text_classifier_trains_well(spark, sf001, scratch):
    out = jobs.text_label_classifier(spark, sf001, model_dir=scratch)
    snippets = read_table(spark, sf001, "snippets").where("text is not null")
    assert out.count() == snippets.where("label is null").count()
    from pyspark.ml import PipelineModel
    model = PipelineModel.load(scratch + "/model")
    train = model.transform(snippets.where("label is not null"))
    assert _accuracy(train) >= 0.85


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, for checking bucket assignment by brute force."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_tfidf_by_brute_force(spark, sf0001):
    rows = read_table(spark, sf0001, "snippets").where("text is not null").collect()
    docs = {r.snippet_id: [t for t in r.text.lower().split() if t] for r in rows}
    n = len(docs)
    tf = {}
    for sid, toks in docs.items():
        for t in toks:
            b = _murmur3_32(t.encode("utf-8")) % 20
            tf[(sid, b)] = tf.get((sid, b), 0) + 1
    df = {}
    for sid, b in tf:
        df[b] = df.get(b, 0) + 1
    expected = {k: v * math.log((n + 1) / (df[k[1]] + 1)) for k, v in tf.items()}
    got = {(r.snippet_id, r.bucket): r.weight for r in jobs.hashed_sentence_tfidf(spark, sf0001).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v) for k, v in expected.items())
