"""Values at the edge of what the parsers accept. All inputs are made up for the tests."""

from pyspark.sql import functions as F

from lodestar.functions.text import letter_terms
from lodestar.functions.times import digits_to_millis, parse_compact_time
from lodestar.operators import ml
from lodestar.operators.keyed import unpack_json
from lodestar.sources.tables import read_delimited, write_delimited


def test_digits_before_a_line_feed_are_no_time(spark):
    df = spark.createDataFrame([("123",), ("123\n",)], "v string")
    assert [r[0] for r in df.select(digits_to_millis(F.col("v"))).collect()] == [123, None]


def test_han_signs_that_are_no_letters_part_terms(spark):
    df = spark.createDataFrame([("中文⺀字 word",)], "v string")
    assert df.select(letter_terms(F.col("v"))).first()[0] == ["中文", "字", "word"]


def test_tags_may_be_empty(spark):
    docs = ['{"tags":[]}', '{"tags":["a"]}', '{"tags":[1]}', '{"tags":"a"}', '{}']
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    assert [r[0].tags for r in df.select(unpack_json(F.col("d"))).collect()] == [[], ["a"], None, None, None]


def test_edge_spaces_survive_delimited_text(spark, tmp_path):
    df = spark.createDataFrame([("a", "Title  "), ("b", " Other")], "k string, t string")
    write_delimited(df, f"{tmp_path}/t", sep="|", header=False)
    assert {r[1] for r in read_delimited(spark, f"{tmp_path}/t", sep="|", header=False).collect()} == {"Title  ", " Other"}


def test_trees_score_a_category_that_training_lacks(spark):
    from pyspark.ml.functions import array_to_vector
    rows = [([float(i % 3), float(i)], float(i % 2)) for i in range(30)] + [([3.0, 5.0], 1.0)]
    data = spark.createDataFrame(rows, "f array<double>, label double").select(array_to_vector("f").alias("features"), "label")
    model = ml.fit_gbt(data, data.limit(30), max_iter=2)
    assert ml.with_label_text(model, model.transform(data)).count() == 31


def test_compact_times(spark):
    texts = ["20260302010203", "20260302010203045", "202603020102031500", "2026030201020", "20260231010203", "2026030201020x",
             "20260302010203\n", "20260302010203" + "9" * 30, "", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(F.date_format(parse_compact_time(F.col("v")), "yyyy-MM-dd HH:mm:ss.SSS")).collect()]
    assert got == ["2026-03-02 01:02:03.000", "2026-03-02 01:02:03.045", "2026-03-02 01:02:04.500"] + [None] * 7
