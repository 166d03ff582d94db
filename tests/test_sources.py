import datetime
import os
import random

from pyspark.sql import functions as F

from lodestar.functions.text import split_fields
from lodestar.sources import snapshots
from lodestar.sources.files import compact_files
from lodestar.sources.formats import read_libsvm, write_libsvm, write_text
from lodestar.sources.paged import page_options, read_pages
from lodestar.sources.tables import SCHEMAS, read_delimited, read_table, write_delimited


def test_libsvm_round_trip(spark, scratch):
    # Made-up labelled vectors.
    df = spark.createDataFrame([(1.0, [0.0, 2.5, 0.0]), (0.0, [1.0, 0.0, 3.0])], "label double, features array<double>")
    write_libsvm(df, scratch + "/svm")
    back = read_libsvm(spark, scratch + "/svm", 3).collect()
    assert sorted((r.label, tuple(r.features.toArray())) for r in back) == [(0.0, (1.0, 0.0, 3.0)), (1.0, (0.0, 2.5, 0.0))]


def test_text_and_delimited_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", ["x", "y"], 1), ("b|c", [], None)], "k string, arr array<string>, n int")
    write_text(df, scratch + "/txt", sep="\t")
    lines = sorted(r.value for r in spark.read.text(scratch + "/txt").collect())
    assert lines == ["a\tx,y\t1", "b|c\t\t"]
    people = spark.createDataFrame([(1, 'A "q" | b'), (2, None)], SCHEMAS["people"])
    write_delimited(people, scratch + "/csv", sep="|", header=False)
    back = read_delimited(spark, scratch + "/csv", sep="|", header=False, schema=SCHEMAS["people"])
    assert sorted(back.collect()) == sorted(people.collect())


def test_split_fields_literal_separator(spark):
    df = spark.createDataFrame([("w#&#123",), ("w",), ("a#&#b#&#c",)], "v string")
    got = [tuple(r) for r in df.select(*split_fields(F.col("v"), "#&#", ["word", "time"])).collect()]
    assert got == [("w", "123"), ("w", None), ("a", "b")]


def test_pages_cover_every_row_once(spark):
    # Made-up table: 25 keys, one null key, 10 rows per page.
    rows = [(i, f"n{i}") for i in range(1, 26)] + [(None, "nokey")]
    df = spark.createDataFrame(rows, "person_id long, name string")
    got = read_pages(df, "person_id", 10)
    assert got.count() == 26 and got.exceptAll(df).count() == 0
    assert got.rdd.getNumPartitions() == 3
    assert read_pages(df.limit(0), "person_id", 10).count() == 0


def test_page_options_of_a_database_read():
    day = datetime.date(2026, 1, 1)
    assert page_options("born", day, datetime.date(2026, 3, 1), 25, 10) == {
        "partitionColumn": "born", "lowerBound": "2026-01-01", "upperBound": "2026-03-01", "numPartitions": "3"}
    assert page_options("born", None, None, 0, 10) == {}


def test_snapshots_keep_versions(spark, scratch):
    path = scratch + "/snap"
    a = spark.createDataFrame([("x", 1)], "word string, num long")
    b = spark.createDataFrame([("x", 2), ("y", 1)], "word string, num long")
    assert snapshots.write_snapshot(a, path) == 0
    assert snapshots.write_snapshot(b, path) == 1
    assert snapshots.read_snapshot(spark, path).count() == 2
    assert snapshots.read_snapshot(spark, path, 0).first().num == 1


def test_compaction_bounds_files_and_keeps_source(spark, sf001, scratch):
    msgs = read_table(spark, sf001, "messages")
    msgs.repartition(40).write.parquet(scratch + "/small")
    before = sorted(os.listdir(scratch + "/small"))
    parts = compact_files(spark, scratch + "/small", scratch + "/big", target_bytes=256 * 1024)
    assert sorted(os.listdir(scratch + "/small")) == before
    out = spark.read.parquet(scratch + "/big")
    assert out.exceptAll(msgs).count() == 0 and msgs.exceptAll(out).count() == 0
    sizes = [os.path.getsize(os.path.join(scratch, "big", f)) for f in os.listdir(scratch + "/big") if f.endswith(".parquet")]
    assert parts >= 2 and max(sizes) <= 256 * 1024 * 1.1


def test_compaction_never_puts_large_rows_together(spark, scratch):
    # Made-up rows that don't compress: seven of 70 kB, one of 150 kB and many small ones.
    rng = random.Random(4)
    rows = [(i, rng.randbytes(n // 2).hex()) for i, n in enumerate([70_000] * 7 + [150_000] + [300] * 500)]
    df = spark.createDataFrame(rows, "id long, body string").repartition(6)
    files = compact_files(spark, df, scratch + "/out", target_bytes=100_000)
    out = spark.read.parquet(scratch + "/out")
    held = out.groupBy(F.input_file_name()).agg(F.sum(F.length("body")).alias("n"), F.count("id").alias("rows")).collect()
    assert len(held) == files and all(r.n <= 100_000 or r.rows == 1 for r in held)
    assert sorted(map(tuple, out.collect())) == rows
    assert compact_files(spark, df.limit(0), scratch + "/none") == 1 and spark.read.parquet(scratch + "/none").count() == 0
