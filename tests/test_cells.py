import pytest
from pyspark.sql import functions as F

from lodestar.operators import keyed
from lodestar.plans import cells as jobs
from lodestar.sources.tables import SCHEMAS
from tests.oracle import assert_same

NAMES = ["latest_cell_values", "cell_version_history", "cell_deletes", "cell_json_unpack", "cell_store_load",
         "member_json_cells", "versioned_cell_load"]


@pytest.mark.parametrize("name", NAMES)
def test_against_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, name.upper() + "_SQL"))


def _cells(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["cells"])


def test_history_limit_counts_per_family(spark):
    # Made-up cells of one row.
    cells = _cells(spark, [("r", "info", "age", 1, "30"), ("r", "info", "age", 2, "31"), ("r", "info", "name", 3, "x")])
    got = [(r.qualifier, r.version) for r in keyed.cell_history(cells, 2).orderBy("pos").collect()]
    assert got == [("age", 2), ("age", 1)]


def test_latest_prefers_value_at_tied_version(spark):
    cells = _cells(spark, [("r", "f", "q", 5, None), ("r", "f", "q", 5, "b"), ("r", "f", "q", 5, "a"),
                           ("r", "f", "q", 4, "z"), ("", "f", "q", 9, "x"), ("r", "f", None, 9, "x")])
    got = keyed.latest_cells(cells).collect()
    assert [(r.version, r.cell_value) for r in got] == [(5, "b")]


def test_json_unpack_types(spark):
    # Made-up documents: right types, wrong types, broken text and a non-object.
    docs = spark.createDataFrame([('{"name":"a","age":3,"tags":["x"]}',), ('{"name":5,"age":"3","tags":["x",1]}',),
                                  ('{"age":3.5}',), ("not json",), ("[1]",), (None,)], "d string")
    got = [tuple(r) for r in docs.select(keyed.unpack_json(F.col("d")).alias("s")).select("s.*").collect()]
    assert got[0] == ("a", 3, ["x"])
    assert got[1] == (None, None, None)
    assert got[2] == (None, None, None)
    assert got[3:] == [(None, None, None)] * 3


def test_put_cells_never_overwrites(spark):
    existing = _cells(spark, [("k", "info", "name", 1, "old"), ("k", "info", "name", 1, "old")])
    new = spark.createDataFrame([("k", "info", 1, 7, "name", "new"), ("k", "info", 2, 7, "name", "b"),
                                 ("k", "info", 2, 9, "name", "c")],
                                "row_key string, family string, version long, __order long, qualifier string, cell_value string")
    got = sorted((r.version, r.cell_value) for r in keyed.put_cells(existing, new).collect())
    assert got == [(1, "old"), (1, "old"), (2, "c")]
