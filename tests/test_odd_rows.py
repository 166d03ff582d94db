"""Jobs over the small copy of the tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from lodestar.plans import cells, live, statistics, streams
from lodestar.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


EMPTY = [live.live_word_ranking, live.live_daily_users, live.live_login_rules, live.live_early_totals, cells.versioned_cell_load,
         statistics.pearson_correlation, statistics.spearman_correlation, statistics.chi_square_independence,
         streams.kafka_batch_word_count, streams.offset_ledger, streams.log_lines_to_table, streams.change_capture_apply]


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job", EMPTY, ids=[job.__name__ for job in EMPTY])
def test_empty_tables_give_no_rows(spark, nothing, job):
    assert job(spark, nothing).count() == 0
