import math
import statistics

import pytest

from lodestar.operators import stats
from lodestar.plans import statistics as jobs
from tests.oracle import assert_same

NAMES = ["vector_summary", "weighted_vector_summary", "pearson_correlation", "spearman_correlation"]


@pytest.mark.parametrize("name", NAMES)
def test_against_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, name.upper() + "_SQL"))


def test_weighted_summary_small(spark):
    # Made-up readings; the last has no weight and is left out.
    values, weights = [(12.5, -3.0), (11.0, 0.5), (17.0, 4.0)], [0.5, 1.5, 3.0]
    rows = [(list(v), w) for v, w in zip(values, weights)] + [([99.0, 99.0], None)]
    df = spark.createDataFrame(rows, "f array<double>, w double")
    got = {r.dim: r for r in stats.weighted_summary(df, "f", "w").collect()}
    total, squares = sum(weights), sum(w * w for w in weights)
    for dim in (0, 1):
        mean = sum(w * v[dim] for v, w in zip(values, weights)) / total
        spread = sum(w * (v[dim] - mean) ** 2 for v, w in zip(values, weights)) / (total - squares / total)
        assert (got[dim].mean, got[dim].variance) == pytest.approx((mean, spread))
    plain = {r.dim: r for r in stats.summarize(df.where("w is not null"), "f").collect()}
    assert plain[0].variance == pytest.approx(statistics.variance(v[0] for v in values))


def test_correlation_small(spark):
    # Made-up columns: rising, falling with a tie, and constant.
    columns = [[3.0, 8.0, 21.0, 34.0, 35.0], [7.5, 7.5, 2.0, 1.0, -6.0], [4.0] * 5]
    df = spark.createDataFrame([(list(row),) for row in zip(*columns)], "f array<double>")
    pearson = {(r.i, r.j): r.corr for r in stats.correlation_matrix(spark, df, "f", "pearson").collect()}
    spearman = {(r.i, r.j): r.corr for r in stats.correlation_matrix(spark, df, "f", "spearman").collect()}
    assert pearson[(0, 1)] == pytest.approx(statistics.correlation(*columns[:2]))
    assert spearman[(1, 0)] == pytest.approx(statistics.correlation(*columns[:2], method="ranked"))
    assert pearson[(0, 2)] is None and pearson[(2, 2)] == 1.0 and len(pearson) == 9


def test_chi_square_small(spark):
    # Made-up survey: two answers by two labels, so one degree of freedom.
    table = {(0.0, 0.0): 9, (0.0, 1.0): 3, (1.0, 0.0): 4, (1.0, 1.0): 8}
    df = spark.createDataFrame([([x], y) for (x, y), n in table.items() for _ in range(n)], "f array<double>, y double")
    (got,) = stats.chi_square(df, "f", "y", [0]).collect()
    n = sum(table.values())
    want = 0.0
    for (x, y), seen in table.items():
        expected = sum(v for k, v in table.items() if k[0] == x) * sum(v for k, v in table.items() if k[1] == y) / n
        want += (seen - expected) ** 2 / expected
    assert got.statistic == pytest.approx(want) and got.dof == 1
    assert got.p_value == pytest.approx(math.erfc(math.sqrt(want / 2)))


def test_chi_square_statistic_by_hand(spark, sf001):
    rows = jobs._samples(spark, sf001).where("label is not null").collect()
    for res in jobs.chi_square_independence(spark, sf001).collect():
        table = {}
        for r in rows:
            key = (r.features[res.feature], r.label)
            table[key] = table.get(key, 0) + 1
        xs = {k[0] for k in table}
        ys = {k[1] for k in table}
        n = sum(table.values())
        chi = 0.0
        for x in xs:
            for y in ys:
                e = sum(v for k, v in table.items() if k[0] == x) * sum(v for k, v in table.items() if k[1] == y) / n
                chi += (table.get((x, y), 0) - e) ** 2 / e
        assert res.statistic == pytest.approx(chi)
        assert res.dof == (len(xs) - 1) * (len(ys) - 1)
        assert 0.0 <= res.p_value <= 1.0 and not math.isnan(res.p_value)
