import numpy as np
import pytest

from revlens.operators.histograms import histogram


def bins_of(spark, values):
    counts = spark.createDataFrame([("c", float(v), 1) for v in values], "category string, v double, n bigint")
    rows = sorted(histogram(counts).collect(), key=lambda r: r.bin)
    return rows


@pytest.mark.parametrize(
    "values, expected",
    [([1, 2, 3, 4, 5], [0, 2, 5, 7, 9]), ([0, 0.3, 0.6, 0.7, 1], [0, 2, 5, 6, 9])],
)
def test_bins_follow_numpy_edges(spark, values, expected):
    rows = bins_of(spark, values)
    got = []
    for v in values:
        got += [r.bin for r in rows if r.lower <= v and (v < r.upper or (r.bin == 9 and v <= r.upper))][:1]
    assert got == expected
    counts, edges = np.histogram(values, bins=10)
    assert [r.n for r in rows] == list(counts)
    assert [r.lower for r in rows] == pytest.approx(list(edges[:-1]))


def test_constant_values_widen_range(spark):
    rows = bins_of(spark, [3, 3, 3])
    assert rows[0].lower == 2.5 and rows[-1].upper == 3.5
    assert [r.n for r in rows] == [0, 0, 0, 0, 0, 3, 0, 0, 0, 0]


def test_random_values_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = list(np.round(rng.uniform(0, 1.4, 500), 3))
    rows = bins_of(spark, values)
    counts, _ = np.histogram(values, bins=10)
    assert [r.n for r in rows] == list(counts)
