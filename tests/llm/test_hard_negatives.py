import math
import random

import pytest
from pyspark.sql import functions as F

from revlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def by_definition(rows, anchors):
    """Hard negatives from the scores of all pairs."""
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    result = set()
    for a in anchors:
        scores = sorted((-sum(x * y for x, y in zip(whole[a][0], v, strict=False)), i) for i, (v, _) in whole.items() if i != a)
        alike = [(-s, i) for s, i in scores if whole[i][1] == whole[a][1]][:5]
        unlike = [(-s, i) for s, i in scores if whole[i][1] != whole[a][1]]
        for p, positive in alike:
            near = [(s, i) for s, i in unlike if 30 * p <= 100 * s <= 90 * p][:10]
            result |= {(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(near, 1)}
    return result


@pytest.mark.parametrize("scale", [1, 2**20])
def test_all_rows_match_the_definition(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "GROUP_VALUES", 100)
    rng = random.Random(4)
    rows = []
    for i in range(300):
        centre = i % 3
        size = 12 if i % 50 else 7
        vector = [scale * (rng.gauss(0, 0.2) + (d % 3 == centre)) for d in range(size)]
        rows.append((i, vector, rng.randrange(4)))
    rows += [(300 + i, rows[7][1], 1) for i in range(20)]
    df = spark.createDataFrame([(i, v, label, "x") for i, v, label in rows], SCHEMA.replace("float", "double")).repartition(4)
    got = {tuple(r) for r in hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 20 == 0).collect()}
    assert got == by_definition(rows, range(0, 320, 20))


def test_unusable_rows_take_no_part(spark):
    good = [(i, [1.0, i / 10], i % 2, "x") for i in range(8)]
    bad = [(None, [9.0, 9.0], 0, "x"), (20, None, 1, "x"), (21, [9.0, None], 1, "x"), (22, [math.inf, 9.0], 1, "x"), (23, [math.nan, 1.0], 0, "x"), (24, [9.0, 9.0], None, "x"), (25, [], 1, "x")]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(good + bad, SCHEMA), F.col("vec_id") % 4 == 0).collect()
    assert {tuple(r) for r in got} == by_definition([r[:3] for r in good] + [(25, [], 1)], [0, 4])


def test_empty_table(spark):
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 4 == 0)
    assert got.collect() == []
