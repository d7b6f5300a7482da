import random
import re
from collections import defaultdict

import pytest

import brute
from conftest import folder
from revlens.plans.ingest import find_rating_breaks
from revlens.operators import rating_breaks
from revlens.sources.tables import Tables


def strongest(ratings, least=10):
    """Every moment of every product is tried."""
    products, found = defaultdict(list), {}
    for product, seconds, rating in ratings:
        products[product].append((seconds, rating))
    for product, rows in products.items():
        options = []
        for moment in sorted({seconds for seconds, _ in rows}):
            before, after = [r for s, r in rows if s < moment], [r for s, r in rows if s >= moment]
            if min(len(before), len(after)) >= least:
                means = sum(before) / len(before), sum(after) / len(after)
                options.append((moment, len(before), len(after), *means, len(before) * len(after) / len(rows) * (means[1] - means[0]) ** 2))
        if options:
            largest = max(option[-1] for option in options)
            found[product] = next(option for option in options if option[-1] >= largest - 1e-9)
    return found


def assert_same(result, expected):
    got = {row.product_id: tuple(row)[1:] for row in result.collect()}
    assert got.keys() == expected.keys()
    for product, row in got.items():
        assert row[:3] == expected[product][:3]
        assert row[3:] == pytest.approx(expected[product][3:])


def test_breaks_of_the_dumps(spark):
    ratings = []
    for fields in brute.records_of(Tables(spark, folder("sf0.01")).dump_lines).values():
        time, score = fields.get("review/time", "").strip(" "), fields.get("review/score", "")
        if "product/productId" in fields and re.fullmatch("[+-]?[0-9]+", time) and brute.is_number(score):
            ratings.append((fields["product/productId"], int(time), float(score)))
    expected = strongest(ratings)
    assert expected
    assert_same(find_rating_breaks(spark, folder("sf0.01")), expected)


def test_planted_breaks_ties_and_constant_ratings(spark):
    chance = random.Random(5)
    rows = [("worse", t * 7_000, 5.0 if t < 40 else 2.0) for t in range(60)]
    rows += [("constant", t, 4.0) for t in range(-15, 15)] + [("one moment", 9, 1.0)] * 30 + [("few", t, 1.0) for t in range(19)]
    rows += [("mixed", chance.randrange(200_000), float(chance.randint(1, 5))) for _ in range(300)]
    chance.shuffle(rows)
    expected = strongest(rows)
    assert expected["worse"][0] == 280_000 and expected["constant"][0] == -5 and len(expected) == 3
    ratings = spark.createDataFrame(rows, "product_id string, seconds bigint, rating double")
    assert_same(rating_breaks.find_rating_breaks(ratings), expected)
    assert rating_breaks.find_rating_breaks(ratings.limit(0)).isEmpty()
