import random
import tempfile

import pytest

from conftest import folder
from revlens.operators import sentiment
from revlens.plans import sentiment_job
from revlens.plans.store import ReviewStore
from revlens.sources.tables import Tables

REVIEWS = "review_id long, product_id string, rating double, summary string"
PRODUCTS = "product_id string, category string"


def made_up(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up reviews: in Tools all negative ones say 'wobbly', Books has positive ones only."""
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(400)]
    rows = []
    for i in range(2400):
        bad = i % 3 == 0
        text = made_up(rng, words, rng.randrange(5, 80)) + (" Wobbly." if bad else "")
        rows.append((i, "t1", 1.0 if bad else 5.0, text))
    rows += [(5000 + i, "b1", 5.0, made_up(rng, words, 9)) for i in range(20)]
    rows += [(6000, "t2", 3.0, rows[0][3]), (6001, "t1", 3.0, "!"), (6002, "t1", 1.0, " \t"), (6003, "t1", 1.0, None), (6004, "no", 1.0, "x"), (6005, "t1", None, "x")]
    products = spark.createDataFrame([("t1", "Tools"), ("t2", "tools"), ("b1", "Books")], PRODUCTS)
    reviews = sentiment.labelled_reviews(spark.createDataFrame(rows, REVIEWS), products)
    weights = sentiment.fit_sentiment(reviews)
    return reviews, weights, {r.review_id: r for r in sentiment.score_sentiment(reviews, weights).collect()}


def test_a_telling_word_is_learned(scored):
    held_out = [r for r in scored[2].values() if r.held_out and r.category == "tools"]
    assert len(held_out) == 480
    assert sum((r.positive > 0.5) == (r.label == "positive") for r in held_out) >= 0.95 * len(held_out)


def test_labels_and_missing_models(scored):
    rows = scored[2]
    assert {6002, 6003, 6004}.isdisjoint(rows)
    assert rows[5001].positive is None and rows[5001].category == "books"
    assert rows[6000].positive == pytest.approx(rows[0].positive, abs=1e-9) and rows[6000].label is None
    assert rows[6005].label is None and not rows[6005].held_out and 0 < rows[6001].positive < 1


def test_row_order_changes_nothing(scored):
    reviews, weights, rows = scored
    again = sentiment.score_sentiment(reviews, sentiment.fit_sentiment(reviews.repartition(5).orderBy("summary")))
    assert all(r.positive == pytest.approx(rows[r.review_id].positive, abs=1e-6) for r in again.collect() if r.positive is not None)


def test_steps_raise_the_likelihood(scored):
    from pyspark.sql import functions as F

    reviews = scored[0]

    def loss(steps):
        rows = sentiment.score_sentiment(reviews.where("NOT held_out"), sentiment.fit_sentiment(reviews, steps)).where("category = 'tools'")
        right = F.when(F.col("label") == "positive", F.col("positive")).otherwise(1 - F.col("positive"))
        means = rows.where("label IS NOT NULL").groupBy("label").agg(F.avg(-F.log(right + F.lit(1e-300))).alias("loss"))
        return means.agg(F.sum("loss")).first()[0]

    assert loss(0) > loss(2) > loss(6)


def test_stored_models_score_new_reviews(spark):
    t = Tables(spark, folder("sf0.01"))
    store = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"), base=folder("sf0.01"))
    sentiment_job.train(store)
    old = {r.review_id: r.positive for r in sentiment_job.score(store, store.reviews()).collect()}
    new = t.reviews.where("review_id % 7 = 0").selectExpr("-review_id AS review_id", "product_id", "rating", "summary")
    later = sentiment_job.score(ReviewStore(spark, store.root, base=folder("sf0.01")), new).collect()
    assert later and all(r.positive == (None if old[-r.review_id] is None else pytest.approx(old[-r.review_id])) for r in later)
