"""Reports kept from summaries, published tables, and ratings by topic phrase, against plain Python."""

import tempfile
from collections import defaultdict

import pandas as pd
import pytest

from conftest import folder, rows_of
from revlens.plans import catalog, category_reports, ingest, reporting, text_analysis
from revlens.plans.store import ReviewStore
from revlens.sources.tables import STORE_TABLES, Tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_category_reports_stay_within_their_error(spark, scale):
    new = ingest.ingest_review_dumps(spark, folder(scale)).toPandas()
    stored, products = (Tables(spark, folder(scale)).__getattr__(n).toPandas() for n in ("reviews", "products"))
    after = ingest.upsert_products_first_wins(spark, folder(scale)).toPandas()
    rows = pd.concat([r.merge(p[["product_id", "category"]], on="product_id") for r, p in ((stored, products), (new, after))])
    rows = rows[rows["category"].notna()].assign(category=lambda x: x["category"].str.lower())
    found = {r.category: r for r in category_reports.maintain_category_reports(spark, folder(scale)).collect()}
    assert set(found) == set(rows["category"])
    for category, group in rows.groupby("category"):
        got = found[category]
        assert got.num_reviews == len(group) and got.mean_rating == pytest.approx(group["rating"].mean(), nan_ok=True)
        distinct = group["product_id"].nunique()
        assert abs(got.products_estimate - distinct) <= 0.05 * distinct
        values = group["helpfulness"].dropna()
        for q, value in ((0.5, got.helpfulness_median), (0.9, got.helpfulness_p90)):
            if not len(values):
                assert value is None
                continue
            low, high = (values < value).sum() + 1, (values <= value).sum()
            assert high >= low and low - 0.01 * len(values) - 1 <= q * len(values) <= high + 0.01 * len(values)


def test_a_file_counts_once_in_the_reports(spark):
    # Made-up reviews: one file comes twice, one product has no category, one category no helpfulness.
    reviews = "file_name string, product_id string, rating double, helpfulness double"
    first = spark.createDataFrame([("a", "p", 5.0, 0.5), ("a", "p", 5.0, 0.5), ("a", "q", 1.0, None), ("a", "none", 3.0, 1.0)], reviews)
    second = spark.createDataFrame([("a", "p", 1.0, 0.1), ("b", "p", 2.0, 1.0), (None, "q", None, None)], reviews)
    products = spark.createDataFrame([("p", "Toys"), ("q", "BOOKS"), ("none", None)], "product_id string, category string")
    store = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"))
    assert category_reports.category_report(store).count() == 0
    for part in (first, second, second, first):
        category_reports.take_in(store, part, products)
    assert rows_of(category_reports.category_report(store)) == [("books", 2, 1.0, 1, None, None), ("toys", 3, 4.0, 1, 0.5, 1.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_tables_hold_the_store(spark, scale):
    for _ in range(2):
        found = {r.table_name: (r.num_rows, r.column_names) for r in catalog.publish_store_tables(spark, folder(scale)).collect()}
    for name in STORE_TABLES:
        stored = Tables(spark, folder(scale)).__getattr__(name)
        published = spark.table(catalog.table_name(spark, name))
        assert found[name] == (stored.count(), stored.columns) and published.dtypes == stored.dtypes
        assert published.exceptAll(stored).isEmpty() and stored.exceptAll(published).isEmpty()


def test_published_reviews_join_their_metrics_without_a_shuffle(spark):
    catalog.publish_store_tables(spark, folder("sf0.001"))
    reviews, metrics = (spark.table(catalog.table_name(spark, n)).hint("merge") for n in ("reviews", "review_metrics"))
    plan = reviews.join(metrics, "review_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ratings_by_topic_phrase(spark, scale):
    chunks = defaultdict(set)
    for r in text_analysis.chunk_noun_phrases(spark, folder(scale)).collect():
        chunks[r.review_id].add(r.chunk)
    by_product = defaultdict(list)
    for r in Tables(spark, folder(scale)).reviews.collect():
        by_product[r.product_id].append((r.rating, chunks[r.review_id]))

    def mean(ratings):
        kept = [r for r in ratings if r is not None]
        return round(sum(kept) / len(kept), 9) if kept else None

    expected = []
    for product, phrase in {(r.product_id, r.phrase) for r in reporting.topic_phrase_rows(spark, folder(scale)).collect()}:
        reviews = by_product[product]
        said = [rating for rating, found in reviews if phrase in found]
        expected.append((product, phrase, len(reviews), len(said), mean(said), mean([r for r, found in reviews if phrase not in found])))
    assert rows_of(text_analysis.topic_phrase_ratings(spark, folder(scale))) == sorted(expected, key=repr)
