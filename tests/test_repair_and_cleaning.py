import json
import tempfile
from collections import Counter

import pandas as pd
import pytest

from brute import records_of, status
from conftest import folder
from revlens.operators.reports import audit_constraints
from revlens.plans.cleaning import clean_store, removed_rows
from revlens.plans.ingest import REVIEW_COLUMNS, repair
from revlens.plans.store import ReviewStore
from revlens.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repair_adds_only_missing_records(spark, scale):
    t = Tables(spark, folder(scale))
    stored = t.reviews.toPandas()
    loaded, present = set(stored["file_name"]), set(zip(stored["file_name"], stored["record_no"], strict=True))
    records = {k: f for k, f in records_of(t.dump_lines).items() if k[0] in loaded and k not in present and status(f) == "valid"}
    start = int(stored["review_id"].max()) + 1
    store = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"), base=folder(scale))
    got = sorted(tuple(r) for r in repair(store, t.dump_lines).reviews.select(*REVIEW_COLUMNS).collect())
    assert [(r[0], (r[5], r[6])) for r in got] == list(enumerate(sorted(records), start))
    assert all(r[4] == (records[r[5], r[6]]["review/summary"] + " " + records[r[5], r[6]]["review/text"])[:511] for r in got)
    products = {r.product_id for r in store.products().select("product_id").collect()}
    assert {r[1] for r in got} <= products
    assert repair(store, t.dump_lines).reviews.count() == 0


def test_repair_after_reviews_were_lost(spark):
    # A store that lost every third review gets back those that are delivered again.
    t = Tables(spark, folder("sf0.001"))
    store = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"), base=folder("sf0.001"))
    store.replace("reviews", store.reviews().where("record_no % 3 != 0"))
    present = {(r.file_name, r.record_no) for r in store.reviews().collect()}
    loaded = {name for name, _ in present}
    missing = {k for k, f in records_of(t.dump_lines).items() if k[0] in loaded and k not in present and status(f) == "valid"}
    got = {(r.file_name, r.record_no) for r in repair(store, t.dump_lines).reviews.collect()}
    assert got == missing and any(number % 3 == 0 for _, number in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_store_keeps_all_rules(spark, scale):
    tables = {n: pd.read_parquet(f"{folder(scale)}/{n}.parquet") for n in ("products", "reviews", "review_metrics", "product_metrics")}
    store = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"), base=folder(scale))
    got = {r.table_name: tuple(r)[1:] for r in clean_store(store).collect()}
    ids = set(tables["products"]["product_id"])
    reviews = tables["reviews"][tables["reviews"]["product_id"].isin(ids)]
    left = {"products": tables["products"], "reviews": reviews}
    left["review_metrics"] = tables["review_metrics"][tables["review_metrics"]["review_id"].isin(set(reviews["review_id"]))]
    left["product_metrics"] = tables["product_metrics"][tables["product_metrics"]["product_id"].isin(ids)]
    keys = {"review_metrics": ["review_id", "metric_type"], "product_metrics": ["product_id", "metric_type"]}
    for name, rows in left.items():
        repeats = int(rows.duplicated(keys[name]).sum()) if name in keys else 0
        text, longest = {"products": ("title", 255), "reviews": ("summary", 511)}.get(name, (None, 0))
        shortened = int((rows[text].str.len() > longest).sum()) if text else 0
        before = len(tables[name])
        assert got[name] == (before, before - len(rows), repeats, shortened, len(rows) - repeats), name
    audit = audit_constraints(store.products(), store.reviews(), store.review_metrics(), store.product_metrics())
    assert {r.rule for r in audit.collect() if r.violations} == set()
    removed = Counter(r.table_name for r in removed_rows(store).collect())
    assert removed == {n: g[1] + g[2] for n, g in got.items() if g[1] + g[2]}
    assert all(tuple(r)[2:5] == (0, 0, 0) for r in clean_store(store).collect())


def test_cleaning_follows_the_keys_and_counts_null_as_a_value(spark):
    store = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"))
    store.append("products", spark.createDataFrame([("a", "t" * 300, "Tools", False)], "product_id string, title string, category string, processed boolean"))
    reviews = [(1, "a", "s" * 600), (2, "b", "x"), (3, None, None)]
    rows = [(i, p, 0.0, 5.0, s, False, "f", i) for i, p, s in reviews]
    store.append("reviews", spark.createDataFrame(rows, store.reviews().schema))
    metrics = [(1, None, "x"), (1, None, "x"), (1, None, None), (1, "key_phrases", "y"), (2, "key_phrases", "z")]
    store.append("review_metrics", spark.createDataFrame(metrics, "review_id long, metric_type string, metric string"))
    got = {r.table_name: tuple(r)[1:] for r in clean_store(store).collect()}
    assert got == {"products": (1, 0, 0, 1, 1), "reviews": (3, 2, 0, 1, 1), "review_metrics": (5, 1, 2, 0, 2), "product_metrics": (0,) * 5}
    assert len(store.products().first().title) == 255 and len(store.reviews().first().summary) == 511
    assert sorted(json.loads(r.row)["review_id"] for r in removed_rows(store).where("table_name = 'reviews'").collect()) == [2, 3]
