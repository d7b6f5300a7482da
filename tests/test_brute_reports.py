"""Reports without a SQL statement, checked against plain pandas versions on the odd tables."""

import json
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from brute import is_number, records_of, status, vote_ratio
from conftest import folder
from revlens.plans import ingest, reporting

D = folder("odd")


@pytest.fixture(scope="module")
def tables():
    return {n: pd.read_parquet(f"{D}/{n}.parquet") for n in ("dump_manifest", "dump_lines", "products", "reviews", "review_metrics", "product_metrics")}


@pytest.fixture(scope="module")
def records(spark):
    return records_of(spark.read.parquet(f"{D}/dump_lines.parquet"))


def phrase_entries(metrics):
    out = []
    for rid, mtype, metric in metrics[["review_id", "metric_type", "metric"]].itertuples(index=False):
        if mtype != "key_phrases" or metric is None:
            continue
        try:
            entries = json.loads(metric)["phrases"]
        except Exception:
            continue
        out += [(rid, e.get("phrase"), float(e["score"]) if e.get("score") is not None else None, e.get("sentence")) for e in entries]
    return out


def test_cross_category_and_title_conflicts(spark, records):
    cats, titles, first = defaultdict(set), defaultdict(set), {}
    for (name, no), f in sorted(records.items()):
        if "product/productId" not in f:
            continue
        pid = f["product/productId"]
        cats[pid].add(name.split(".")[0])
        first.setdefault(("c", pid), name.split(".")[0])
        if "product/title" in f:
            titles[pid].add(f["product/title"])
            first.setdefault(("t", pid), f["product/title"][:255])
    want_c = {(p, tuple(sorted(c)), first[("c", p)]) for p, c in cats.items() if len(c) > 1}
    got_c = {(r.product_id, tuple(r.categories), r.first_category) for r in ingest.cross_category_products(spark, D).collect()}
    assert got_c == want_c
    want_t = {(p, tuple(sorted(t)), first[("t", p)]) for p, t in titles.items() if len(t) > 1}
    got_t = {(r.product_id, tuple(r.titles), r.first_title) for r in ingest.title_conflicts(spark, D).collect()}
    assert got_t == want_t


def test_dump_file_stats(spark, tables, records):
    per = defaultdict(Counter)
    for (name, _), f in records.items():
        per[name][status(f)] += 1
    loaded = set(tables["reviews"]["file_name"])
    listed = {u.strip(" \t\n\r\x0b\x0c").rsplit("/", 1)[-1] for u in tables["dump_manifest"]["url"] if "/" in u}
    want = {
        (n, sum(c.values()), c["dropped"], c["rejected"], c["valid"], n in loaded, n in listed) for n, c in per.items()
    }
    got = {tuple(r) for r in ingest.dump_file_stats(spark, D).collect()}
    assert got == want


def test_export_records_json_round_trip(spark, records):
    got = {(r.file_name, r.record_no): json.loads(r.record) for r in ingest.export_records_json(spark, D).collect()}
    assert got == records


def test_pending_upsert_keeps_stored_products(spark, tables):
    got = {r.product_id: (r.title, r.category) for r in ingest.upsert_products_first_wins(spark, D).collect()}
    for p in tables["products"].itertuples():
        assert got[p.product_id] == (p.title, p.category)


def test_key_phrase_rows_and_selection(spark, tables):
    entries = set(phrase_entries(tables["review_metrics"]))
    got = {tuple(r) for r in reporting.key_phrase_rows(spark, D).collect()}
    assert got == entries
    per = defaultdict(list)
    for rid, phrase, score, sentence in entries:
        if score is not None and 0.2 < score <= 0.7:
            per[rid].append((-score, phrase, sentence))
    want = set()
    for rid, items in per.items():
        for rank, (neg, phrase, sentence) in enumerate(sorted(items)[:5], start=1):
            want.add((rid, rank, phrase, -neg, sentence))
    assert {tuple(r) for r in reporting.select_key_phrases(spark, D).collect()} == want


def test_phrase_counts(spark, tables):
    reviews = tables["reviews"].set_index("review_id")
    distinct = {(rid, p) for rid, p, _, _ in phrase_entries(tables["review_metrics"])}
    by_rating = Counter()
    for rid, p in distinct:
        if rid in reviews.index:
            r = reviews.loc[rid, "rating"]
            by_rating[(None if pd.isna(r) else float(r), p)] += 1
    got = {(r.rating, r.phrase): r.num_reviews for r in reporting.phrase_counts_by_rating(spark, D).collect()}
    assert got == dict(by_rating)

    cats = dict(zip(tables["products"].product_id, tables["products"].category.str.lower()))
    neg = Counter()
    for rid, p in distinct:
        if rid not in reviews.index:
            continue
        row = reviews.loc[rid]
        if row.processed and row.helpfulness > 0.5 and row.rating < 2.0 and row.product_id in cats:
            neg[(cats[row.product_id], p)] += 1
    got = {(r.category, r.phrase): r.num_reviews for r in reporting.negative_phrase_counts(spark, D).collect()}
    assert got == dict(neg)


def test_topic_rows_and_frequency(spark, tables):
    rows, freq = set(), defaultdict(set)
    cats = dict(zip(tables["products"].product_id, tables["products"].category.str.lower()))
    for pid, mtype, metric in tables["product_metrics"][["product_id", "metric_type", "metric"]].itertuples(index=False):
        if mtype != "topic_analysis":
            continue
        try:
            arr = json.loads(metric)
        except Exception:
            continue
        if not isinstance(arr, list):
            continue
        for i, phrase in enumerate(arr):
            rows.add((pid, i, phrase))
            freq[(cats.get(pid), phrase)].add(pid)
    assert {tuple(r) for r in reporting.topic_phrase_rows(spark, D).collect()} == rows
    got = {(r.category, r.phrase): r.num_products for r in reporting.topic_phrase_frequency(spark, D).collect()}
    assert got == {k: len(v) for k, v in freq.items()}


def test_approximate_reports_within_bounds(spark, tables):
    occ = Counter(p for _, p, _, _ in phrase_entries(tables["review_metrics"]))
    n = sum(occ.values())
    got = {r.phrase: r.est_count for r in reporting.approx_top_key_phrases(spark, D).collect()}
    assert all(p in got for p, c in occ.items() if c >= 0.001 * n)
    assert all(occ[p] >= 0.0005 * n and abs(c - occ[p]) <= 0.0005 * n for p, c in got.items())

    cats = dict(zip(tables["products"].product_id, tables["products"].category.str.lower()))
    r = tables["reviews"][tables["reviews"].product_id.isin(cats)]
    r = r.assign(category=r.product_id.map(cats))
    est = {x.category: x.products_estimate for x in reporting.approx_distinct_reviewed_products(spark, D).collect()}
    for cat, g in r.groupby("category"):
        exact = g.product_id.nunique()
        assert abs(est[cat] - exact) <= 0.05 * exact

    quant = reporting.approx_helpfulness_quantiles(spark, D).collect()
    values = {c: np.sort(g.helpfulness.dropna().to_numpy()) for c, g in r.groupby("category")}
    for row in quant:
        v = values[row.category]
        lo, hi = np.searchsorted(v, row.value, "left") + 1, np.searchsorted(v, row.value, "right")
        target = row.q * len(v)
        assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def test_consolidated_stand_in_topics(spark):
    rows = reporting.product_tf_idf(spark, D).toPandas()
    vocab = reporting.product_vocabulary(spark, D).toPandas()
    w = rows.groupby(["product_id", "term"]).weight.sum().reset_index().merge(vocab, on=["product_id", "term"])
    w["topic"] = w.term_index % 6
    w = w.sort_values(["product_id", "topic", "weight", "term_index"], ascending=[True, True, False, True])
    kept = w.groupby(["product_id", "topic"]).head(7)
    want = {p: sorted(set(g.term)) for p, g in kept.groupby("product_id")}
    got = {r.product_id: r.phrases for r in reporting.consolidate_topic_terms(spark, D).collect()}
    assert got == want


def test_projected_review_fields(spark, records):
    want = set()
    for (name, no), f in records.items():
        if "product/productId" not in f:
            continue
        score = f.get("review/score")
        head, body = f.get("review/summary"), f.get("review/text")
        want.add((
            name, no, f["product/productId"], f.get("product/title"), name.split(".")[0],
            float(score) if score is not None and is_number(score) else None,
            vote_ratio(f.get("review/helpfulness", "")),
            (head + " " + body)[:511] if head is not None and body is not None else None,
        ))
    got = {tuple(r) for r in ingest.project_review_records(spark, D).collect()}
    assert got == want
