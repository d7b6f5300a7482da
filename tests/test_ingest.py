import struct
import tempfile

import pandas as pd
import pytest

from brute import file_of, records_of, status, vote_ratio
from conftest import folder
from revlens.plans import ingest as I
from revlens.plans.store import ReviewStore
from revlens.sources.tables import Tables


def stored_ratio(votes):
    """The ratio in single precision, as the store keeps it."""
    return struct.unpack("f", struct.pack("f", vote_ratio(votes)))[0]


def expected_load(spark, scale):
    d = folder(scale)
    manifest = pd.read_parquet(f"{d}/dump_manifest.parquet")
    reviews = pd.read_parquet(f"{d}/reviews.parquet")
    products = pd.read_parquet(f"{d}/products.parquet")
    names = {file_of(u) for u in manifest["url"]} - {""}
    pending = names - set(reviews["file_name"].dropna())
    lines = spark.read.parquet(f"{d}/dump_lines.parquet")
    records = records_of(lines.where(lines["file_name"].isin(list(pending))))
    valid = sorted((k, f) for k, f in records.items() if status(f) == "valid")
    start = int(reviews["review_id"].max())
    rows = []
    for i, ((name, no), f) in enumerate(valid):
        summary = (f["review/summary"] + " " + f["review/text"])[:511]
        rows.append((start + i + 1, f["product/productId"], stored_ratio(f["review/helpfulness"]),
                     float(f["review/score"]), summary, name, no))
    first = {}
    for (name, no), f in valid:
        first.setdefault(f["product/productId"], (f["product/title"][:255], name.split(".")[0]))
    new_products = {p: v for p, v in first.items() if p not in set(products["product_id"])}
    rejected = {k for k, f in records.items() if status(f) == "rejected"}
    return rows, new_products, rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_brute_force_and_reruns_add_nothing(spark, scale):
    rows, new_products, rejected = expected_load(spark, scale)
    t = Tables(spark, folder(scale))
    store = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"), base=folder(scale))
    result = I.ingest(store, t.dump_manifest, t.dump_lines)
    got = sorted(tuple(r) for r in result.reviews.select(*I.REVIEW_COLUMNS).collect())
    assert len(got) == len(rows)
    for g, e in zip(got, rows):
        assert g[:3] == e[:3] and g[3] == e[3] and g[4:] == e[4:]
    prods = {r.product_id: (r.title, r.category) for r in result.products.collect()}
    assert prods == new_products
    assert {(r.file_name, r.record_no) for r in result.rejects.collect()} == rejected

    again = I.ingest(store, t.dump_manifest, t.dump_lines)
    assert again.reviews.count() == 0 and again.products.count() == 0 and again.rejects.count() == 0
    assert store.stored("reviews").count() == len(rows) + t.reviews.count()


def test_pending_files(spark):
    d = folder("sf0.01")
    manifest = pd.read_parquet(f"{d}/dump_manifest.parquet")
    loaded = set(pd.read_parquet(f"{d}/reviews.parquet")["file_name"])
    expected = {file_of(u) for u in manifest["url"]} - {""} - loaded
    got = {r.file_name for r in I.list_pending_dumps(spark, d).collect()}
    assert got == expected


def test_dump_file_stats_add_up(spark):
    stats = I.dump_file_stats(spark, folder("odd")).collect()
    assert all(r.records == r.dropped + r.rejected + r.valid for r in stats)
