import json
from collections import defaultdict

from brute import records_of, status
from conftest import folder, rows_of
from revlens.plans import ingest, reporting, text_analysis, topic_job
from revlens.sources.tables import Tables


def test_metrics_keep_one_payload_per_key(spark):
    for scale in ("sf0.001", "odd"):
        t = Tables(spark, folder(scale))
        stored = {row.review_id for row in t.reviews.select("review_id").collect()} - {None}
        payloads = defaultdict(set)
        for row in t.review_metrics.collect():
            if row.review_id in stored:
                payloads[row.review_id, row.metric_type].add(row.metric)
        merged = reporting.merge_metrics_ignore_repeats(spark, folder(scale)).collect()
        assert len(merged) == len(payloads)
        assert all(row.metric in payloads[row.review_id, row.metric_type] for row in merged)


def test_topic_report_takes_ten_rows_and_then_filters(spark):
    for scale in ("sf0.001", "sf0.01"):
        t = Tables(spark, folder(scale))
        products = {row.product_id: row for row in t.products.collect() if row.category.lower() != "books"}
        metrics = sorted((row for row in t.product_metrics.collect() if row.product_id in products), key=lambda row: (row.product_id, row.metric_type))
        expected = []
        for row in metrics[:10]:
            found, product = json.loads(row.metric), products[row.product_id]
            if 2 <= len(found) <= 9:
                expected.append((row.product_id, row.metric_type, product.title, product.category, tuple(found), len(found)))
        assert rows_of(reporting.product_topic_report(spark, folder(scale))) == sorted(expected, key=repr)


def test_rejects_hold_the_first_problem_and_all_fields(spark):
    t = Tables(spark, folder("sf0.01"))
    loaded = {row.file_name for row in t.reviews.select("file_name").distinct().collect()}
    listed = {row.url.strip().rsplit("/", 1)[-1].strip() for row in t.dump_manifest.collect()} - {""}
    records = records_of(t.dump_lines)
    expected = {key: fields for key, fields in records.items() if key[0] in listed - loaded and status(fields) == "rejected"}
    rejects = ingest.quarantine_bad_records(spark, folder("sf0.01")).collect()
    assert expected and {(row.file_name, row.record_no): row.fields for row in rejects} == expected
    needed = ["product/title", "review/helpfulness", "review/summary", "review/text"]
    for row in rejects:
        assert next((name for name in needed if name not in row.fields), "review/score") in row.reason


def test_topic_job_stores_merged_terms_of_every_pending_product_with_chunks(spark):
    t = Tables(spark, folder("sf0.001"))
    pending = {row.product_id for row in t.products.collect() if not row.processed}
    have = {row.product_id for row in t.product_metrics.collect() if row.metric_type == "topic_analysis"}
    chunks = defaultdict(set)
    for row in text_analysis.chunk_terms(t.reviews, t.lemmas, t.lexicon).collect():
        chunks[row.product_id].add(row.term)
    stored = {row.product_id: json.loads(row.metric) for row in topic_job.extract_topics(spark, folder("sf0.001")).collect()}
    assert stored and stored.keys() == (pending - have) & chunks.keys()
    for product, terms in stored.items():
        assert terms == sorted(set(terms)) and set(terms) <= chunks[product] and 0 < len(terms) <= 42
        # Seven terms a topic: a small vocabulary is stored whole.
        assert len(chunks[product]) > 7 or set(terms) == chunks[product]
