import pytest

from conftest import duck_rows, folder, rows_of
from revlens.plans import ingest, reporting

CASES = [
    ("total_reviews", reporting.TOTAL_REVIEWS_SQL),
    ("total_products", reporting.TOTAL_PRODUCTS_SQL),
    ("category_product_counts", reporting.CATEGORY_PRODUCT_COUNTS_SQL),
    ("key_phrase_progress", reporting.KEY_PHRASE_PROGRESS_SQL),
    ("topic_progress", reporting.TOPIC_PROGRESS_SQL),
    ("store_summary_counts", reporting.STORE_SUMMARY_COUNTS_SQL),
    ("top_reviewed_products", reporting.TOP_REVIEWED_PRODUCTS_SQL),
    ("top_products_by_category", reporting.TOP_PRODUCTS_BY_CATEGORY_SQL),
    ("unreviewed_products", reporting.UNREVIEWED_PRODUCTS_SQL),
    ("category_review_counts", reporting.CATEGORY_REVIEW_COUNTS_SQL),
    ("category_review_stats", reporting.CATEGORY_REVIEW_STATS_SQL),
    ("product_review_stats", reporting.PRODUCT_REVIEW_STATS_SQL),
    ("pending_work_counts", reporting.PENDING_WORK_COUNTS_SQL),
    ("rating_histogram", reporting.RATING_HISTOGRAM_SQL),
    ("helpfulness_histogram", reporting.HELPFULNESS_HISTOGRAM_SQL),
    ("pending_reviews", reporting.PENDING_REVIEWS_SQL),
    ("pending_product_reviews", reporting.PENDING_PRODUCT_REVIEWS_SQL),
    ("reviews_of_products", reporting.REVIEWS_OF_PRODUCTS_SQL),
    ("processed_review_sample", reporting.PROCESSED_REVIEW_SAMPLE_SQL),
    ("non_book_review_products", reporting.NON_BOOK_REVIEW_PRODUCTS_SQL),
    ("helpful_negative_reviews", reporting.HELPFUL_NEGATIVE_REVIEWS_SQL),
    ("audit_constraints", reporting.AUDIT_CONSTRAINTS_SQL),
    ("repeated_review_texts", reporting.REPEATED_REVIEW_TEXTS_SQL),
    ("review_processed_flags", reporting.REVIEW_PROCESSED_FLAGS_SQL),
]
LOAD_CASES = [
    ("list_pending_dumps", ingest.LIST_PENDING_DUMPS_SQL),
    ("loaded_file_summary", ingest.LOADED_FILE_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, sql):
    got = rows_of(getattr(reporting, name)(spark, folder(scale)))
    assert got == duck_rows(sql, scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, sql", LOAD_CASES, ids=[c[0] for c in LOAD_CASES])
def test_load_report_matches_sql(spark, scale, name, sql):
    got = rows_of(getattr(ingest, name)(spark, folder(scale)))
    assert got == duck_rows(sql, scale)
