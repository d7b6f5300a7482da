"""Whole-folder reports: each function reads the store tables of a folder and
returns one report DataFrame. Writing report functions take a fresh store
layer so the snapshot itself is never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import histograms, phrases, reports, terms
from revlens.plans.store import ReviewStore, new_run_folder
from revlens.sources.tables import Tables

MOST_REVIEWED = ["B0HX7KQ2ZT"]


def total_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_reviews(Tables(spark, folder).reviews)


def total_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_products(Tables(spark, folder).products)


def category_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_product_counts(Tables(spark, folder).products)


def key_phrase_progress(spark: SparkSession, folder: str) -> DataFrame:
    return reports.key_phrase_progress(Tables(spark, folder).reviews)


def topic_progress(spark: SparkSession, folder: str) -> DataFrame:
    return reports.topic_progress(Tables(spark, folder).product_metrics)


def store_summary_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.store_summary_counts(t.reviews, t.products, t.product_metrics)


def top_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.top_reviewed_products(t.products, t.reviews)


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.top_products_by_category(t.products, t.reviews)


def unreviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.unreviewed_products(t.products, t.reviews)


def category_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.category_review_counts(t.products, t.reviews)


def category_review_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.category_review_stats(t.products, t.reviews)


def product_review_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.product_review_stats(t.products, t.reviews)


def pending_work_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.pending_work_counts(t.products, t.reviews)


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return histograms.rating_histogram(t.reviews, t.products)


def helpfulness_histogram(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return histograms.helpfulness_histogram(t.reviews, t.products)


def pending_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pending_reviews(Tables(spark, folder).reviews)


def pending_product_reviews(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.pending_product_reviews(t.reviews, t.products)


def reviews_of_products(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    return reports.reviews_of_products(Tables(spark, folder).reviews, MOST_REVIEWED if ids is None else ids)


def processed_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.processed_review_sample(t.review_metrics, t.reviews)


def non_book_review_products(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.non_book_review_products(t.products, t.reviews)


def helpful_negative_reviews(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.helpful_negative_reviews(t.products, t.reviews, t.review_metrics)


def product_topic_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.product_topic_report(t.product_metrics, t.products)


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.audit_constraints(t.products, t.reviews, t.review_metrics, t.product_metrics)


def repeated_review_texts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeated_review_texts(Tables(spark, folder).reviews)


def review_processed_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.review_processed_flags(t.reviews, t.review_metrics)


def merge_metrics_ignore_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the store's key-phrase table and write it in place of the old one."""
    store = ReviewStore(spark, new_run_folder(spark, "metrics"), base=folder)
    store.replace("review_metrics", reports.merge_metrics_ignore_repeats(store.review_metrics(), Tables(spark, folder).reviews))
    return store.review_metrics()


def key_phrase_rows(spark: SparkSession, folder: str) -> DataFrame:
    return phrases.key_phrase_rows(Tables(spark, folder).review_metrics)


def topic_phrase_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.topic_rows(Tables(spark, folder).product_metrics)


def topic_phrase_frequency(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.topic_phrase_frequency(t.product_metrics, t.products)


def select_key_phrases(spark: SparkSession, folder: str) -> DataFrame:
    entries = phrases.key_phrase_rows(Tables(spark, folder).review_metrics)
    return phrases.select_key_phrases(entries)


def negative_phrase_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return phrases.negative_phrase_counts(t.review_metrics, t.reviews, t.products)


def phrase_counts_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return phrases.phrase_counts_by_rating(t.review_metrics, t.reviews)


def approx_top_key_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return phrases.frequent_phrases(Tables(spark, folder).review_metrics)


def approx_helpfulness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and 90th percentile of helpfulness per category, from sketches with ranks within about 0.4%.

    Reviews are summarized per product, so a product with most reviews reaches the join as one row.
    """
    t = Tables(spark, folder)
    sketches = t.reviews.where("helpfulness IS NOT NULL").groupBy("product_id").agg(F.kll_sketch_agg_double("helpfulness", 800).alias("values"))
    categories = t.products.select("product_id", F.lower("category").alias("category"))
    merged = sketches.join(categories, "product_id").groupBy("category").agg(F.kll_merge_agg_double("values", 800).alias("values"))
    quantiles = (F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_double("values", F.lit(q)).alias("value")) for q in (0.25, 0.5, 0.75, 0.9))
    return merged.select("category", F.explode(F.array(*quantiles)).alias("z")).select("category", "z.q", "z.value")


def approx_distinct_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reviewed products per category, estimated with HyperLogLog++ (1% relative error)."""
    t = Tables(spark, folder)
    per_product = t.reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    cats = t.products.select("product_id", F.lower("category").alias("category"))
    return (
        per_product.join(cats, "product_id")
        .groupBy("category")
        .agg(F.approx_count_distinct("product_id", 0.01).cast("bigint").alias("products_estimate"))
    )


def product_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return terms.vocabulary(terms.term_frequencies(terms.key_phrase_terms(t.review_metrics, t.reviews)))


def review_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return terms.term_frequencies(terms.key_phrase_terms(t.review_metrics, t.reviews))


def product_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    tf = terms.term_frequencies(terms.key_phrase_terms(t.review_metrics, t.reviews))
    return terms.tf_idf(tf, t.reviews)


def consolidate_topic_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Topic post-processing on stand-in topics built from stored key phrases."""
    t = Tables(spark, folder)
    tf = terms.term_frequencies(terms.key_phrase_terms(t.review_metrics, t.reviews))
    weighted = terms.tf_idf_with_index(tf, t.reviews)
    return terms.consolidate(terms.top_terms_per_topic(terms.stand_in_topics(weighted)))


# -- the same results as DuckDB SQL, over views named like the tables ---------
# Each constant states what the report of the same name returns; the tests run
# it over the same tables and compare.

TOTAL_REVIEWS_SQL = "SELECT count(*) AS total_reviews FROM reviews"

TOTAL_PRODUCTS_SQL = "SELECT count(*) AS total_products FROM products"

CATEGORY_PRODUCT_COUNTS_SQL = """
SELECT lower(category) AS category, count(*) AS category_counts
FROM products GROUP BY lower(category)
"""

KEY_PHRASE_PROGRESS_SQL = "SELECT count(*) FILTER (WHERE processed) AS processed_reviews FROM reviews"

TOPIC_PROGRESS_SQL = "SELECT count(*) AS topic_rows FROM product_metrics"

STORE_SUMMARY_COUNTS_SQL = """
SELECT (SELECT count(*) FROM reviews) AS total_reviews,
       (SELECT count(*) FROM products) AS total_products,
       (SELECT count(*) FILTER (WHERE processed) FROM reviews) AS processed_reviews,
       (SELECT count(*) FROM product_metrics) AS topic_rows,
       (SELECT count(*) FILTER (WHERE NOT processed) FROM products) AS pending_products,
       (SELECT count(*) FROM products p WHERE p.processed
          AND NOT EXISTS (SELECT 1 FROM product_metrics m WHERE m.product_id = p.product_id)) AS attempted_without_topics
"""

TOP_REVIEWED_PRODUCTS_SQL = """
SELECT p.product_id, p.title, count(r.review_id) AS num_reviews
FROM products p LEFT JOIN reviews r ON r.product_id = p.product_id
GROUP BY p.product_id, p.title
ORDER BY num_reviews DESC, p.product_id ASC
LIMIT 5
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH counted AS (
  SELECT lower(p.category) AS category, p.product_id, p.title,
         (SELECT count(*) FROM reviews r WHERE r.product_id = p.product_id) AS num_reviews
  FROM products p
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY num_reviews DESC, product_id) AS rank
  FROM counted
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, title, num_reviews FROM ranked WHERE rank <= 5
"""

UNREVIEWED_PRODUCTS_SQL = """
SELECT lower(category) AS category, count(*) AS products,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.product_id = p.product_id)) AS unreviewed
FROM products p GROUP BY lower(category)
"""

CATEGORY_REVIEW_COUNTS_SQL = """
SELECT lower(p.category) AS category, count(*) AS num_reviews
FROM reviews r LEFT JOIN products p ON p.product_id = r.product_id
GROUP BY lower(p.category)
"""

CATEGORY_REVIEW_STATS_SQL = """
WITH per AS (
  SELECT p.product_id, lower(p.category) AS category, count(r.review_id) AS n,
         sum(r.rating) AS rs, count(r.rating) AS rn, sum(r.helpfulness) AS hs, count(r.helpfulness) AS hn,
         count(*) FILTER (WHERE r.helpfulness > 0.5) AS hh
  FROM products p LEFT JOIN reviews r ON r.product_id = p.product_id
  GROUP BY p.product_id, lower(p.category)
)
SELECT category, count(*) AS products, count(*) FILTER (WHERE n > 0) AS reviewed_products,
       sum(n) AS num_reviews, sum(rs) / nullif(sum(rn), 0) AS mean_rating,
       sum(hs) / nullif(sum(hn), 0) AS mean_helpfulness,
       CAST(sum(hh) AS DOUBLE) / nullif(sum(n), 0) AS helpful_share
FROM per GROUP BY category
"""

PRODUCT_REVIEW_STATS_SQL = """
SELECT p.product_id, p.title, p.category, count(r.review_id) AS num_reviews,
       avg(r.rating) AS mean_rating, avg(r.helpfulness) AS mean_helpfulness,
       count(*) FILTER (WHERE r.processed) AS processed_reviews
FROM products p LEFT JOIN reviews r ON r.product_id = p.product_id
GROUP BY p.product_id, p.title, p.category
"""

PENDING_WORK_COUNTS_SQL = """
SELECT lower(p.category) AS category,
       count(*) FILTER (WHERE NOT p.processed) AS pending_products,
       sum((SELECT count(*) FROM reviews r WHERE r.product_id = p.product_id AND NOT r.processed)) AS pending_reviews,
       sum(CASE WHEN NOT p.processed THEN (SELECT count(*) FROM reviews r WHERE r.product_id = p.product_id) ELSE 0 END)
         AS pending_product_reviews
FROM products p GROUP BY lower(p.category)
"""

RATING_HISTOGRAM_SQL = """
WITH v AS (
  SELECT lower(p.category) AS category, r.rating AS v
  FROM reviews r JOIN products p ON p.product_id = r.product_id WHERE r.rating IS NOT NULL
), b AS (
  SELECT category,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM v GROUP BY category
), w AS (SELECT category, lo, hi, (hi - lo) / 10.0 AS w FROM b),
binned AS (
  SELECT v.category,
         (SELECT count(*) FROM range(1, 10) AS e(i) WHERE w.lo + e.i * w.w <= v.v) AS bin
  FROM v JOIN w USING (category)
)
SELECT w.category, CAST(g.bin AS INTEGER) AS bin, w.lo + g.bin * w.w AS lower,
       CASE WHEN g.bin = 9 THEN w.hi ELSE w.lo + (g.bin + 1) * w.w END AS upper,
       (SELECT count(*) FROM binned x WHERE x.category = w.category AND x.bin = g.bin) AS n
FROM w CROSS JOIN range(0, 10) AS g(bin)
"""

HELPFULNESS_HISTOGRAM_SQL = RATING_HISTOGRAM_SQL.replace("r.rating AS v", "r.helpfulness AS v").replace(
    "r.rating IS NOT NULL", "r.helpfulness IS NOT NULL"
)

PENDING_REVIEWS_SQL = "SELECT review_id, summary FROM reviews WHERE NOT processed"

PENDING_PRODUCT_REVIEWS_SQL = """
SELECT r.review_id, r.product_id, r.helpfulness, r.rating, r.summary, r.processed
FROM reviews r WHERE r.product_id IN (SELECT product_id FROM products WHERE NOT processed)
"""

REVIEWS_OF_PRODUCTS_SQL = """
SELECT review_id, product_id, helpfulness, rating, summary FROM reviews WHERE product_id IN ('B0HX7KQ2ZT')
"""

PROCESSED_REVIEW_SAMPLE_SQL = """
SELECT m.review_id, m.metric_type, m.metric, r.product_id, r.helpfulness, r.rating, r.summary
FROM review_metrics m JOIN reviews r ON r.review_id = m.review_id
ORDER BY m.review_id NULLS FIRST, m.metric_type NULLS FIRST, m.metric NULLS FIRST
LIMIT 5
"""

NON_BOOK_REVIEW_PRODUCTS_SQL = """
SELECT r.review_id, p.title, p.category
FROM reviews r JOIN products p ON p.product_id = r.product_id
WHERE lower(p.category) <> 'books'
ORDER BY r.review_id LIMIT 10
"""

HELPFUL_NEGATIVE_REVIEWS_SQL = """
SELECT r.review_id, r.product_id, p.title, p.category, r.helpfulness, r.rating, r.summary, m.metric_type, m.metric
FROM reviews r JOIN products p ON p.product_id = r.product_id JOIN review_metrics m ON m.review_id = r.review_id
WHERE r.processed AND r.helpfulness > 0.5 AND r.rating < 2.0
ORDER BY r.review_id NULLS FIRST, m.metric_type NULLS FIRST, m.metric NULLS FIRST
LIMIT 10
"""

AUDIT_CONSTRAINTS_SQL = """
SELECT 'products_key_duplicate' AS rule, (SELECT count(*) FROM (SELECT product_id FROM products GROUP BY product_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'products_title_null', (SELECT count(*) FROM products WHERE title IS NULL)
UNION ALL SELECT 'products_title_too_long', (SELECT count(*) FROM products WHERE length(title) > 255)
UNION ALL SELECT 'products_category_null', (SELECT count(*) FROM products WHERE category IS NULL)
UNION ALL SELECT 'reviews_key_duplicate', (SELECT count(*) FROM (SELECT review_id FROM reviews GROUP BY review_id HAVING count(*) > 1))
UNION ALL SELECT 'reviews_product_orphan', (SELECT count(*) FROM reviews r WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id))
UNION ALL SELECT 'reviews_rating_null', (SELECT count(*) FROM reviews WHERE rating IS NULL)
UNION ALL SELECT 'reviews_summary_too_long', (SELECT count(*) FROM reviews WHERE length(summary) > 511)
UNION ALL SELECT 'review_metrics_key_duplicate', (SELECT count(*) FROM (SELECT 1 FROM review_metrics GROUP BY review_id, metric_type HAVING count(*) > 1))
UNION ALL SELECT 'review_metrics_review_orphan', (SELECT count(*) FROM review_metrics m WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.review_id = m.review_id))
UNION ALL SELECT 'product_metrics_key_duplicate', (SELECT count(*) FROM (SELECT 1 FROM product_metrics GROUP BY product_id, metric_type HAVING count(*) > 1))
UNION ALL SELECT 'product_metrics_product_orphan', (SELECT count(*) FROM product_metrics m WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = m.product_id))
"""

REPEATED_REVIEW_TEXTS_SQL = """
SELECT product_id, summary, rating, helpfulness, count(*) AS copies, list_sort(list(review_id)) AS review_ids
FROM reviews WHERE summary IS NOT NULL
GROUP BY product_id, summary, rating, helpfulness HAVING count(*) >= 2
"""

REVIEW_PROCESSED_FLAGS_SQL = """
SELECT r.review_id, (m.review_id IS NOT NULL) AS processed, ((m.review_id IS NOT NULL) <> coalesce(r.processed, false)) AS stale
FROM reviews r LEFT JOIN (SELECT DISTINCT review_id FROM review_metrics WHERE metric_type = 'key_phrases') m
  ON m.review_id = r.review_id
"""
