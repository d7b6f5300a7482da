"""The topic job: one topic model per pending product over its reviews' noun phrases.

For every product not yet attempted, its reviews' noun-phrase chunks are
weighted by TF-IDF within the product, a six-topic model is fitted, the seven
heaviest terms of each topic are merged into one sorted list and stored as a
JSON array, and the product is marked attempted (with status ``no_terms``
when its reviews hold no chunk). Topic rows are appended before the attempts,
so a stop between the two only makes the next run refit those products; the
anti-join on the metric key keeps their rows single.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import TOPIC_ANALYSIS, topics_json
from revlens.operators import terms, topics
from revlens.operators.checkpoints import materialize
from revlens.plans.store import ReviewStore, new_run_folder
from revlens.plans.text_analysis import chunk_terms
from revlens.sources.tables import Tables


def chunk_weights(reviews: DataFrame, lemmas: DataFrame, lexicon: DataFrame, by: str = "product_id") -> DataFrame:
    """``(by, review_id, term, term_index, tf, weight)``: chunk TF-IDF within each group."""
    occ = chunk_terms(reviews, lemmas, lexicon)
    if by != "product_id":
        groups = reviews.select("review_id", by)
        occ = occ.drop("product_id").join(groups, "review_id")
    tf = materialize(terms.term_frequencies(occ, by))
    return terms.tf_idf_with_index(tf, reviews.select("review_id", by), by=by)


def group_topics(
    reviews: DataFrame,
    lemmas: DataFrame,
    lexicon: DataFrame,
    by: str = "product_id",
    k: int = topics.K_TOPICS,
    max_iter: int = topics.MAX_ITER,
    top_n: int = topics.TOP_TERMS,
) -> DataFrame:
    """``(by, topic, rank, term_index, term, weight)``: fitted topics of every group."""
    weights = materialize(chunk_weights(reviews, lemmas, lexicon, by).withColumnRenamed(by, "group"))
    fitted = topics.fit_topics(weights, k, max_iter, top_n)
    return fitted.withColumnRenamed("group", by)


def extract_topics_job(store: ReviewStore, lemmas: DataFrame, lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit, store and flag every pending product; returns (appended topic rows, appended attempts)."""
    pending = store.products().filter(~F.col("processed")).select("product_id")
    reviews = store.reviews().join(pending, "product_id", "left_semi").select("review_id", "product_id", "summary")
    fitted = store.stage(group_topics(reviews, lemmas, lexicon), "topics")
    merged = terms.consolidate(fitted)
    rows = merged.select("product_id", F.lit(TOPIC_ANALYSIS).alias("metric_type"), topics_json("phrases").alias("metric"))
    have = store.product_metrics().filter(F.col("metric_type") == TOPIC_ANALYSIS).select("product_id")
    stored = store.append("product_metrics", rows.join(have, "product_id", "left_anti"))
    with_topics = merged.select("product_id").withColumn("status", F.lit("topics"))
    attempts = (
        pending.distinct()
        .join(with_topics, "product_id", "left")
        .select("product_id", F.coalesce(F.col("status"), F.lit("no_terms")).alias("status"))
    )
    return stored, store.append("attempts", attempts)


def extract_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Run the topic job over a folder's store in a fresh store layer; the new topic rows."""
    t = Tables(spark, folder)
    store = ReviewStore(spark, new_run_folder(spark, "topics"), base=folder)
    stored, _ = extract_topics_job(store, t.lemmas, t.lexicon)
    return stored


def fit_product_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Six topics per product over all stored reviews; the seven heaviest terms of each."""
    t = Tables(spark, folder)
    return group_topics(t.reviews.select("review_id", "product_id", "summary"), t.lemmas, t.lexicon)


def fit_category_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Six topics per lower-cased category, for products too small for models of their own."""
    t = Tables(spark, folder)
    cats = t.products.select("product_id", F.lower("category").alias("category")).dropDuplicates(["product_id"])
    reviews = t.reviews.select("review_id", "product_id", "summary").join(cats, "product_id")
    return group_topics(reviews, t.lemmas, t.lexicon, by="category")
