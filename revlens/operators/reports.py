"""Store reports: counts, rankings, histograms, samples and audits.

Reviews are skewed (one product can hold a large share of them), so every
report that needs a product attribute first aggregates reviews per
``product_id`` (a partial aggregate combined map-side) and only then joins
the small per-product result to ``products``. Row-level joins that cannot be
pre-aggregated rely on adaptive execution to split a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import KEY_PHRASES, MAX_TEXT_CHARS, MAX_TITLE_CHARS, TOPIC_ANALYSIS, parse_topics

EXCLUDED_CATEGORY = "books"


def _one_row_of_sums(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Combine one-row aggregates of different tables into a single row.

    Each part provides some of ``columns``; the rest are filled with 0 and
    the parts are summed, which needs no join between them.
    """
    aligned = [
        p.select(*[(F.col(c) if c in p.columns else F.lit(0)).cast("bigint").alias(c) for c in columns]) for p in parts
    ]
    out = aligned[0]
    for p in aligned[1:]:
        out = out.unionByName(p)
    return out.agg(*[F.sum(c).cast("bigint").alias(c) for c in columns])


# -- counts -----------------------------------------------------------------


def total_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.agg(F.count(F.lit(1)).alias("total_reviews"))


def total_products(products: DataFrame) -> DataFrame:
    return products.agg(F.count(F.lit(1)).alias("total_products"))


def key_phrase_progress(reviews: DataFrame) -> DataFrame:
    return reviews.agg(F.count_if(F.col("processed")).alias("processed_reviews"))


def topic_progress(product_metrics: DataFrame) -> DataFrame:
    return product_metrics.agg(F.count(F.lit(1)).alias("topic_rows"))


def category_product_counts(products: DataFrame) -> DataFrame:
    return products.groupBy(F.lower("category").alias("category")).agg(F.count(F.lit(1)).alias("category_counts"))


def store_summary_counts(reviews: DataFrame, products: DataFrame, product_metrics: DataFrame) -> DataFrame:
    """One row: reviews, products, processed reviews, topic rows, pending products,
    and products attempted without a stored topic row."""
    with_topics = product_metrics.select("product_id").distinct()
    parts = [
        reviews.agg(F.count(F.lit(1)).alias("total_reviews"), F.count_if("processed").alias("processed_reviews")),
        products.agg(F.count(F.lit(1)).alias("total_products"), F.count_if(~F.col("processed")).alias("pending_products")),
        product_metrics.agg(F.count(F.lit(1)).alias("topic_rows")),
        products.filter(F.col("processed"))
        .join(with_topics, "product_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("attempted_without_topics")),
    ]
    cols = ["total_reviews", "total_products", "processed_reviews", "topic_rows", "pending_products", "attempted_without_topics"]
    return _one_row_of_sums(parts, cols)


# -- per-product review statistics -----------------------------------------


def review_stats_by_product(reviews: DataFrame) -> DataFrame:
    """Partial sums per product id, the building block of the category reports."""
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("num_reviews"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.sum("helpfulness").alias("helpfulness_sum"),
        F.count("helpfulness").alias("helpfulness_n"),
        F.count_if(F.col("helpfulness") > 0.5).alias("helpful_n"),
        F.count_if(F.col("processed")).alias("processed_reviews"),
        F.count_if(~F.col("processed")).alias("pending_reviews"),
    )


def product_review_stats(products: DataFrame, reviews: DataFrame) -> DataFrame:
    stats = review_stats_by_product(reviews)
    return products.join(stats, "product_id", "left").select(
        "product_id",
        "title",
        "category",
        F.coalesce("num_reviews", F.lit(0)).cast("bigint").alias("num_reviews"),
        (F.col("rating_sum") / F.nullif(F.col("rating_n"), F.lit(0))).alias("mean_rating"),
        (F.col("helpfulness_sum") / F.nullif(F.col("helpfulness_n"), F.lit(0))).alias("mean_helpfulness"),
        F.coalesce("processed_reviews", F.lit(0)).cast("bigint").alias("processed_reviews"),
    )


def category_review_stats(products: DataFrame, reviews: DataFrame) -> DataFrame:
    stats = review_stats_by_product(reviews)
    joined = products.select("product_id", F.lower("category").alias("category")).join(stats, "product_id", "left")
    agg = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("num_reviews") > 0).alias("reviewed_products"),
        F.coalesce(F.sum("num_reviews"), F.lit(0)).cast("bigint").alias("num_reviews"),
        F.sum("rating_sum").alias("rs"),
        F.sum("rating_n").alias("rn"),
        F.sum("helpfulness_sum").alias("hs"),
        F.sum("helpfulness_n").alias("hn"),
        F.sum("helpful_n").alias("hh"),
    )
    return agg.select(
        "category",
        "products",
        "reviewed_products",
        "num_reviews",
        (F.col("rs") / F.nullif(F.col("rn"), F.lit(0))).alias("mean_rating"),
        (F.col("hs") / F.nullif(F.col("hn"), F.lit(0))).alias("mean_helpfulness"),
        (F.col("hh") / F.nullif(F.col("num_reviews"), F.lit(0))).cast("double").alias("helpful_share"),
    )


def category_review_counts(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews per lower-cased category; reviews of unknown products count under null."""
    per_product = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    cats = products.select("product_id", F.lower("category").alias("category"))
    return (
        per_product.join(cats, "product_id", "left")
        .groupBy("category")
        .agg(F.sum("n").cast("bigint").alias("num_reviews"))
    )


def unreviewed_products(products: DataFrame, reviews: DataFrame) -> DataFrame:
    reviewed = reviews.select("product_id").distinct().withColumn("_reviewed", F.lit(True))
    return (
        products.select("product_id", F.lower("category").alias("category"))
        .join(reviewed, "product_id", "left")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("products"), F.count_if(F.col("_reviewed").isNull()).alias("unreviewed"))
    )


def pending_work_counts(products: DataFrame, reviews: DataFrame) -> DataFrame:
    stats = review_stats_by_product(reviews)
    joined = products.select("product_id", F.lower("category").alias("category"), "processed").join(
        stats, "product_id", "left"
    )
    return joined.groupBy("category").agg(
        F.count_if(~F.col("processed")).alias("pending_products"),
        F.coalesce(F.sum("pending_reviews"), F.lit(0)).cast("bigint").alias("pending_reviews"),
        F.coalesce(F.sum(F.when(~F.col("processed"), F.col("num_reviews"))), F.lit(0))
        .cast("bigint")
        .alias("pending_product_reviews"),
    )


# -- rankings ---------------------------------------------------------------


def review_counts(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every product with its review count (0 allowed), grouped by exact id."""
    per_product = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return products.join(per_product, "product_id", "left").withColumn(
        "num_reviews", F.coalesce("n", F.lit(0)).cast("bigint")
    ).drop("n")


def top_reviewed_products(products: DataFrame, reviews: DataFrame, n: int = 5) -> DataFrame:
    return (
        review_counts(products, reviews)
        .orderBy(F.desc("num_reviews"), F.asc("product_id"))
        .limit(n)
        .select("product_id", "title", "num_reviews")
    )


def top_products_by_category(products: DataFrame, reviews: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most-reviewed products of each lower-cased category.

    ``row_number() <= n`` lets Spark keep only the top rows per category in
    each task before the shuffle (a window group limit), so a huge category
    does not move all its products.
    """
    counted = review_counts(products, reviews).withColumn("category", F.lower("category"))
    w = Window.partitionBy("category").orderBy(F.desc("num_reviews"), F.asc("product_id"))
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("category", F.col("rank").cast("int").alias("rank"), "product_id", "title", "num_reviews")
    )


# -- row listings -----------------------------------------------------------


def pending_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(~F.col("processed")).select("review_id", "summary")


def pending_product_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews of products the topic job has not attempted (a semi-join; review columns only)."""
    pending = products.filter(~F.col("processed")).select("product_id")
    return reviews.join(pending, "product_id", "left_semi").select(
        "review_id", "product_id", "helpfulness", "rating", "summary", "processed"
    )


def reviews_of_products(reviews: DataFrame, ids: list[str]) -> DataFrame:
    """Reviews of the given product ids, compared exactly; the filter reaches the Parquet scan."""
    return reviews.filter(F.col("product_id").isin(list(ids))).select(
        "review_id", "product_id", "helpfulness", "rating", "summary"
    )


def processed_review_sample(review_metrics: DataFrame, reviews: DataFrame, n: int = 5) -> DataFrame:
    joined = review_metrics.join(reviews.select("review_id", "product_id", "helpfulness", "rating", "summary"), "review_id")
    return joined.orderBy(
        F.asc_nulls_first("review_id"), F.asc_nulls_first("metric_type"), F.asc_nulls_first("metric")
    ).limit(n).select("review_id", "metric_type", "metric", "product_id", "helpfulness", "rating", "summary")


def _not_excluded(category: Column, excluded: str = EXCLUDED_CATEGORY) -> Column:
    return F.lower(category) != F.lit(excluded.lower())


def non_book_review_products(products: DataFrame, reviews: DataFrame, n: int = 10, exclude: str = EXCLUDED_CATEGORY) -> DataFrame:
    kept = products.filter(_not_excluded(F.col("category"), exclude)).select("product_id", "title", "category")
    return (
        reviews.select("review_id", "product_id")
        .join(kept, "product_id")
        .orderBy("review_id")
        .limit(n)
        .select("review_id", "title", "category")
    )


def helpful_negative_reviews(
    products: DataFrame,
    reviews: DataFrame,
    review_metrics: DataFrame,
    above: float = 0.5,
    below: float = 2.0,
    n: int | None = 10,
) -> DataFrame:
    """Processed reviews with helpfulness > ``above`` and rating < ``below``,
    with their product and key-phrase rows. The filters run before the joins."""
    picked = reviews.filter(F.col("processed") & (F.col("helpfulness") > above) & (F.col("rating") < below)).select(
        "review_id", "product_id", "helpfulness", "rating", "summary"
    )
    joined = picked.join(products.select("product_id", "title", "category"), "product_id").join(
        review_metrics.select("review_id", "metric_type", "metric"), "review_id"
    )
    out = joined.select(
        "review_id", "product_id", "title", "category", "helpfulness", "rating", "summary", "metric_type", "metric"
    )
    ordered = out.orderBy(F.asc_nulls_first("review_id"), F.asc_nulls_first("metric_type"), F.asc_nulls_first("metric"))
    return ordered.limit(n) if n is not None else ordered


def product_topic_report(
    product_metrics: DataFrame,
    products: DataFrame,
    n: int = 10,
    sizes: tuple[int, int] = (2, 9),
    exclude: str = EXCLUDED_CATEGORY,
) -> DataFrame:
    """Take the first ``n`` topic rows outside the excluded category, then keep
    those whose phrase list has between ``sizes`` elements."""
    kept = products.filter(_not_excluded(F.col("category"), exclude)).select("product_id", "title", "category")
    first = (
        product_metrics.join(kept, "product_id")
        .orderBy(F.asc_nulls_first("product_id"), F.asc_nulls_first("metric_type"))
        .limit(n)
    )
    phrases = parse_topics("metric")
    size = F.when(phrases.isNull(), F.lit(0)).otherwise(F.size(phrases)).cast("int")
    return (
        first.withColumn("phrases", phrases)
        .withColumn("n_phrases", size)
        .filter(F.col("n_phrases").between(sizes[0], sizes[1]))
        .select("product_id", "metric_type", "title", "category", "phrases", "n_phrases")
    )


def repeated_review_texts(reviews: DataFrame) -> DataFrame:
    """Groups of two or more reviews with the same product, text, rating and helpfulness."""
    return (
        reviews.filter(F.col("summary").isNotNull())
        .groupBy("product_id", "summary", "rating", "helpfulness")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("review_id")).alias("review_ids"))
        .filter(F.col("copies") >= 2)
    )


# -- metric tables ----------------------------------------------------------


def merge_metrics_ignore_repeats(review_metrics: DataFrame, reviews: DataFrame) -> DataFrame:
    """One payload per (review_id, metric_type), only for stored reviews.

    Keeps the smallest payload of a key, so a second run changes nothing.
    """
    stored = reviews.select("review_id")
    return (
        review_metrics.join(stored, "review_id", "left_semi")
        .groupBy("review_id", "metric_type")
        .agg(F.min("metric").alias("metric"))
    )


def review_processed_flags(reviews: DataFrame, review_metrics: DataFrame) -> DataFrame:
    done = (
        review_metrics.filter(F.col("metric_type") == KEY_PHRASES)
        .select("review_id")
        .distinct()
        .withColumn("_done", F.lit(True))
    )
    return reviews.select("review_id", F.col("processed").alias("_stored")).join(done, "review_id", "left").select(
        "review_id",
        F.coalesce(F.col("_done"), F.lit(False)).alias("processed"),
        (F.coalesce(F.col("_done"), F.lit(False)) != F.coalesce(F.col("_stored"), F.lit(False))).alias("stale"),
    )


def audit_constraints(
    products: DataFrame, reviews: DataFrame, review_metrics: DataFrame, product_metrics: DataFrame
) -> DataFrame:
    """Violations per declared rule of the store; every rule has a row."""

    def dup(df: DataFrame, keys: list[str], rule: str) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("c"))
            .agg(F.count_if(F.col("c") > 1).alias("violations"))
            .select(F.lit(rule).alias("rule"), "violations")
        )

    def orphan(df: DataFrame, key: str, parent: DataFrame, rule: str) -> DataFrame:
        # Rows are counted per key first, so a key that most rows share reaches the join once.
        return (
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("c"))
            .join(parent.select(key).distinct(), key, "left_anti")
            .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("violations"))
            .select(F.lit(rule).alias("rule"), "violations")
        )

    def count_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
        """Several row rules of one table in a single scan, one output row per rule."""
        counts = df.agg(*[F.count_if(cond).alias(f"_{i}") for i, cond in enumerate(rules.values())])
        pairs = [F.struct(F.lit(rule).alias("rule"), F.col(f"_{i}").alias("violations")) for i, rule in enumerate(rules)]
        return counts.select(F.explode(F.array(*pairs)).alias("r")).select("r.rule", "r.violations")

    parts = [
        dup(products, ["product_id"], "products_key_duplicate"),
        count_rows(
            products,
            {
                "products_title_null": F.col("title").isNull(),
                "products_title_too_long": F.length("title") > MAX_TITLE_CHARS,
                "products_category_null": F.col("category").isNull(),
            },
        ),
        dup(reviews, ["review_id"], "reviews_key_duplicate"),
        orphan(reviews, "product_id", products, "reviews_product_orphan"),
        count_rows(
            reviews,
            {
                "reviews_rating_null": F.col("rating").isNull(),
                "reviews_summary_too_long": F.length("summary") > MAX_TEXT_CHARS,
            },
        ),
        dup(review_metrics, ["review_id", "metric_type"], "review_metrics_key_duplicate"),
        orphan(review_metrics, "review_id", reviews, "review_metrics_review_orphan"),
        dup(product_metrics, ["product_id", "metric_type"], "product_metrics_key_duplicate"),
        orphan(product_metrics, "product_id", products, "product_metrics_product_orphan"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", F.col("violations").cast("bigint").alias("violations"))


def topic_rows(product_metrics: DataFrame) -> DataFrame:
    """Decoded topic lists: one row per product and phrase, in list order."""
    return product_metrics.filter(F.col("metric_type") == TOPIC_ANALYSIS).select(
        "product_id", F.posexplode(parse_topics("metric")).alias("position", "phrase")
    ).select("product_id", F.col("position").cast("int").alias("position"), "phrase")


def topic_phrase_frequency(product_metrics: DataFrame, products: DataFrame) -> DataFrame:
    """In how many products of each category each topic phrase occurs."""
    phrases = topic_rows(product_metrics).select("product_id", "phrase").distinct()
    cats = products.select("product_id", F.lower("category").alias("category"))
    return (
        phrases.join(cats, "product_id", "left")
        .groupBy("category", "phrase")
        .agg(F.count_distinct("product_id").alias("num_products"))
    )
