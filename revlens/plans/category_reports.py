"""A report per category that stays current while review files are loaded.

For every file and category the store keeps one small summary: exact counts, a
HyperLogLog sketch of the reviewed products, and a KLL sketch of the
helpfulness. Summaries merge in any order without adding to their error, so a
report never goes back to reviews that were summarized before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.joins import broadcast_if_small
from revlens.plans.ingest import ingest
from revlens.plans.store import ReviewStore, new_run_folder
from revlens.sources.tables import Tables

# Sizes of the sketches: distinct products within about 1%, ranks within about 0.4%.
PRODUCTS_LOG_K, HELPFULNESS_K = 14, 800


def take_in(store: ReviewStore, reviews: DataFrame, products: DataFrame) -> None:
    """Store the summaries of all files in ``reviews`` that have none yet.

    All of them are committed in one write, so a run that stopped is repeated
    whole and no file counts twice. Reviews take the category of their product,
    in lower case; without one they are kept apart under a null category.
    """
    taken = store.appended("category_summaries").select(F.col("file_name").alias("taken")).distinct()
    fresh = reviews.join(broadcast_if_small(taken), F.col("file_name").eqNullSafe(F.col("taken")), "left_anti")
    categories = products.groupBy("product_id").agg(F.min(F.lower("category")).alias("category"))
    summaries = (
        fresh.select("file_name", "product_id", "rating", "helpfulness")
        .join(broadcast_if_small(categories), "product_id", "left")
        .groupBy("file_name", "category")
        .agg(
            F.count(F.lit(1)).alias("num_reviews"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("num_ratings"),
            F.hll_sketch_agg("product_id", PRODUCTS_LOG_K).alias("products"),
            F.kll_sketch_agg_double("helpfulness", HELPFULNESS_K).alias("helpfulness"),
        )
    )
    store.append("category_summaries", summaries)


def category_report(store: ReviewStore) -> DataFrame:
    """Reviews, mean rating, distinct products and helpfulness quantiles per category, from the stored summaries."""
    merged = (
        store.appended("category_summaries")
        .where("category IS NOT NULL")
        .groupBy("category")
        .agg(
            F.sum("num_reviews").alias("num_reviews"),
            F.try_divide(F.sum("rating_sum"), F.sum("num_ratings")).alias("mean_rating"),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("products_estimate"),
            F.kll_merge_agg_double("helpfulness", HELPFULNESS_K).alias("helpfulness"),
        )
    )

    def quantile(q: float):
        return F.when(F.kll_sketch_get_n_double("helpfulness") > 0, F.kll_sketch_get_quantile_double("helpfulness", F.lit(q)))

    return merged.select(
        "category", "num_reviews", "mean_rating", "products_estimate",
        quantile(0.5).alias("helpfulness_median"), quantile(0.9).alias("helpfulness_p90"),
    )


def maintain_category_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the folder's stored reviews, load its pending dumps, add their summaries, and report."""
    t = Tables(spark, folder)
    store = ReviewStore(spark, new_run_folder(spark, "category-reports"), base=folder)
    take_in(store, store.stored("reviews"), store.stored("products"))
    loaded = ingest(store, t.dump_manifest, t.dump_lines)
    take_in(store, loaded.reviews, store.stored("products"))
    return category_report(store)
