"""Equal-width histograms per category, with the bin rule of NumPy's ``histogram``.

For a category with values between ``lo`` and ``hi`` (widened by 0.5 each way
when equal) and width ``w = (hi - lo) / bins``, a value's bin is the number of
inner edges ``lo + i * w`` (i = 1 .. bins-1) that are at most the value, so
the last bin also holds ``hi``. Empty bins are reported with ``n = 0``.

Values are first counted per (category, value): ratings and vote ratios have
few distinct values, so the shuffle is small whatever the review count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BINS = 10


def category_values(reviews: DataFrame, products: DataFrame, value: str) -> DataFrame:
    """``(category, v, n)``: how often each non-null value occurs per lower-cased category.

    Reviews are counted per (product, value) before the join to products, so a
    product with a huge share of the reviews reaches the join as a few rows.
    """
    per_product = (
        reviews.filter(F.col(value).isNotNull())
        .groupBy("product_id", F.col(value).alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cats = products.select("product_id", F.lower("category").alias("category"))
    return per_product.join(cats, "product_id").groupBy("category", "v").agg(F.sum("n").cast("bigint").alias("n"))


def histogram(counts: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """``(category, bin, lower, upper, n)`` from weighted values ``(category, v, n)``."""
    bounds = counts.groupBy("category").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    bounds = bounds.select(
        "category",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    edge_count = F.aggregate(
        F.sequence(F.lit(1), F.lit(bins - 1)),
        F.lit(0),
        lambda acc, i: acc + F.when(F.col("lo") + i.cast("double") * F.col("w") <= F.col("v"), 1).otherwise(0),
    )
    per_bin = (
        counts.join(bounds, "category")
        .withColumn("bin", edge_count)
        .groupBy("category", "bin")
        .agg(F.sum("n").alias("n"))
    )
    all_bins = bounds.select("category", "lo", "hi", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return all_bins.join(per_bin, ["category", "bin"], "left").select(
        "category",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin").cast("double") * F.col("w")).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1).cast("double") * F.col("w"))
        .alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def rating_histogram(reviews: DataFrame, products: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    return histogram(category_values(reviews, products, "rating"), bins)


def helpfulness_histogram(reviews: DataFrame, products: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    return histogram(category_values(reviews, products, "helpfulness"), bins)
