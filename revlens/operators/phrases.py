"""Operators over stored key-phrase payloads: decoding, re-selection and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import KEY_PHRASES, parse_phrases
from revlens.operators.joins import broadcast_if_small


def key_phrase_entries(review_metrics: DataFrame) -> DataFrame:
    """Every phrase entry of every key-phrase payload (repeats kept):
    ``(review_id, phrase, score, sentence)``. Unparseable payloads give nothing."""
    return (
        review_metrics.filter(F.col("metric_type") == KEY_PHRASES)
        .select("review_id", F.explode(parse_phrases("metric")).alias("p"))
        .select("review_id", F.col("p.phrase").alias("phrase"), F.col("p.score").alias("score"), F.col("p.sentence").alias("sentence"))
    )


def key_phrase_rows(review_metrics: DataFrame) -> DataFrame:
    """Distinct decoded phrase entries per review."""
    return key_phrase_entries(review_metrics).distinct()


def select_key_phrases(
    entries: DataFrame, low: float = 0.2, high: float = 0.7, n: int = 5, descending: bool = True
) -> DataFrame:
    """Keep entries with ``low < score <= high``, rank them per review and keep ``n``.

    With ``descending`` (the stored default) the highest scores come first,
    which under the keyword statistic are the weakest phrases; pass
    ``low=0, descending=False`` for the strongest. Ties go by phrase, then
    sentence. Reviews left without an entry give no rows.
    """
    score_order = F.desc("score") if descending else F.asc("score")
    w = Window.partitionBy("review_id").orderBy(score_order, F.asc("phrase"), F.asc("sentence"))
    return (
        entries.filter((F.col("score") > low) & (F.col("score") <= high))
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("review_id", F.col("rank").cast("int").alias("rank"), "phrase", "score", "sentence")
    )


def review_phrases(review_metrics: DataFrame) -> DataFrame:
    """Distinct ``(review_id, phrase)`` pairs: each phrase counted once per review."""
    return key_phrase_entries(review_metrics).select("review_id", "phrase").distinct()


def negative_phrase_counts(
    review_metrics: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    above: float = 0.5,
    below: float = 2.0,
) -> DataFrame:
    """Per lower-cased category and phrase: helpful, low-rated processed reviews holding it."""
    picked = reviews.filter(F.col("processed") & (F.col("helpfulness") > above) & (F.col("rating") < below)).select(
        "review_id", "product_id"
    )
    cats = products.select("product_id", F.lower("category").alias("category"))
    return (
        review_phrases(review_metrics)
        .join(picked, "review_id")
        .join(cats, "product_id")
        .groupBy("category", "phrase")
        .agg(F.count(F.lit(1)).alias("num_reviews"))
    )


def phrase_counts_by_rating(review_metrics: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per rating (as stored) and phrase: reviews holding the phrase."""
    return (
        review_phrases(review_metrics)
        .join(reviews.select("review_id", "rating"), "review_id")
        .groupBy("rating", "phrase")
        .agg(F.count(F.lit(1)).alias("num_reviews"))
    )


def frequent_phrases(review_metrics: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Phrases occurring at least ``support * N`` times among all N phrase entries.

    Counts are exact (a partial aggregate per phrase), which is within any
    error bound; the cut is placed midway between ``support - error`` and
    ``support`` so that no phrase under ``(support - error) * N`` is reported.
    """
    counts = key_phrase_entries(review_metrics).groupBy("phrase").agg(F.count(F.lit(1)).alias("est_count"))
    total = key_phrase_entries(review_metrics).agg(F.count(F.lit(1)).alias("N")).first()["N"]
    cut = (support - error / 2.0) * float(total)
    return counts.filter(F.col("est_count") >= F.lit(cut)).select("phrase", "est_count")


def phrase_ratings(phrases: DataFrame, chunks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean rating of a product's reviews with and without each of its phrases.

    ``phrases`` has ``product_id, phrase``; ``chunks`` has ``review_id, product_id,
    rating, chunk``. A review counts once for a phrase however often it has the
    chunk. Phrases without a mention and products without a review stay; a mean
    over no ratings is null.
    """
    wanted = phrases.select("product_id", "phrase").distinct()
    said = chunks.select("product_id", F.col("chunk").alias("phrase"), "review_id", "rating")
    mentions = (
        said.join(broadcast_if_small(wanted), ["product_id", "phrase"], "left_semi")
        .distinct()
        .groupBy("product_id", "phrase")
        .agg(F.count(F.lit(1)).alias("mentions"), F.sum("rating").alias("with_sum"), F.count("rating").alias("with_n"))
    )
    totals = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("num_reviews"), F.sum("rating").alias("all_sum"), F.count("rating").alias("all_n")
    )
    number = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("num_reviews", "mentions", "with_sum", "with_n", "all_sum", "all_n")}
    joined = wanted.join(mentions, ["product_id", "phrase"], "left").join(totals, "product_id", "left").withColumns(number)
    return joined.select(
        "product_id", "phrase", "num_reviews", "mentions",
        F.try_divide("with_sum", "with_n").alias("mention_rating"),
        F.try_divide(F.col("all_sum") - F.col("with_sum"), F.col("all_n") - F.col("with_n")).alias("other_rating"),
    )
