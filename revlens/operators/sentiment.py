"""One classifier per product category that tells negative from positive reviews.

All categories are fitted at once as one table ``(category, word, weight)``. The
weights start from how often each word stands in negative and in positive reviews
(naive Bayes, words that are missing included). Some steps of logistic regression
follow, each one gradient over all training reviews. The step of a word is divided by
a bound on its curvature, so no step makes the fit worse, whatever the data.
A category may be of any size: its reviews are spread over all tasks, and only sums
for each word are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import lower_category, strip_ascii
from revlens.operators.checkpoints import materialize
from revlens.operators.joins import broadcast_if_small

NEGATIVE_BELOW, POSITIVE_ABOVE = 2.0, 4.0
HELD_OUT = 5
STEPS = 5
# The word that every review has; its weight is the category's base rate.
EVERY = ""


def labelled_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """``review_id, category, label, held_out, summary`` of reviews with a text and a known product.

    ``label`` is negative, positive or null for ratings between. Labelled reviews
    whose id is divisible by ``HELD_OUT`` are kept from training.
    """
    categories = products.groupBy("product_id").agg(F.min(lower_category("category")).alias("category"))
    texts = reviews.where(strip_ascii("summary") != "").join(broadcast_if_small(categories), "product_id")
    label = F.when(F.col("rating") < NEGATIVE_BELOW, "negative").when(F.col("rating") > POSITIVE_ABOVE, "positive")
    held_out = F.coalesce(label.isNotNull() & (F.col("review_id") % HELD_OUT == 0), F.lit(False))
    return texts.select("review_id", "category", label.alias("label"), held_out.alias("held_out"), "summary")


def distinct_words(text: str) -> Column:
    """The different words of a text in lower case, with the one that every review has."""
    return F.array_union(F.array(F.lit(EVERY)), F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(\p{L}+)"), 1))


def fit_sentiment(reviews: DataFrame, steps: int = STEPS) -> DataFrame:
    """``category, word, weight``: one model for each category with training reviews of both labels.

    Takes the result of ``labelled_reviews``. Both labels count alike, however many
    reviews have them.
    """
    training = reviews.where("label IS NOT NULL AND NOT held_out").withColumn("words", distinct_words("summary"))
    positive = (F.col("label") == "positive").cast("int").alias("positive")
    words = materialize(training.select("category", "review_id", positive, F.size("words").alias("n_words"), F.explode("words").alias("word")))
    counts = words.groupBy("category", "word").agg(F.sum("positive").alias("good"), F.sum(1 - F.col("positive")).alias("bad"))
    totals = counts.where(F.col("word") == EVERY).where("good > 0 AND bad > 0").select("category", F.col("good").alias("all_good"), F.col("bad").alias("all_bad"))
    totals = broadcast_if_small(materialize(totals))
    in_good, in_bad = (F.col("good") + 1) / (F.col("all_good") + 2), (F.col("bad") + 1) / (F.col("all_bad") + 2)
    missing = F.log((1 - in_good) / (1 - in_bad))
    rates = counts.where(F.col("word") != EVERY).join(totals, "category").select("category", "word", (F.log(in_good / in_bad) - missing).alias("weight"), missing.alias("missing"))
    base = rates.groupBy("category").agg(F.sum("missing").alias("weight")).select("category", F.lit(EVERY).alias("word"), "weight")
    weights = materialize(rates.drop("missing").unionByName(base))
    share = F.when(F.col("positive") == 1, 0.5 / F.col("all_good")).otherwise(0.5 / F.col("all_bad"))
    words = words.join(totals, "category").withColumn("share", share)
    for _ in range(steps):
        margin = F.sum("weight").over(Window.partitionBy("category", "review_id"))
        missed = words.join(broadcast_if_small(weights), ["category", "word"]).withColumn("missed", F.col("positive") - chance(margin))
        change = F.sum(F.col("share") * F.col("missed")) / F.sum(F.col("share") * F.col("n_words") / 4)
        changed = missed.groupBy("category", "word").agg((F.first("weight") + change).alias("weight"))
        weights = materialize(changed)
    return weights


def chance(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def score_sentiment(reviews: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``positive``, the chance that a review is positive, from ``category`` and ``summary``.

    Null where the category has no model. New words change nothing. Each ``review_id``
    must stand once.
    """
    words = reviews.select("review_id", "category", F.explode(distinct_words("summary")).alias("word"))
    margins = words.join(broadcast_if_small(weights), ["category", "word"]).groupBy("review_id").agg(F.sum("weight").alias("margin"))
    return reviews.join(margins, "review_id", "left").withColumn("positive", chance(F.col("margin"))).drop("margin")


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """``category, num_reviews, accuracy``: the share of held-out reviews on the right side of one half."""
    right = (F.col("positive") > 0.5) == (F.col("label") == "positive")
    return scored.where("held_out AND positive IS NOT NULL").groupBy("category").agg(
        F.count(F.lit(1)).alias("num_reviews"), F.avg(right.cast("int")).alias("accuracy")
    )
