"""The key-phrase job: score every pending review, store up to five phrases, flag it.

Pending reviews are those without a stored key-phrase payload. A review whose
text gives no phrase inside the score band gets no payload and stays pending,
so progress counts only reviews that really have phrases. Payloads are
appended once per review: a rerun after a stop skips reviews whose payload
was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import keywords
from revlens.operators.text import by_review
from revlens.plans.store import ReviewStore, new_run_folder
from revlens.sources.tables import Tables


def extract_key_phrases_job(
    store: ReviewStore, low: float = 0.2, high: float = 0.7, n: int = 5, descending: bool = True
) -> DataFrame:
    """Append key-phrase payloads for the store's pending reviews; returns the appended rows."""
    reviews = store.reviews()
    pending = by_review(reviews.filter(~F.col("processed")).select("review_id", "summary"))
    choice = (low, high, n, descending)
    scored = keywords.score_keywords(pending, partitioned=True, choice=choice)
    payloads = keywords.key_phrase_payloads(keywords.choose_key_phrases(scored, *choice))
    done = store.review_metrics().filter(F.col("metric_type") == "key_phrases").select("review_id").distinct()
    return store.append("review_metrics", payloads.join(done, "review_id", "left_anti"))


def extract_key_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Run the key-phrase job over a folder's store in a fresh store layer; the new payloads."""
    store = ReviewStore(spark, new_run_folder(spark, "key-phrases"), base=folder)
    return extract_key_phrases_job(store)


def score_review_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate phrase of every stored review with its keyword score (lower is better)."""
    return keywords.score_keywords(Tables(spark, folder).reviews)
