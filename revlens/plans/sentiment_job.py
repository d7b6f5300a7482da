"""Fitting, storing and applying the sentiment models of a review store."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import sentiment
from revlens.plans.store import ReviewStore, new_run_folder

WEIGHTS = "category string, word string, weight double"


def train(store: ReviewStore) -> DataFrame:
    """Fit a model per category on the stored reviews and store them; returns the weights."""
    reviews = sentiment.labelled_reviews(store.reviews(), store.products())
    number = len(store.committed(f"{store.root}/sentiment/model-*"))
    sentiment.fit_sentiment(reviews).write.parquet(f"{store.root}/sentiment/model-{number:08d}-{uuid4().hex}")
    return stored_weights(store)


def stored_weights(store: ReviewStore) -> DataFrame:
    """The weights stored last; none before the first training."""
    models = store.committed(f"{store.root}/sentiment/model-*")
    return store.spark.read.schema(WEIGHTS).parquet(models[-1]) if models else store.spark.createDataFrame([], WEIGHTS)


def score(store: ReviewStore, reviews: DataFrame) -> DataFrame:
    """``review_id, category, label, held_out, positive`` of any reviews of the store's products, by the stored models."""
    labelled = sentiment.labelled_reviews(reviews, store.products())
    return sentiment.score_sentiment(labelled, stored_weights(store)).drop("summary")


def train_sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Every review of the folder's store, scored by the model of its category."""
    store = ReviewStore(spark, new_run_folder(spark, "sentiment"), base=folder)
    train(store)
    return score(store, store.reviews())


def sentiment_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the sentiment models on held-out reviews, per category."""
    return sentiment.held_out_accuracy(train_sentiment_classifier(spark, folder))
