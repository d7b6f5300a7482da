"""Key-phrase extraction as a Structured Streaming job over appended reviews.

Each micro-batch of new review rows is scored like the batch job; payloads
are appended only for reviews without one, so a replayed micro-batch adds
nothing, and Spark's checkpoint keeps the stream's progress across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.functions.columns import KEY_PHRASES
from revlens.operators import keywords
from revlens.operators.text import by_review
from revlens.plans.store import SCHEMAS, ReviewStore
from revlens.streaming.ingest_stream import exact_glob


def read_review_stream(spark, path: str) -> DataFrame:
    """Stored reviews as a stream from a snapshot file, or from the folder that a store appends reviews to.

    Every append of a store is a folder of its own, so folders are searched.
    """
    reader = spark.readStream.schema(SCHEMAS["reviews"])
    if path.rstrip("/").endswith(".parquet"):
        return reader.parquet(exact_glob(path))
    return reader.option("recursiveFileLookup", "true").parquet(path)


class KeyPhraseStream:
    """Scores every micro-batch of reviews and appends their key-phrase payloads to ``store``."""

    def __init__(self, store: ReviewStore, low: float = 0.2, high: float = 0.7, n: int = 5):
        self.store, self.low, self.high, self.n = store, low, high, n

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        done = self.store.review_metrics().filter(F.col("metric_type") == KEY_PHRASES).select("review_id").distinct()
        pending = by_review(
            batch.filter(~F.coalesce(F.col("processed"), F.lit(False)))
            .select("review_id", "summary")
            .join(done, "review_id", "left_anti")
        )
        choice = (self.low, self.high, self.n, True)
        scored = keywords.score_keywords(pending, partitioned=True, choice=choice)
        payloads = keywords.key_phrase_payloads(keywords.choose_key_phrases(scored, *choice))
        fresh = payloads.join(done, "review_id", "left_anti")
        self.store.append("review_metrics", fresh)

    def start(self, reviews: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
        writer = reviews.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()


def stream_key_phrases(store: ReviewStore, reviews_path: str) -> DataFrame:
    """Run the key-phrase stream over the reviews available now; returns the payloads it appended."""
    query = KeyPhraseStream(store).start(read_review_stream(store.spark, reviews_path), f"{store.root}/_checkpoints/key-phrases")
    query.awaitTermination()
    return store.appended("review_metrics")
