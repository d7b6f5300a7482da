"""Whole-folder entry points of the streaming jobs and the full job chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import reports, summaries
from revlens.plans.ingest import ingest
from revlens.plans.key_phrases import extract_key_phrases_job
from revlens.plans.store import ReviewStore, new_run_folder
from revlens.plans.topic_job import extract_topics_job
from revlens.sources.tables import Tables, table_path
from revlens.streaming.ingest_stream import stream_ingest
from revlens.streaming.key_phrase_stream import stream_key_phrases as run_key_phrase_stream


def stream_ingest_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """The dump load run as a stream over the folder's dump lines; the reviews it appended."""
    store = ReviewStore(spark, new_run_folder(spark, "stream-ingest"), base=folder)
    return stream_ingest(store, lambda: Tables(spark, folder).dump_manifest, table_path(folder, "dump_lines"))


def stream_key_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Key-phrase extraction run as a stream over the folder's reviews; the payloads it appended."""
    store = ReviewStore(spark, new_run_folder(spark, "stream-key-phrases"), base=folder)
    return run_key_phrase_stream(store, table_path(folder, "reviews"))


def run_all_jobs(store: ReviewStore, manifest: DataFrame, dump_lines: DataFrame, lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Load new dumps, extract key phrases, fit topics; then the store's progress counts."""
    ingest(store, manifest, dump_lines)
    extract_key_phrases_job(store)
    extract_topics_job(store, lemmas, lexicon)
    return reports.store_summary_counts(store.reviews(), store.products(), store.product_metrics())


def run_review_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain over a folder's snapshot, in a fresh store layer."""
    t = Tables(spark, folder)
    store = ReviewStore(spark, new_run_folder(spark, "jobs"), base=folder)
    return run_all_jobs(store, t.dump_manifest, t.dump_lines, t.lemmas, t.lexicon)


def summarize_reviews_extractive(spark: SparkSession, folder: str) -> DataFrame:
    """Extractive summaries of every stored review within 200 words."""
    return summaries.summarize_extractive(Tables(spark, folder).reviews)
