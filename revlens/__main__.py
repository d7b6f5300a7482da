"""Command line: run the review jobs against a store.

    python -m revlens ingest  --store ROOT [--snapshot DIR] --manifest links.txt --dumps DUMP_DIR
    python -m revlens phrases --store ROOT [--snapshot DIR]
    python -m revlens topics  --store ROOT [--snapshot DIR] --lookups DIR
    python -m revlens counts  --store ROOT [--snapshot DIR]

``--snapshot`` names a read-only folder of ``<table>.parquet`` tables the
store starts from; ``--lookups`` a folder holding ``lemmas.parquet`` and
``lexicon.parquet``. Submit with ``spark-submit -m revlens ...`` or run
with a local Spark.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from revlens.operators.reports import store_summary_counts
from revlens.plans.ingest import ingest
from revlens.plans.key_phrases import extract_key_phrases_job
from revlens.plans.store import ReviewStore
from revlens.plans.topic_job import extract_topics_job
from revlens.sources.dumps import read_dump_lines, read_manifest
from revlens.sources.tables import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="revlens")
    parser.add_argument("job", choices=["ingest", "phrases", "topics", "counts"])
    parser.add_argument("--store", required=True)
    parser.add_argument("--snapshot")
    parser.add_argument("--manifest")
    parser.add_argument("--dumps")
    parser.add_argument("--lookups")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"revlens-{args.job}").getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    store = ReviewStore(spark, args.store, base=args.snapshot)
    if args.job == "ingest":
        result = ingest(store, read_manifest(spark, args.manifest), read_dump_lines(spark, args.dumps))
        print(f"reviews appended: {result.reviews.count()}, rejected: {result.rejects.count()}")
    elif args.job == "phrases":
        print(f"key-phrase payloads appended: {extract_key_phrases_job(store).count()}")
    elif args.job == "topics":
        lemmas, lexicon = read_table(spark, args.lookups, "lemmas"), read_table(spark, args.lookups, "lexicon")
        stored, attempts = extract_topics_job(store, lemmas, lexicon)
        print(f"topic rows appended: {stored.count()}, products attempted: {attempts.count()}")
    store_summary_counts(store.reviews(), store.products(), store.product_metrics()).show(truncate=False)


if __name__ == "__main__":
    main()
