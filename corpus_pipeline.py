"""Prepare a text corpus for training: filter, deduplicate, mix and pack.

``run(spark, folder)`` takes the ``documents`` of a folder of Parquet tables
through all stages. Every stage sees only what the one before it kept; its
result is written to the shared scratch folder and read back, so a lost executor
repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import exact_dedup, mixing, packing, simhash, toxicity
from revlens.llm.common import written
from revlens.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the lexicon, weighted by the folder's labels, finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.learned_model(docs, read_table(spark, folder, "labels")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents that are equal but for white space."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by similar fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Read the sources by their weights; documents of scarce sources come twice."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill training sequences with the documents' tokens, similar documents together."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_copies),
    ("near duplicates", remove_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed training sequences of a folder's documents, one row per piece of a document."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
