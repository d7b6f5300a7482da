"""Reading the review store and the dump tables from a folder of Parquet tables.

Each table ``name`` lives at ``<folder>/<name>.parquet`` (a file or a
directory of part files). Column selection and filters written after the
read are pushed into the Parquet scan by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = ("products", "reviews", "review_metrics", "product_metrics")
DUMP_TABLES = ("dump_manifest", "dump_lines")
LOOKUP_TABLES = ("lemmas", "lexicon")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder: ``Tables(spark, folder).reviews``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
