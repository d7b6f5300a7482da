"""The review store as named tables of the session's catalog.

Reviews and their metrics are bucketed by ``review_id``, so queries that join
them read matching buckets side by side and shuffle neither table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans.store import new_run_folder
from revlens.sources.tables import STORE_TABLES, read_table

# Tables that are joined on a key of their own.
BUCKET_KEYS = {"reviews": "review_id", "review_metrics": "review_id"}


def table_name(spark: SparkSession, name: str) -> str:
    """The name with its database, which a temporary view of the same name can't hide."""
    return f"`{spark.catalog.currentDatabase()}`.`{name}`"


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], buckets: int | None = None) -> None:
    """Publish DataFrames under their names, in place of earlier tables of these names.

    Each run writes to a folder of its own and then turns the name to it: the
    files of an earlier run stay, and other tables are not touched. ``buckets``
    is the session's number of shuffle partitions unless given; choose it so
    that one bucket fits a task.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_run_folder(spark, "tables")
    for name, table in tables.items():
        key = BUCKET_KEYS.get(name)
        # One task per bucket writes one file per bucket.
        writer = (table.repartition(buckets, key) if key else table).write.format("parquet").mode("overwrite")
        if key:
            writer = writer.bucketBy(buckets, key).sortBy(key)
        writer.option("path", f"{folder}/{name}").saveAsTable(table_name(spark, name))


def list_tables(spark: SparkSession, names: tuple[str, ...] = STORE_TABLES) -> DataFrame:
    """``table_name, num_rows, column_names`` of published tables, read back by name."""

    def described(name: str) -> DataFrame:
        table = spark.table(table_name(spark, name))
        columns = F.array(*(F.lit(c) for c in table.columns))
        return table.agg(F.count(F.lit(1)).alias("num_rows")).select(F.lit(name).alias("table_name"), "num_rows", columns.alias("column_names"))

    return reduce(DataFrame.unionByName, map(described, names))


def publish_store_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the folder's four store tables as they are, and list them."""
    publish_tables(spark, {name: read_table(spark, folder, name) for name in STORE_TABLES})
    return list_tables(spark)
