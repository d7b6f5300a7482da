"""Copying the review store to and from a relational database over JDBC.

Both directions run on the executors: writes go out in insert batches per
partition, and reads are split into parallel range queries on a numeric
column. The database must be reachable from every executor, and its JDBC
driver must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = ("products", "reviews", "review_metrics", "product_metrics")
BATCH_SIZE = 1000

# Reviews of products the topic job has not attempted, as a query the
# database runs; no value from the data is ever written into the text.
PENDING_PRODUCT_REVIEWS_QUERY = (
    "SELECT r.review_id, r.product_id, r.helpfulness, r.rating, r.summary "
    "FROM reviews r JOIN products p ON p.product_id = r.product_id "
    "WHERE p.processed = FALSE"
)


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = BATCH_SIZE) -> None:
    """Replace ``table`` with the rows of ``df``, inserting ``batch_size`` rows per round trip."""
    df.write.mode("overwrite").option("batchsize", str(batch_size)).jdbc(url, table, properties=properties)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """A whole table; with a partition column and bounds, read as parallel range queries."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=properties
    )


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """The result of a query the database runs, optionally split on a numeric column."""
    return read_table(spark, url, f"({query}) q", properties, partition_column, lower, upper, partitions)


def export_store(
    tables: dict[str, DataFrame], url: str, properties: dict[str, str], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write each store table and read back its row count: ``(table_name, rows)``."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        write_table(df, url, name, properties, batch_size)
        n = read_query(spark, url, f"SELECT COUNT(*) AS n FROM {name}", properties).first()[0]
        counts.append((name, int(n)))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def import_pending_product_reviews(
    spark: SparkSession, url: str, properties: dict[str, str], lower: int, upper: int, partitions: int = 8
) -> DataFrame:
    """Reviews of unattempted products, read through the database's own join, split on review_id."""
    return read_query(spark, url, PENDING_PRODUCT_REVIEWS_QUERY, properties, "review_id", lower, upper, partitions)
