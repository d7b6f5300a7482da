"""Cleaning the review store, so that all declared keys and lengths hold.

Orphans go first, along the foreign keys: reviews and topic rows of unknown
products, then key phrases of unknown reviews, those just removed included. Of
the metric rows that share a key one stays. Too long texts are cut. Each table is
replaced in one commit, after its removed rows are set aside. A stop leaves every
table either old or new, and a second run does the rest.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import MAX_TEXT_CHARS, MAX_TITLE_CHARS
from revlens.operators.joins import broadcast_if_small
from revlens.plans.store import COLUMNS, ReviewStore, new_run_folder

REMOVED = "table_name string, reason string, row string"
SUMMARY = "table_name string, rows_before bigint, orphans bigint, repeats bigint, shortened bigint, rows_after bigint"
ORPHAN, REPEAT = "orphan", "repeat"


def tag_orphans(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Add ``reason``: 'orphan' where ``key`` is null or not among the parents', else null."""
    known = broadcast_if_small(parents.select(key).distinct()).withColumn("known", F.lit(True))
    return rows.join(known, key, "left").withColumn("reason", F.when(F.col("known").isNull(), ORPHAN)).drop("known")


def tag_repeats(rows: DataFrame, key: list[str]) -> DataFrame:
    """Give the reason 'repeat' to all but one of the remaining rows of each key; null counts as a value.

    Equal rows are counted before they meet the others of their key, so a row
    stored very often does not gather in one task.
    """
    columns = [c for c in rows.columns if c != "reason"]
    remaining = rows.where("reason IS NULL")
    counts = remaining.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    value = F.struct(*[F.col(c).alias(f"{c}_") for c in columns if c not in key])
    first = counts.groupBy(*key).agg(F.min(value).alias("first"))
    named = first.select(*[F.col(c).alias(f"first_{c}") for c in key], "first")
    same = F.lit(True)
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"first_{c}"))
    kept = F.when(value.eqNullSafe(F.col("first")), 1).otherwise(0)
    spread = counts.join(named, same).withColumn("kept", kept)
    numbered = spread.withColumn("number", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    reason = F.when((F.col("kept") == 1) & (F.col("number") == 1), F.lit(None)).otherwise(REPEAT)
    return rows.where("reason IS NOT NULL").unionByName(numbered.select(*columns, reason.alias("reason")))


def clean_table(store: ReviewStore, name: str, tagged: DataFrame, text: str | None = None, longest: int = 0) -> tuple:
    """Replace one table by its rows without a reason, ``text`` cut to ``longest``; returns its line of the summary."""
    columns = [c for c, _ in COLUMNS[name]]
    tagged = store.stage(tagged.select(*columns, "reason"), f"tagged-{name}")
    long = F.col("reason").isNull() & (F.char_length(text) > longest) if text else F.lit(False)
    is_orphan, is_repeat = F.col("reason") == ORPHAN, F.col("reason") == REPEAT
    counts = tagged.agg(*[F.count_if(c) for c in (F.lit(True), is_orphan, is_repeat, long, F.col("reason").isNull())]).first()
    if counts[1] or counts[2] or counts[3]:
        removed = tagged.where("reason IS NOT NULL").select(F.lit(name).alias("table_name"), "reason", F.to_json(F.struct(*columns)).alias("row"))
        removed.write.parquet(f"{store.root}/removed/{name}-{len(store.committed(f'{store.root}/{name}/table-*')):08d}-{uuid4().hex}")
        kept = tagged.where("reason IS NULL")
        store.replace(name, kept.withColumn(text, F.substring(text, 1, longest)) if text else kept)
    return (name, *counts)


def clean_store(store: ReviewStore) -> DataFrame:
    """Clean the four store tables.

    One row per table: ``table_name, rows_before``, ``orphans`` and ``repeats`` (rows
    removed for each reason), ``shortened`` (remaining rows whose text was cut) and
    ``rows_after``. A clean table is left as it is.
    """
    products = store.products().withColumn("reason", F.lit(None).cast("string"))
    summary = [clean_table(store, "products", products, "title", MAX_TITLE_CHARS)]
    products = store.products()
    summary.append(clean_table(store, "reviews", tag_orphans(store.reviews(), products, "product_id"), "summary", MAX_TEXT_CHARS))
    for name, parents, key in (("review_metrics", store.reviews(), "review_id"), ("product_metrics", products, "product_id")):
        tagged = tag_orphans(store.stored(name), parents, key)
        summary.append(clean_table(store, name, tag_repeats(tagged, [key, "metric_type"])))
    return store.spark.createDataFrame(summary, SUMMARY)


def removed_rows(store: ReviewStore) -> DataFrame:
    """``table_name, reason, row`` (as JSON) of all rows that cleaning took out of the store.

    A cleaning that stopped before it replaced the table is repeated with the same
    rows, so of folders with one number only one counts.
    """
    folders = {path.rsplit("-", 1)[0]: path for path in store.committed(f"{store.root}/removed/*")}
    return store.spark.read.schema(REMOVED).parquet(*folders.values()) if folders else store.spark.createDataFrame([], REMOVED)


def clean_review_store(spark: SparkSession, folder: str) -> DataFrame:
    """What cleaning the folder's store removed and cut."""
    return clean_store(ReviewStore(spark, new_run_folder(spark, "clean"), base=folder))
