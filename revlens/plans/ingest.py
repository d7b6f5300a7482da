"""The dump load, and the delivery checks that read the same parsed records.

``ingest`` loads every manifest file not yet in the store: it folds the
files' lines into records, sets aside records that cannot load, appends the
products seen first, and appends the reviews under ids that continue the
stored ones. Files that already have reviews are skipped, and every append
is keyed so that a rerun after a stop adds no duplicate rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import loading, rating_breaks
from revlens.operators.joins import broadcast_if_small
from revlens.operators.records import fold_records, project_reviews, split_rejects
from revlens.operators.sequence import DEFAULT_BLOCK
from revlens.plans.store import ReviewStore, new_run_folder
from revlens.sources.tables import Tables

REVIEW_COLUMNS = ["review_id", "product_id", "helpfulness", "rating", "summary", "file_name", "record_no"]


@dataclass
class IngestResult:
    products: DataFrame
    reviews: DataFrame
    rejects: DataFrame


def pending_lines(manifest: DataFrame, dump_lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Lines of the manifest files the store has not loaded yet."""
    pending = broadcast_if_small(loading.pending_files(manifest, reviews).select("file_name"))
    return dump_lines.join(pending, "file_name", "left_semi")


def ingest(store: ReviewStore, manifest: DataFrame, dump_lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> IngestResult:
    """Load the pending dump files into the store; returns the appended rows."""
    lines = pending_lines(manifest, dump_lines, store.stored("reviews"))
    records = store.stage(fold_records(lines, block_size), "records")
    return load_records(store, records, block_size)


def load_records(store: ReviewStore, records: DataFrame, block_size: int = DEFAULT_BLOCK) -> IngestResult:
    """Append parsed records to the store: new products, rejects, then reviews.

    Write order: products, then rejects, then reviews. A file counts as
    loaded once its reviews are committed, so a stop before that point makes
    the next run redo the file, and the anti-joins on product id and on
    (file_name, record_no) keep the earlier appends from repeating.
    """
    valid, rejects = split_rejects(records)
    products = store.append("products", loading.new_products(valid, store.stored("products")))
    # Earlier appends can only hold rows of the files being loaded; filtering
    # the stored keys by that short list before the anti-joins keeps the whole
    # review table out of the shuffle.
    files = broadcast_if_small(records.select("file_name").distinct())
    known = store.rejects().select("file_name", "record_no").join(files, "file_name", "left_semi")
    rejects = store.append("rejects", rejects.join(known, ["file_name", "record_no"], "left_anti"))
    stored = store.stored("reviews")
    loaded = stored.select("file_name", "record_no").join(files, "file_name", "left_semi")
    fresh = valid.join(loaded, ["file_name", "record_no"], "left_anti")
    start = loading.max_review_id(stored)
    reviews = store.append("reviews", loading.number_reviews(fresh, start, block_size))
    return IngestResult(products, reviews, rejects)


def repair(store: ReviewStore, dump_lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> IngestResult:
    """Complete files that were loaded in part from a new delivery of them; returns the appended rows.

    A record is missing when no stored review has its file name and number. Stored
    reviews stay as they are, also where the delivery differs, and files never
    loaded are left to ``ingest``. After a stop, a second run adds what is still missing.
    """
    loaded = broadcast_if_small(loading.loaded_files(store.stored("reviews")))
    again = dump_lines.join(loaded, "file_name", "left_semi")
    return load_records(store, store.stage(fold_records(again, block_size), "records"), block_size)


def quarantine(store: ReviewStore, manifest: DataFrame, dump_lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Write the rejected records of pending files to the rejects table; returns them."""
    lines = pending_lines(manifest, dump_lines, store.stored("reviews"))
    _, rejects = split_rejects(fold_records(lines, block_size))
    known = store.rejects().select("file_name", "record_no")
    return store.append("rejects", rejects.join(known, ["file_name", "record_no"], "left_anti"))


def upsert_products(store: ReviewStore, manifest: DataFrame, dump_lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Append products first seen in pending files; returns the product table after the insert."""
    lines = pending_lines(manifest, dump_lines, store.stored("reviews"))
    valid, _ = split_rejects(fold_records(lines, block_size))
    store.append("products", loading.new_products(valid, store.stored("products")))
    return store.stored("products")


def export_json_lines(records: DataFrame, path: str) -> DataFrame:
    """Write records as JSON Lines (one object per record) and read them back.

    Each line is ``{"file_name": ..., "record_no": ..., "record": {key: value}}``.
    Returns ``(file_name, record_no, record)`` with ``record`` the JSON object
    of the record's fields, decoded from what was written.
    """
    records.select(
        F.to_json(F.struct("file_name", "record_no", F.col("fields").alias("record"))).alias("value")
    ).write.text(path)
    back = records.sparkSession.read.text(path).select(
        F.from_json("value", "file_name string, record_no bigint, record map<string,string>").alias("r")
    )
    return back.select("r.file_name", "r.record_no", F.to_json("r.record").alias("record"))


# -- whole-folder entry points ----------------------------------------------


def _fresh_store(spark: SparkSession, folder: str, label: str) -> ReviewStore:
    return ReviewStore(spark, new_run_folder(spark, label), base=folder)


def ingest_review_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending dumps of a folder's manifest into a fresh store layer; the new reviews."""
    t = Tables(spark, folder)
    result = ingest(_fresh_store(spark, folder, "ingest"), t.dump_manifest, t.dump_lines)
    return result.reviews.select(*REVIEW_COLUMNS)


def parse_dump_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump file's lines folded into ``(file_name, record_no, fields)``."""
    return fold_records(Tables(spark, folder).dump_lines)


def project_review_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed review fields of every parsed record that names a product."""
    return project_reviews(fold_records(Tables(spark, folder).dump_lines))


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records of the pending files, written to the rejects table."""
    t = Tables(spark, folder)
    return quarantine(_fresh_store(spark, folder, "quarantine"), t.dump_manifest, t.dump_lines)


def upsert_products_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """The product table after inserting the products first seen in pending files."""
    t = Tables(spark, folder)
    return upsert_products(_fresh_store(spark, folder, "products"), t.dump_manifest, t.dump_lines)


def dump_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file: records that would load, be rejected or be dropped; loaded and listed flags."""
    t = Tables(spark, folder)
    stats = loading.file_stats(fold_records(t.dump_lines))
    loaded = loading.loaded_files(t.reviews).withColumn("loaded", F.lit(True))
    stats = stats.join(loaded, "file_name", "left").withColumn("loaded", F.coalesce(F.col("loaded"), F.lit(False)))
    return loading.listed_flag(stats, t.dump_manifest).select(
        "file_name", "records", "dropped", "rejected", "valid", "loaded", "listed"
    )


def cross_category_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose dump records appear under more than one category."""
    return loading.cross_category_products(fold_records(Tables(spark, folder).dump_lines))


def title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose dump records give more than one title, with the title kept."""
    return loading.title_conflicts(fold_records(Tables(spark, folder).dump_lines))


def list_pending_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest files the store has not loaded yet."""
    t = Tables(spark, folder)
    return loading.pending_files(t.dump_manifest, t.reviews)


def export_records_json(spark: SparkSession, folder: str) -> DataFrame:
    """All parsed records written as JSON Lines, read back as ``(file_name, record_no, record)``."""
    path = new_run_folder(spark, "records-json")
    return export_json_lines(fold_records(Tables(spark, folder).dump_lines), path)


def loaded_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded dump file: review count, id range, last record number, listed flag."""
    t = Tables(spark, folder)
    return loading.loaded_file_summary(t.reviews, t.dump_manifest)



# -- the same results as DuckDB SQL, over views named like the tables ---------

LIST_PENDING_DUMPS_SQL = r"""
WITH names AS (
  SELECT DISTINCT trim(regexp_extract(trim(url, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[^/]*$'),
                       ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS file_name
  FROM dump_manifest
)
SELECT file_name, split_part(file_name, '.', 1) AS category FROM names
WHERE file_name <> '' AND file_name NOT IN (SELECT file_name FROM reviews WHERE file_name IS NOT NULL)
"""

LOADED_FILE_SUMMARY_SQL = r"""
WITH listed AS (
  SELECT DISTINCT regexp_extract(trim(url, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '/([^/]*)$', 1) AS file_name
  FROM dump_manifest
)
SELECT r.file_name, count(*) AS num_reviews, min(review_id) AS first_review_id, max(review_id) AS last_review_id,
       max(record_no) AS max_record_no, bool_or(l.file_name IS NOT NULL) AS listed
FROM reviews r LEFT JOIN listed l ON l.file_name = r.file_name AND l.file_name <> ''
GROUP BY r.file_name
"""


def repair_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews missing from the folder's loaded files, appended from its dump lines."""
    store = ReviewStore(spark, new_run_folder(spark, "repair"), base=folder)
    return repair(store, Tables(spark, folder).dump_lines).reviews.select(*REVIEW_COLUMNS)


def find_rating_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """When each product's ratings changed most, to spot products that got better or worse."""
    records = fold_records(Tables(spark, folder).dump_lines)
    return rating_breaks.find_rating_breaks(rating_breaks.timed_ratings(records))
