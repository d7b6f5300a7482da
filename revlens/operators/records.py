"""Dump lines to records, and records to typed review fields.

A dump is a sequence of ``key: value`` lines; any line without a colon (blank
or not) ends the current record. Lines arrive as a table
``(file_name, line_no, line)``; records come out as
``(file_name, record_no, fields map<string,string>)`` numbered from 1 within
each file, counting only records that hold at least one field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import (
    category_of,
    cut_title,
    helpfulness_ratio,
    rating_of,
    review_text,
    strip_ascii,
)
from revlens.operators.sequence import DEFAULT_BLOCK

PRODUCT_ID = "product/productId"
TITLE = "product/title"
HELPFULNESS = "review/helpfulness"
SCORE = "review/score"
HEADLINE = "review/summary"
BODY = "review/text"

# Fields a record needs to load, in the order their absence is reported.
REQUIRED_FIELDS = (TITLE, HELPFULNESS, HEADLINE, BODY)

# The block of lines without a number, which sorts before all others.
NO_BLOCK = -(1 << 62)


def fold_records(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Fold ``(file_name, line_no, line)`` rows into one row per record.

    Lines are stripped of ASCII white space. The key is the text before the
    first ':' and the value starts two characters after it (``'k:abc'``
    gives ``'bc'``). A repeated key keeps its last value. Repeated copies of
    a ``(file_name, line_no)`` row count once.

    Each line gets two running counts over its file: separator lines so far
    (lines sharing that count form one record) and record starts so far (a
    start is a field line right after a separator or at the top of the
    file), which is the record number. Both are two-level prefix sums: a
    window numbers the lines of each block of ``block_size`` line numbers,
    and a small table of per-block totals, one row per block, supplies the
    offsets, so no file has to fit in one task.
    """
    # Never null: a filter on null keys, added for the join alone, would keep it from
    # sharing the shuffled lines with the totals.
    blk = F.coalesce(F.floor(F.col("line_no") / F.lit(block_size)), F.lit(NO_BLOCK))
    in_block = Window.partitionBy("file_name", "_blk").orderBy("line_no")
    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)
    sep = F.col("_sep")
    # A repeated copy of a line sits right after the first one in line order;
    # dropping it there reuses the block windows' shuffle and sort.
    lines_in_blocks = (
        lines.select("file_name", "line_no", strip_ascii("line").alias("text"))
        .withColumn("_blk", blk)
        .withColumn("_copy", F.coalesce(F.lag("line_no", 1).over(in_block) == F.col("line_no"), F.lit(False)))
        .filter(~F.col("_copy"))
        .withColumn("_sep", ~F.col("text").contains(":"))
        .withColumn("_start", ~sep & F.coalesce(F.lag("_sep", 1).over(in_block), F.lit(True)))
        .withColumn("_seps_in", F.sum(sep.cast("int")).over(upto))
        .withColumn("_starts_in", F.sum(F.col("_start").cast("int")).over(upto))
    )
    # One row per block: its totals, and whether a record runs across its top edge.
    blocks = lines_in_blocks.groupBy("file_name", "_blk").agg(
        F.sum(sep.cast("int")).alias("_n_seps"),
        F.sum(F.col("_start").cast("int")).alias("_n_starts"),
        F.min_by(sep, F.col("line_no")).alias("_first_sep"),
        F.max_by(sep, F.col("line_no")).alias("_last_sep"),
    )
    by_file = Window.partitionBy("file_name").orderBy("_blk")
    before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    carried = ~F.col("_first_sep") & (F.lag("_last_sep", 1).over(by_file) == F.lit(False))
    offsets = (
        blocks.withColumn("_carry", F.coalesce(carried, F.lit(False)).cast("int"))
        .withColumn("_real_starts", F.col("_n_starts") - F.col("_carry"))
        .select(
            "file_name",
            "_blk",
            "_carry",
            F.coalesce(F.sum("_n_seps").over(before), F.lit(0)).alias("_seps_off"),
            F.coalesce(F.sum("_real_starts").over(before), F.lit(0)).alias("_starts_off"),
        )
    )
    colon = F.instr(F.col("text"), ":")
    # Last value of every key first (a partial aggregate), so a record with a
    # huge number of repeated lines still reaches its group as one row per
    # distinct key.
    last_values = (
        lines_in_blocks.filter(~sep & F.col("line_no").isNotNull())
        .join(offsets, ["file_name", "_blk"])
        .select(
            "file_name",
            (F.col("_seps_off") + F.col("_seps_in")).alias("_seps"),
            (F.col("_starts_off") + F.col("_starts_in") - F.col("_carry")).cast("bigint").alias("record_no"),
            F.substring(F.col("text"), F.lit(1), colon - 1).alias("key"),
            F.struct(F.col("line_no"), F.substr(F.col("text"), colon + 2).alias("value")).alias("_at"),
        )
        .groupBy("file_name", "_seps", "key")
        .agg(F.min("record_no").alias("record_no"), F.max("_at").alias("_last"))
    )
    return last_values.groupBy("file_name", "_seps").agg(
        F.min("record_no").alias("record_no"),
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct(F.col("key"), F.col("_last.value").alias("value"))))
        ).alias("fields"),
    ).select("file_name", "record_no", "fields")


def field(name: str) -> Column:
    """Value of one record field, or null when the record lacks it."""
    return F.try_element_at(F.col("fields"), F.lit(name))


def has_field(name: str) -> Column:
    return F.map_contains_key(F.col("fields"), F.lit(name))


def with_product(records: DataFrame) -> DataFrame:
    """Records that name a product; the others are dropped without a reject."""
    return records.filter(has_field(PRODUCT_ID))


def reject_reason(fields_col: str = "fields") -> Column:
    """First problem that keeps a record with a product id from loading, or null."""
    reason = None
    for name in REQUIRED_FIELDS:
        cond = ~F.map_contains_key(F.col(fields_col), F.lit(name))
        reason = F.when(cond, F.lit(f"missing {name}")) if reason is None else reason.when(cond, F.lit(f"missing {name}"))
    score = F.try_element_at(F.col(fields_col), F.lit(SCORE))
    reason = reason.when(score.isNull(), F.lit(f"missing {SCORE}"))
    reason = reason.when(rating_of(score).isNull(), F.lit(f"non-numeric {SCORE}"))
    return reason


def project_reviews(records: DataFrame) -> DataFrame:
    """Typed review fields of each record that names a product, before validation."""
    return with_product(records).select(
        "file_name",
        "record_no",
        field(PRODUCT_ID).alias("product_id"),
        field(TITLE).alias("title"),
        category_of("file_name").alias("category"),
        rating_of(field(SCORE)).alias("rating"),
        helpfulness_ratio(field(HELPFULNESS)).alias("helpfulness"),
        review_text(field(HEADLINE), field(BODY)).alias("summary"),
    )


def classify(records: DataFrame) -> DataFrame:
    """Tag every record with ``status`` (valid, rejected or dropped) and ``reason``."""
    reason = reject_reason()
    return records.withColumn(
        "reason", F.when(has_field(PRODUCT_ID), reason)
    ).withColumn(
        "status",
        F.when(~has_field(PRODUCT_ID), F.lit("dropped"))
        .when(F.col("reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("valid")),
    )


def split_rejects(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into the loadable ones and the rejects table.

    Records without a product id are neither: they are dropped silently.
    Returns ``(valid, rejects)``; rejects carry the whole field map.
    """
    tagged = classify(records)
    valid = tagged.filter(F.col("status") == "valid").drop("status", "reason")
    rejects = tagged.filter(F.col("status") == "rejected").select("file_name", "record_no", "reason", "fields")
    return valid, rejects


def valid_reviews(valid_records: DataFrame) -> DataFrame:
    """Review columns of valid records, with the title and category each one offers.

    The store keeps helpfulness in single precision, so 2/3 becomes 0.6666666865348816.
    """
    return valid_records.select(
        "file_name",
        "record_no",
        field(PRODUCT_ID).alias("product_id"),
        helpfulness_ratio(field(HELPFULNESS)).cast("float").cast("double").alias("helpfulness"),
        rating_of(field(SCORE)).alias("rating"),
        review_text(field(HEADLINE), field(BODY)).alias("summary"),
        cut_title(field(TITLE)).alias("title"),
        category_of("file_name").alias("category"),
    )


def render_records(records: DataFrame) -> DataFrame:
    """Render records back to dump lines ``(file_name, line_no, line)``.

    Each record becomes its ``key: value`` lines followed by one blank line,
    so parsing the result gives the same records back.
    """
    entries = records.select(
        "file_name",
        "record_no",
        F.posexplode(
            F.concat(
                F.transform(F.map_entries("fields"), lambda e: F.concat(e.getField("key"), F.lit(": "), e.getField("value"))),
                F.array(F.lit("")),
            )
        ).alias("pos", "line"),
    )
    # Line numbers leave room for 2^20 lines per record, so no window is needed.
    return entries.select(
        "file_name",
        (F.col("record_no") * F.lit(1 << 20) + F.col("pos") + 1).alias("line_no"),
        "line",
    )
