"""Reading raw review dump files (gzip or plain text) into a table of lines.

``read_dump_lines`` turns dump files into ``(file_name, line_no, line)``, the
input of the record folding. Spark's text source splits lines at ``\\n``,
``\\r\\n`` or ``\\r``. A gzip file cannot be split, so one task reads it in
order; a plain file may be split, so each line is ordered by the start of
its split within the file and its position inside the split. Line numbers
are then a running count per file computed block-wise, so a huge dump never
needs one task for its numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.sequence import running_count

# Rows of one split stay below 2^33, the row part of monotonically_increasing_id.
ROW_BITS = 33


def read_dump_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the given dump files or folders."""
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    # Order of the splits within each file: one row per split, so this window is small.
    splits = raw.select("file_name", "split_start").distinct()
    splits = splits.withColumn(
        "split_rank", (F.row_number().over(Window.partitionBy("file_name").orderBy("split_start")) - 1).cast("bigint")
    )
    mask = F.lit((1 << ROW_BITS) - 1)
    ordered = raw.join(splits, ["file_name", "split_start"]).withColumn(
        "order", F.shiftleft(F.col("split_rank"), ROW_BITS) + F.col("row_id").bitwiseAND(mask)
    )
    # One block per split: each numbering window holds at most one split of lines.
    return running_count(ordered, ["file_name"], "order", F.lit(True), "line_no", block_size=1 << ROW_BITS).select(
        "file_name", "line_no", "line"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A download list, one address per line, as the ``(url)`` manifest table."""
    return spark.read.text(path).select(F.col("value").alias("url"))
