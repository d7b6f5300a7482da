"""Helpers shared by the corpus operators: scratch tables and row selection."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.checkpoints import scratch_folder

# The six ASCII white-space characters, as a character class for Java expressions.
SPACE_CLASS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{SPACE_CLASS}]+"


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared scratch folder and read it back.

    Cuts the lineage: later stages read files that every executor can see, so
    neither a lost executor nor a second use computes ``df`` again.
    """
    path = f"{scratch_folder(df.sparkSession)}/corpus-{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_key(column: str = "text") -> Column:
    """A 64-bit hash that tells rows of the same id apart by their text."""
    return F.xxhash64(whole_text(column))


def join_rows(docs: DataFrame, rows: DataFrame, facts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Join ``docs``, packed as the struct ``doc``, with ``facts`` on id and text.

    ``rows`` holds ``(id, text_key)`` of every document. Ids may be null or
    repeat; rows equal in both id and text count as one document. Only such
    repeated rows have their texts shuffled a second time.
    """
    packed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), text_key().alias("text_key"))

    def matched(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        same = left["id"].eqNullSafe(right["id"]) & (left["text_key"] == right["text_key"])
        return left.join(right, same, how)

    repeated = written(rows.groupBy("id", "text_key").count().where("count > 1").select("id", "text_key"))
    if not repeated.isEmpty():
        once = matched(packed, repeated, "left_semi").dropDuplicates(["id", "text_key"])
        packed = matched(packed, repeated, "left_anti").unionByName(once)
    return matched(packed, facts, "inner").drop("id", "text_key")


def keep_rows(docs: DataFrame, rows: DataFrame, chosen: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` named by ``(id, text_key)`` in ``chosen``, with all their columns."""
    return join_rows(docs, rows, chosen.select("id", "text_key"), id_col).select("doc.*")
