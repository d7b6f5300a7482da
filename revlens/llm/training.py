"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import whole_text


def fold(id_col: str, folds: int) -> Column:
    """Fold 0 to ``folds - 1`` of a document, from the checksum of its id; null ids are in none (-1)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(-1))


def sampled(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, the same ones on every run, chosen by a hash of ``key``."""
    return rows.orderBy(F.xxhash64(F.col(key), F.lit("sample")), key).limit(size)


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, size: int, id_col: str = "doc_id") -> DataFrame:
    """``text, label`` of at most ``size`` documents with a 0/1 label in ``column``.

    Rows without id or label are skipped; of repeated ids the smallest label
    counts. The chosen ids, at most ``size`` rows, are broadcast to the texts.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(column).isin(0, 1))
    known = known.groupBy(F.col(id_col).alias("labelled_id")).agg(F.min(column).cast("int").alias("label"))
    chosen = F.broadcast(sampled(known, "labelled_id", size))
    texts = docs.select(F.col(id_col).alias("id"), whole_text().alias("text"))
    return texts.join(chosen, F.col("id") == F.col("labelled_id")).select("text", "label")
