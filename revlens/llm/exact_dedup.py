"""Exact duplicates: frequent texts are settled by broadcast, the rest by a shuffle.

Web corpora repeat a few texts (error pages, notices) millions of times. A
Misra-Gries summary of every partition finds the digests that may be frequent;
one exact aggregate of those gives their winners, a table of bounded size that
is broadcast, so that no copy of a frequent text is shuffled by its digest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import SPACE_CLASS, keep_rows, text_key, whole_text, written
from revlens.sources.tables import read_table

# Counters of one Misra-Gries summary. Every text that makes up more than one in
# (COUNTERS + 1) of a partition's rows is found; so many rows are broadcast at most.
COUNTERS = 1000


def reduce_counters(counts: dict[str, int], counters: int) -> dict[str, int]:
    """Misra-Gries step: subtract the largest count that has no counter left."""
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return {k: n - cut for k, n in counts.items() if n > cut}


def frequent_values(values: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` values of a one-column table, every frequent one among them."""
    name = values.columns[0]

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, int] = {}
        for batch in batches:
            found = pc.value_counts(batch.column(0))
            for value, n in zip(found.field("values").to_pylist(), found.field("counts").to_pylist(), strict=True):
                kept[value] = kept.get(value, 0) + n
            kept = reduce_counters(kept, counters)
        # A value seen once in a partition is no heavier than the error of the summary.
        rows = [(k, n) for k, n in kept.items() if n > 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["value", "n"]
        )

    merged = values.mapInArrow(summarise, "value string, n bigint").groupBy("value").agg(F.sum("n").alias("n"))
    return merged.orderBy(F.desc("n"), "value").limit(counters).select(F.col("value").alias(name))


def winners(rows: DataFrame) -> DataFrame:
    """Per digest: the row that stays and the number of rows."""
    best = F.min(F.struct((-F.col("n_chars")).alias("longest"), F.col("id").isNull().alias("no_id"), "id", "row"))
    return rows.groupBy("text_sha256").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", counters: int = COUNTERS) -> DataFrame:
    """One row per document: the document that stands for all texts equal to its own.

    Texts are equal when they are identical after deleting ASCII white space; a
    null text is empty. The longest original text stays, then the smallest id
    (null last), then any one of fully equal rows. Returns ``id, text_key,
    text_sha256, keep_id, group_size, kept``; an empty table gives no rows.
    """
    bare = F.regexp_replace(whole_text(), f"[{SPACE_CLASS}]+", "")
    rows = written(
        docs.select(
            F.col(id_col).alias("id"),
            text_key().alias("text_key"),
            F.sha2(bare.cast("binary"), 256).alias("text_sha256"),
            F.char_length(whole_text()).alias("n_chars"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    candidates = written(frequent_values(rows.select("text_sha256"), counters))
    frequent = written(winners(rows.join(F.broadcast(candidates), "text_sha256", "left_semi")))
    settled = rows.join(F.broadcast(frequent), "text_sha256")
    others = rows.join(F.broadcast(candidates), "text_sha256", "left_anti")
    return (
        settled.unionByName(others.join(winners(others), "text_sha256"))
        .withColumn("keep_id", F.col("best.id"))
        .withColumn("kept", F.col("best.row") == F.col("row"))
        .select("id", "text_key", "text_sha256", "keep_id", "group_size", "kept")
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents without exact copies, with all their columns."""
    rows = written(exact_duplicates(docs, id_col))
    return keep_rows(docs, rows, rows.where("kept"), id_col)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of the corpus stands for each exact copy."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
