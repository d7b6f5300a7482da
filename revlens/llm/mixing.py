"""Mixing sources by a curriculum: how much of each source is read, and when.

Each source has a weight that changes over the training run, given as a
piecewise-linear schedule. Its integral is the source's demand for words up to
any moment. A source's documents are lined up in hash order; the running count
of their words, put through the inverse of that integral, is the moment at
which each document is read. Sorting all documents by moment gives the order of
training. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.common import SPACE_CLASS, WORD_PATTERN, join_rows, text_key, whole_text, written
from revlens.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
# Relative weight of a source at moments 0 to 1 of the run: the heaviest sources
# fade out, the lightest grow, as a run turns from bulk text to chosen text.
SCHEDULES = (((0.0, 1.25), (1.0, 0.75)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)))
SHARE = 1.5
MOST_READS = 2
# Documents in one block of a source's running count.
BLOCK_ROWS = 20_000


def moment(share: Column, schedule: tuple[tuple[float, float], ...]) -> Column:
    """Inverse of the integral of ``schedule``: when ``share`` (0 to 1) of the demand is met."""
    area = [(b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(schedule, schedule[1:], strict=False)]
    total, before, found = sum(area), 0.0, F.lit(None).cast("double")
    for (start, low), (end, high), size in zip(schedule, schedule[1:], area, strict=False):
        need = F.greatest(share * total - before, F.lit(0.0))
        slope = (high - low) / (end - start)
        # Root of low * x + slope * x^2 / 2 = need, in the form that also holds for a flat line.
        passed = 2 * need / (low + F.sqrt(F.greatest(F.lit(low * low) + 2 * slope * need, F.lit(0.0))))
        inside = F.when(share * total <= before + size, F.least(F.lit(start) + F.coalesce(passed, F.lit(0.0)), F.lit(end)))
        found, before = F.coalesce(found, inside), before + size
    return F.coalesce(found, F.lit(schedule[-1][0]))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_reads: int) -> DataFrame:
    """Adds ``kind`` and ``target`` (words to take) to a table of ``source, source_size``.

    Sources take the weights in turn, in code-point order with null last. A
    target stops at ``most_reads`` times the source's size, and what it leaves
    over goes to the others by weight. With the sources in order of how early
    they reach their limit, the final words per weight are the largest of
    ``(total - limits reached) / weight left``. One row per source is handled.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("kind") + 1)
    ranked = sizes.withColumn("kind", (F.row_number().over(by_name) - 1) % len(weights)).withColumn("weight", weight)
    limit = most_reads * F.col("source_size")
    early = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = early.rowsBetween(Window.unboundedPreceding, -1), early.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    reached = F.coalesce(F.sum(limit).over(before), F.lit(0))
    rate = (share * F.sum("source_size").over(everything) - reached) / F.sum("weight").over(rest)
    return (
        ranked.withColumn("rate", rate)
        .withColumn("target", F.least(limit.cast("double"), F.max("rate").over(everything) * F.col("weight")))
        .select("source", "source_size", "kind", "target")
    )


def plan_reading(
    docs: DataFrame,
    id_col: str = "doc_id",
    weights: tuple[float, ...] = WEIGHTS,
    schedules: tuple[tuple[tuple[float, float], ...], ...] = SCHEDULES,
    share: float = SHARE,
    most_reads: int = MOST_READS,
) -> DataFrame:
    """One row per document: how many of its words the mix takes, and when.

    The mix holds ``share`` times the words of all documents. A source is read
    from its first document on, at most ``most_reads`` times; the document at
    which its target is met gives only the words still missing. Returns ``id,
    text_key, source, size, source_size, target, taken, reads`` where ``reads``
    lists the ``(moment, words)`` of each reading. Null text has no words, null
    is a source of its own, and rows that are equal in all columns are
    documents of their own. The result is the same on every run.
    """
    key = F.xxhash64(F.col(id_col), whole_text())
    sized = written(
        docs.select(
            F.col(id_col).alias("id"),
            text_key().alias("text_key"),
            "source",
            F.regexp_count(whole_text(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
            key.alias("place"),
        )
    )
    rows = sized.count()
    blocks = 1 + rows // BLOCK_ROWS
    sized = sized.withColumn("block", F.pmod(F.shiftrightunsigned("place", 16), F.lit(blocks)))
    # Totals per block first: a source that holds most rows is never one task's work.
    totals = written(sized.groupBy("source", "block").agg(F.sum("size").alias("words")))
    sizes = totals.groupBy("source").agg(F.sum("words").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("source", "block", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    targets = source_targets(sizes, weights, share, most_reads)
    offsets = offsets.alias("o").join(targets.alias("t"), F.expr("o.source <=> t.source")).select(
        F.col("o.source").alias("of"), F.col("block").alias("in"), "offset", "source_size", "kind", "target"
    )
    line = Window.partitionBy("source", "block").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(line), F.lit(0)))
    placed = placed.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))

    def reading(n: int) -> Column:
        start = F.col("offset") + F.col("within") + n * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
        at = F.lit(None).cast("double")
        for kind in range(len(weights)):
            at = F.when(F.col("kind") == kind, moment(F.try_divide(start, F.col("target")), schedules[kind % len(schedules)])).otherwise(at)
        return F.struct(at.alias("moment"), words.alias("words"))

    reads = F.filter(F.array(*(reading(n) for n in range(most_reads))), lambda r: r["words"] > 0)
    return placed.withColumn("reads", reads).select(
        "id", "text_key", "source", "size", "source_size", "target",
        F.aggregate("reads", F.lit(0).cast("long"), lambda total, r: total + r["words"]).alias("taken"), "reads",
    )


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its first ``words`` words."""
    pieces = F.split(text, f"(?<=[^{SPACE_CLASS}])(?=[{SPACE_CLASS}])")
    return F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")


def mix_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of the mix in the order of training, one row per reading, with all their columns.

    Where a source's target is met within a document, its text ends there.
    """
    plan = written(plan_reading(docs, id_col))
    readings = plan.select("id", "text_key", "size", F.explode("reads").alias("read"))
    mixed = join_rows(docs, plan, readings, id_col)
    cut = F.when(F.col("read.words") < F.col("size"), first_words(F.col("doc.text"), F.col("read.words")))
    return (
        mixed.withColumn("doc", F.col("doc").withField("text", F.coalesce(cut, F.col("doc.text"))))
        .repartitionByRange("read.moment")
        .sortWithinPartitions("read.moment")
        .select("doc.*")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document and when, in training order."""
    plan = plan_reading(read_table(spark, folder, "documents"))
    return (
        plan.withColumn("first_moment", F.get("reads", F.lit(0))["moment"])
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "first_moment", "reads")
        .orderBy(F.col("first_moment").asc_nulls_last(), "doc_id")
    )
