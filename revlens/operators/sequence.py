"""Running counts and dense numbering that stay parallel on huge groups.

A plain ``row_number().over(Window.partitionBy("file_name"))`` sends every
row of a file to one task; a single dump file can hold a large share of all
lines. These helpers compute the same numbers as a two-level prefix sum:
rows are cut into fixed-size blocks of their ordering column, each block is
numbered by its own window (at most ``block_size`` rows per task), and a
small table of per-block totals, one row per block, supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.checkpoints import materialize

DEFAULT_BLOCK = 1 << 16


def running_count(
    df: DataFrame,
    by: list[str],
    order: str,
    flag: Column,
    out: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the number of rows of the same ``by`` group, up to and
    including this one in ``order``, for which ``flag`` is true.

    ``order`` must be an integral column that is unique within a group.
    """
    blk = "_rc_block"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_size))).withColumn(
        "_rc_flag", F.when(flag, 1).otherwise(0)
    )
    within = Window.partitionBy(*by, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_rc_local", F.sum("_rc_flag").over(within))
    totals = d.groupBy(*by, blk).agg(F.sum("_rc_flag").alias("_rc_n"))
    before = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, blk, F.coalesce(F.sum("_rc_n").over(before), F.lit(0)).alias("_rc_off"))
    return (
        d.join(offsets, [*by, blk])
        .withColumn(out, (F.col("_rc_off") + F.col("_rc_local")).cast("bigint"))
        .drop(blk, "_rc_flag", "_rc_local", "_rc_off")
    )


def sequence_numbers(
    df: DataFrame,
    group: str,
    order: str,
    out: str,
    start: Column | int = 0,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Number all rows 1, 2, ... in (``group``, ``order``) order, plus ``start``.

    Used to hand out new review ids that continue the stored ones. The block
    table has one row per ``block_size`` rows, so the one window that orders
    it globally stays small at any input size.
    """
    blk = "_sn_block"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_size)))
    within = Window.partitionBy(group, blk).orderBy(order)
    d = d.withColumn("_sn_local", F.row_number().over(within))
    totals = d.groupBy(group, blk).agg(F.count(F.lit(1)).alias("_sn_n"))
    before = Window.orderBy(group, blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, blk, F.coalesce(F.sum("_sn_n").over(before), F.lit(0)).alias("_sn_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        d.join(offsets, [group, blk])
        .withColumn(out, (start_col + F.col("_sn_off") + F.col("_sn_local")).cast("bigint"))
        .drop(blk, "_sn_local", "_sn_off")
    )


def group_row_numbers(df: DataFrame, group: str, order: list[Column], out: str, partitions: int | None = None) -> DataFrame:
    """``row_number() - 1`` within each ``group`` in ``order``, without a task per group.

    The rows are range-partitioned on (group, order), so Spark's sampling
    spreads a huge group over many tasks, and sorted within each task. Inside
    a task a row's rank in its group is its distance from the group's first
    row there; a small table with one row per (task, group) adds the counts
    of the group's rows in earlier tasks. ``order`` must make rows of a group
    distinct, so the numbering does not depend on how ties fall.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample and task ids from the layout, so the
    # numbered rows are checkpointed once and both uses below read the same rows.
    ranged = materialize(
        df.repartitionByRange(n, F.col(group), *order)
        .sortWithinPartitions(F.col(group), *order)
        .withColumn("_gr_task", F.spark_partition_id())
        .withColumn("_gr_id", F.monotonically_increasing_id())
    )
    per_task = ranged.groupBy("_gr_task", group).agg(
        F.count(F.lit(1)).alias("_gr_n"), F.min("_gr_id").alias("_gr_first")
    )
    earlier = Window.partitionBy(group).orderBy("_gr_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_gr_off", F.coalesce(F.sum("_gr_n").over(earlier), F.lit(0))).drop("_gr_n")
    return (
        ranged.join(offsets, ["_gr_task", group])
        .withColumn(out, (F.col("_gr_off") + F.col("_gr_id") - F.col("_gr_first")).cast("int"))
        .drop("_gr_task", "_gr_id", "_gr_first", "_gr_off")
    )
