"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

All anchors are compared with all rows, but most scores are never completed
(BOND: de Vries et al., 2002). A block of rows is held by dimension. For each anchor
the dimensions are read from its largest component to its smallest. What the unread
ones can still add lies between the smallest and the largest value that the block has
in them; rows that can no longer reach a place among the best, or a wanted window of
scores, are given up.

Anchors are taken in groups of bounded size, which every task holds whole while it
reads its share of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import written

POSITIVES = 5
NEGATIVES = 10
# A negative scores between these hundredths of the positive's score.
LOWEST, HIGHEST = 30, 90
# Components are compared as whole multiples of 1 / SCALE.
SCALE = 256
# Components of the anchors in one group, rows of a block, and dimensions read at once.
GROUP_VALUES = 1 << 22
BLOCK_ROWS = 1 << 13
DIMENSIONS = 8
# Whole numbers up to here are exact as doubles.
EXACT = 2**53


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows of whole multiples of ``1 / SCALE``; missing last components are 0."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    rows = np.zeros((len(sizes), sizes.max(initial=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    return rows


class Block:
    """Rows held by dimension, with the range of values in each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, np.ascontiguousarray(rows.T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, possible: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The rows that stay possible to the end, and their scores.

        ``possible`` takes the lowest and highest scores that rows can still get.
        """
        size = min(len(anchor), len(self.columns))
        anchor, columns = anchor[:size], self.columns[:size]
        ends = np.stack([anchor * self.low[:size], anchor * self.high[:size]])
        if np.abs(ends).max(axis=0).sum() >= EXACT:  # whole numbers of any length
            anchor, columns, ends = (np.array([int(x) for x in a.flat], object).reshape(a.shape) for a in (anchor, columns, ends))
        order = np.argsort(-np.abs(anchor), kind="stable")
        least, most = (np.append(np.cumsum(e[order][::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
        found = np.zeros(len(rows), anchor.dtype)
        for i in range(0, size, DIMENSIONS):
            read = order[i : i + DIMENSIONS]
            found = found + anchor[read] @ columns[read[:, None], rows]
            rest = min(i + DIMENSIONS, size)
            stay = possible(found + least[rest], found + most[rest])
            rows, found = rows[stay], found[stay]
            if not len(rows):
                break
        return rows, found


def nth_largest(values: np.ndarray, n: int) -> float:
    return np.partition(values, len(values) - n)[len(values) - n] if len(values) >= n else -math.inf


class Best:
    """The ``size`` best rows found so far, higher scores first, then smaller ids."""

    def __init__(self, size: int, low: float = -math.inf, high: float = math.inf):
        self.size, self.low, self.high = size, low, high
        self.found: list[tuple[int, int]] = []

    def possible(self, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which rows can still be among the best, given the range of their scores."""
        sure = least[(least >= self.low) & (most <= self.high)]
        bar = max(self.low, nth_largest(sure, self.size))
        if len(self.found) == self.size:
            bar = max(bar, -self.found[-1][0])
        return (most >= bar) & (least <= self.high)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        within = (scores >= self.low) & (scores <= self.high)
        new = [(-int(s), int(i)) for s, i in zip(scores[within], ids[within], strict=True)]
        self.found = sorted(self.found + new)[: self.size]


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """The rows of a task in blocks of about ``BLOCK_ROWS``."""
    held: list[pa.RecordBatch] = []

    def joined() -> Block:
        table = pa.Table.from_batches(held).combine_chunks()
        columns = [table.column(c).chunk(0) for c in ("id", "label", "vector")]
        held.clear()
        return Block(columns[0].to_numpy(), columns[1].to_numpy(zero_copy_only=False), matrix(columns[2]))

    for batch in batches:
        for i in range(0, batch.num_rows, BLOCK_ROWS):
            held.append(batch.slice(i, BLOCK_ROWS))
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                yield joined()
    if sum(b.num_rows for b in held):
        yield joined()


def clipped(number: int) -> int:
    return max(-(2**63), min(2**63 - 1, number))


def scanned(rows: DataFrame, group: pa.Table, wanted: list[list[Best]], same_label: bool) -> DataFrame:
    """``anchor, place, id, score``: the best rows of every task for each anchor's searches ``wanted``."""
    shared = rows.sparkSession.sparkContext.broadcast(
        (group["id"].to_numpy(), group["label"].to_numpy(), matrix(group["vector"].combine_chunks()), wanted)
    )
    names = ["anchor", "place", "id", "score"]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, searches = shared.value
        best = [[Best(b.size, b.low, b.high) for b in search] for search in searches]
        for block in blocks(batches):
            for anchor, label, vector, search in zip(ids, labels, vectors, best, strict=True):
                alike = block.labels == label
                candidates = np.flatnonzero((alike if same_label else ~alike) & (block.ids != anchor))
                if not search or not len(candidates):
                    continue

                def possible(least: np.ndarray, most: np.ndarray, search: list[Best] = search) -> np.ndarray:
                    return reduce(np.logical_or, (b.possible(least, most) for b in search))

                left, scores = block.scores(vector, candidates, possible)
                for one in search:
                    one.add(block.ids[left], scores)
        found = [(int(a), p, i, clipped(-s)) for a, search in zip(ids, best, strict=True) for p, b in enumerate(search) for s, i in b.found]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)

    per_task = rows.mapInArrow(scan, ", ".join(f"{c} bigint" for c in names))
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id"))
    most = max((b.size for search in wanted for b in search), default=0)
    return per_task.withColumn("rank", rank).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors in whole multiples of ``1 / SCALE``,
    rounded down. An anchor's positives are the ``positives`` best other rows of its
    ``label``. Each gets the ``negatives`` best rows of other labels that score from
    ``LOWEST`` to ``HIGHEST`` hundredths of the positive. Of equal scores the smaller id
    comes first. Rows without id, label or vector, or with a component that is null
    or not finite, take no part. Missing last components count as 0. Rows of one id
    are no partners of each other; as an anchor, the one with the smallest label and
    vector counts. Scores beyond 64 bits become the nearest 64-bit number. Without
    anchors the result is empty.
    """
    values = F.col(vector_col).cast("array<double>")
    unusable = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), "label", values.alias("vector"), is_anchor.alias("is_anchor"))
    rows = written(rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(~unusable))
    first = F.min(F.struct("label", "vector")).alias("first")
    anchors = rows.where("is_anchor").groupBy("id").agg(first).select("id", "first.*")
    count, size = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    groups = max(1, math.ceil(count * max(size or 0, 1) / GROUP_VALUES))
    anchors = written(anchors.repartition(groups).withColumn("part", F.spark_partition_id()))
    rows = rows.drop("is_anchor")
    names = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    results = [rows.sparkSession.createDataFrame([], names)]
    for part in range(groups if count else 0):
        group = anchors.where(F.col("part") == part).select("id", "label", "vector").toArrow()
        near = scanned(rows, group, [[Best(positives)] for _ in range(group.num_rows)], same_label=True).orderBy("anchor", "rank").toArrow()
        found: dict[int, list[tuple[int, int]]] = {}
        for anchor, positive, score in zip(*(near[c].to_pylist() for c in ("anchor", "id", "score")), strict=True):
            found.setdefault(anchor, []).append((positive, score))
        windows = [
            [Best(negatives, -(-LOWEST * score // 100), HIGHEST * score // 100) for _, score in found.get(anchor, [])]
            for anchor in group["id"].to_pylist()
        ]
        far = scanned(rows, group, windows, same_label=False)
        pairs = [(a, i, positive, score) for a, some in found.items() for i, (positive, score) in enumerate(some)]
        pairs = rows.sparkSession.createDataFrame(pairs, "anchor bigint, place bigint, positive_id bigint, positive_score bigint")
        joined = far.join(F.broadcast(pairs), ["anchor", "place"])
        results.append(
            written(
                joined.select(
                    F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
                )
            )
        )
    return reduce(DataFrame.unionByName, results[1:] or results)
