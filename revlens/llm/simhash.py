"""Near duplicates by SimHash: fingerprints meet at variants half-way between them.

Two fingerprints that differ in few bits have a value between them that is
reached from either side by flipping half of those bits. Every fingerprint is
sent to all values within half the distance; those that meet there are linked.
For an odd distance one side has to go one bit further. Only fingerprints of odd
parity do so, since a pair at an odd distance has one of either parity, and they
flip bits of one half of the word only, since an odd number of bits leaves a
majority in one half.

A value can be reached by a bounded number of fingerprints, and all that meet
there are linked to one of them instead of to each other. So neither a popular
text nor a large family of near copies makes a large group or many pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import keep_rows, text_key, whole_text, written
from revlens.llm.components import connected_components
from revlens.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Variants handled by one task: 16 bytes each, held in memory as arrays.
TASK_VARIANTS = 4_000_000
# Shingles whose bits are counted at once.
COUNTED = 1 << 15


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a whole text; a bit is set if most shingle hashes have it.

    Letters A-Z are lower-cased and words are separated by ASCII white space. A
    text of fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(run), SEED) for run in runs), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), COUNTED):
        part = hashes[start : start + COUNTED].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, text_key, fingerprint`` (as a signed 64-bit number) of every document."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text, shingle_words) for text in batch.column("text").to_pylist()]
            signed = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), signed], ["id", "text_key", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), text_key().alias("text_key"), whole_text().alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(compute, f"id {kind}, text_key bigint, fingerprint bigint")


def flips(bits: Iterable[int], least: int, most: int) -> list[int]:
    """Masks that flip ``least`` to ``most`` of the given bits."""
    bits = list(bits)
    return [sum(1 << b for b in chosen) for n in range(least, most + 1) for chosen in combinations(bits, n)]


def spread(values: DataFrame, emit, schema: str, variants: int) -> DataFrame:
    """Send the variants of all fingerprints to tasks of bounded size, by value."""
    tasks = 1 + values.count() * variants // TASK_VARIANTS
    return values.mapInArrow(emit, schema).repartition(max(tasks, values.sparkSession.sparkContext.defaultParallelism), "value")


def gathered(batches: Iterable[pa.RecordBatch]) -> pa.Table | None:
    kept = list(batches)
    return pa.Table.from_batches(kept) if kept else None


def with_company(values: DataFrame, distance: int) -> DataFrame:
    """The fingerprints that may have another one within ``distance`` bits; all that have one are kept.

    An odd bit is hidden by looking at the word three times, each time without
    one third of it: one of the views lacks at least one of the differing bits.
    Most texts have no near copy and are spared the longer way of ``meetings``.
    """
    thirds = [range(0, 21), range(21, 42), range(42, BITS)] if distance % 2 else [range(0)]
    views = []
    for hidden in thirds:
        seen = [b for b in range(BITS) if b not in hidden]
        masks = np.array(flips(seen, 0, distance // 2), np.uint64)
        views.append((np.uint64(sum(1 << b for b in seen)), masks))

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for start in range(0, len(own), 2000):
                part = own[start : start + 2000]
                for seen, masks in views:
                    value = ((part & seen)[:, None] ^ masks).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(value.view(np.int64)), pa.array(part.repeat(len(masks)).view(np.int64))], ["value", "fingerprint"]
                    )

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (table := gathered(batches)) is None:
            return
        value, own = table.column("value").to_numpy(), table.column("fingerprint").to_numpy()
        order = np.argsort(value)
        same = value[order][1:] == value[order][:-1]
        shared = np.zeros(len(value), bool)
        shared[1:] |= same
        shared[:-1] |= same
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(own[order][shared]))], ["fingerprint"])

    sent = spread(values, emit, "value bigint, fingerprint bigint", sum(len(masks) for _, masks in views))
    return sent.mapInArrow(meet, "fingerprint bigint").distinct()


def meetings(values: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits of each other.

    Every link joins two fingerprints at most ``distance`` bits apart.
    """
    near = np.array(flips(range(BITS), 0, distance // 2), np.uint64)
    halves = (range(0, BITS // 2), range(BITS // 2, BITS))
    steps = distance // 2 + 1
    beyond = np.array([m for half in halves if distance % 2 for m in flips(half, steps, steps)], np.uint64)

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for start in range(0, len(own), 1000):
                part = own[start : start + 1000]
                odd = part[np.bitwise_count(part) % 2 == 1]
                for group, masks, is_near in ((part, near, True), (odd, beyond, False)):
                    value = (group[:, None] ^ masks).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(value.view(np.int64)),
                            pa.array(group.repeat(len(masks)).view(np.int64)),
                            pa.array(np.full(len(value), is_near)),
                        ],
                        ["value", "fingerprint", "near"],
                    )

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (table := gathered(batches)) is None:
            return
        value, own = table.column("value").to_numpy(), table.column("fingerprint").to_numpy()
        # Those that came the short way stand first; the first of a value is its hub.
        order = np.lexsort((~table.column("near").to_numpy(), value))
        value, own, short = value[order], own[order], table.column("near").to_numpy()[order]
        first = np.r_[True, value[1:] != value[:-1]][: len(value)]
        hub = np.maximum.accumulate(np.where(first, np.arange(len(value)), 0))
        link = short[hub] & ~first
        a, b = own[hub][link].view(np.uint64), own[link].view(np.uint64)
        checked = np.bitwise_count(a ^ b) <= distance
        pairs = np.unique(np.stack([a[checked], b[checked]], axis=1), axis=0).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    sent = spread(values, emit, "value bigint, fingerprint bigint, near boolean", len(near) + len(beyond) // 2)
    return sent.mapInArrow(meet, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: its fingerprint and the smallest id it is linked to.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits, directly or through others. Returns ``id, text_key, fingerprint, root,
    component_id``. Texts without words (or null) have fingerprint 0 and are
    linked like any other; a component whose ids are all null has a null
    ``component_id``. Where ids are null or repeat, only ``root``, a fingerprint of
    the component, tells components apart.
    """
    rows = written(fingerprints(docs, id_col, shingle_words))
    classes = written(rows.groupBy("fingerprint").agg(F.min("id").alias("least_id")))
    candidates = written(with_company(classes.select("fingerprint"), distance))
    links = written(meetings(candidates, distance))
    groups = written(connected_components(links)).withColumnRenamed("node", "fingerprint")
    named = classes.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = written(named)
    smallest = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = named.join(smallest, "root").select("fingerprint", "root", "component_id")
    return rows.join(found, "fingerprint").select("id", "text_key", "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all columns."""
    rows = written(near_duplicates(docs, id_col))
    own = rows.where(F.col("id").eqNullSafe(F.col("component_id")))
    chosen = own.groupBy("root", "id").agg(F.min("text_key").alias("text_key"))
    return keep_rows(docs, rows, chosen, id_col)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document of the corpus."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
