"""Removing passages that stand earlier in the corpus, byte by byte, by sorted suffixes.

A byte goes when some string of ``length`` bytes that covers it also starts earlier.
All places of such a string must meet in one task, and no task may see the whole
corpus. So every string is named by the smallest hash among its short grams:
neighbouring strings mostly share their name and travel as one stretch of text,
and equal strings always have equal names. Stretches are dealt out by name, and
each task sorts the suffixes of its stretches (``suffix_order``) to find equal strings.

Two passes go over the texts. The first counts the names. The second leaves out
stretches whose name occurs once, and of equal stretches in one task it sends the
earliest only. Those of very frequent names are split into single strings, each
dealt out by its own hash. The counts are passed on as two bit fields of fixed size. Two names
may share a bit, which costs some work and changes no result.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.common import join_rows, text_key, whole_text, written
from revlens.llm.suffix_order import repeated_starts
from revlens.operators.joins import MAX_BROADCAST_ROWS
from revlens.sources.tables import read_table

LENGTH = 100
# A name with more places than this has its strings dealt out one by one.
FREQUENT = 20_000
# Bits of each field of names. Beyond about so many repeated names more text is sorted than needed.
FIELD_BITS = 1 << 27
CHUNK = 1 << 17
# Bytes of text handled at once.
PORTION = 1 << 22


def gram_length(length: int) -> int:
    """Letters of a gram: a power of two of at most a third of the strings."""
    return 1 << max(0, (length // 3).bit_length() - 1)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position, built from halves."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    half = 1
    while half < size:
        hashes = hashes[:-half] * np.uint64(0xD6E8FEB86659FD93) + hashes[half:]
        hashes ^= hashes >> np.uint64(32)
        half *= 2
    return hashes * np.uint64(0xFF51AFD7ED558CCD)


def string_names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The name of the string of ``length`` bytes from each position, its smallest gram hash, and whether it starts with that gram."""
    size = gram_length(length)
    grams, names, leads = length - size + 1, [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    for i in range(0, len(data) - length + 1, CHUNK):
        hashes = gram_hashes(data[i : i + CHUNK + length - 1], size)
        low, span = hashes, 1
        while span * 2 <= grams:
            low, span = np.minimum(low[:-span], low[span:]), span * 2
        rest = grams - span
        names.append(np.minimum(low[:-rest], low[rest:]) if rest else low)
        leads.append(names[-1] == hashes[: len(names[-1])])
    return np.concatenate(names), np.concatenate(leads)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one name: text, start, number of strings, name.

    ``offsets`` are the bounds of the texts in ``data``; no string crosses them. A run
    ends where its smallest gram does. So it is short, and strings that repeat at once,
    as in a row of dashes, lie in several runs.
    """
    names, leads = string_names(data, length)
    if not len(names):
        return (np.zeros(0, np.int64),) * 3 + (names,)
    offsets = offsets.astype(np.int64)
    ends = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    cuts = np.concatenate([np.flatnonzero(leads[:-1] | (names[1:] != names[:-1])) + 1, offsets[:-1], ends])
    starts = np.unique(cuts[cuts < len(names)])
    counts = np.diff(np.append(starts, len(names)))
    texts = np.searchsorted(offsets, starts, side="right") - 1
    whole = starts + length <= offsets[texts + 1]
    return texts[whole], starts[whole], counts[whole], names[starts[whole]]


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of the values of a binary column."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    return np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8), bounds


def text_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = binary_parts(batch.column("bytes"))
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def portions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``PORTION`` bytes of text, or one longer text."""
    for batch in batches:
        bounds = binary_parts(batch.column("bytes"))[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + PORTION, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def name_counts(texts: DataFrame, length: int) -> DataFrame:
    """``name, n``: how many stretches have each name."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            names, n = np.unique(stretches(*text_batch(batch), length)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n.astype(np.int64))], ["name", "n"])

    return texts.select("bytes").mapInArrow(counted, "name bigint, n bigint").groupBy("name").agg(F.sum("n").alias("n"))


def bit_field(names: DataFrame, bits: int) -> np.ndarray:
    """``bits`` bits, in 64-bit words, with those of the given names set; the size does not depend on their number."""
    bit = F.pmod("name", F.lit(bits))
    words = names.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(name, {bits}) & 63))")).alias("value"))
    found = words.toArrow()
    field = np.zeros(-(-bits // 64), np.int64)
    field[found["word"].to_numpy()] = found["value"].to_numpy()
    return field


def among(names: np.ndarray, field: np.ndarray, bits: int) -> np.ndarray:
    bit = np.mod(names.view(np.int64), bits)
    return (field[bit >> 6] >> (bit & 63)) & 1 == 1


def digest(text: bytes) -> bytes:
    return hashlib.blake2b(text, digest_size=16).digest()


class Sender:
    """What one task sends of its texts: every stretch once, from its earliest place."""

    def __init__(self, length: int):
        self.length = length
        self.sent: dict[bytes, tuple] = {}

    def rows(self, text: bytes, stretches: Iterable[tuple], orders: list[tuple], origins: list[int]) -> Iterator[tuple]:
        """Rows ``name, bytes, row, start, stop``.

        A stretch found again after an earlier place is repeated, whatever other
        tasks hold; neighbouring ones are sent together, as one row without bytes.
        """
        open_row = begin = end = -1
        for row, start, count, name, often in stretches:
            # Strings of a frequent name are dealt out one by one.
            for at in range(start, start + count) if often else (start,):
                after = at + 1 if often else at + count
                string, place = text[at : after + self.length - 1], at - origins[row]
                key = digest(string)
                first = self.sent.get(key)
                if first is not None and first < (orders[row], place):
                    if (row, at) != (open_row, end):
                        if open_row >= 0:
                            yield self.settled(open_row, begin, end, origins)
                        open_row, begin = row, at
                    end = after
                else:
                    self.sent[key] = (orders[row], place)
                    yield int.from_bytes(key[:8], "little", signed=True) if often else name, string, row, place, place + len(string)
        if open_row >= 0:
            yield self.settled(open_row, begin, end, origins)

    def settled(self, row: int, begin: int, end: int, origins: list[int]) -> tuple:
        start = begin - origins[row]
        return start, None, row, start, end - origins[row] + self.length - 1


def dealt_stretches(texts: DataFrame, length: int, frequent: int, bits: int) -> DataFrame:
    """``name, bytes, id, text_key, start, stop`` of all stretches that may hold a repeated string.

    Rows without bytes are parts already known to be repeated.
    """
    counts = written(name_counts(texts, length).where("n > 1"))
    context = texts.sparkSession.sparkContext
    repeated = context.broadcast(bit_field(counts, bits))
    hot = context.broadcast(bit_field(counts.where(F.col("n") > frequent), bits))
    names = ["name", "bytes", "id", "text_key", "start", "stop"]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(length)
        for batch in portions(batches):
            data, offsets = text_batch(batch)
            found = stretches(data, offsets, length)
            keep = among(found[3], repeated.value, bits)
            row, start, count, name = (column[keep] for column in found)
            often = among(name, hot.value, bits)
            ids, keys = batch.column("id"), batch.column("text_key")
            orders = [(i is None, i, k) for i, k in zip(ids.to_pylist(), keys.to_pylist(), strict=True)]
            columns = [c.tolist() for c in (row, start, count, name.view(np.int64), often)]
            sent = list(sender.rows(data.tobytes(), zip(*columns, strict=True), orders, offsets.tolist()))
            if sent:
                name, strings, row, start, stop = (pa.array(c, kind) for c, kind in zip(zip(*sent, strict=True), kinds, strict=True))
                yield pa.RecordBatch.from_arrays([name, strings, ids.take(row), keys.take(row), start, stop], names)

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"name bigint, bytes binary, id {kind}, text_key bigint, start bigint, stop bigint")


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Which bytes of the given stretches start a string that lies within its stretch."""
    edge = np.zeros(bounds[-1] - bounds[0] + 1, np.int8)
    edge[bounds[:-1] - bounds[0]] = 1
    edge[bounds[1:] - bounds[0] - length + 1] -= 1
    return np.cumsum(edge[:-1], dtype=np.int8) > 0


def repeated_strings(dealt: DataFrame, length: int) -> DataFrame:
    """``id, text_key, start, stop``: parts of texts made of strings that stand earlier."""
    names = ["id", "text_key", "start", "stop"]

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The stretches come in corpus order, so an earlier place is one further to the front.
        places, sizes, seen = [], [np.zeros(0, np.int64)], {None}
        with tempfile.TemporaryFile() as text_file, tempfile.TemporaryFile() as start_file:
            for batch in batches:
                # A stretch that came before is repeated as a whole; so are rows without bytes.
                keys = [None if text is None else digest(text) for text in batch.column("bytes").to_pylist()]
                new = pa.array([key not in seen and not seen.add(key) for key in keys], pa.bool_())
                yield batch.filter(pc.invert(new)).select(names)
                batch = batch.filter(new)
                data, bounds = binary_parts(batch.column("bytes"))
                text_file.write(data[bounds[0] : bounds[-1]])
                start_file.write(window_starts(bounds, length))
                places.append(batch.select(["id", "text_key", "start"]))
                sizes.append(np.diff(bounds))
            sizes = np.concatenate(sizes)
            if not sizes.sum():
                return
            text_file.flush()
            start_file.flush()
            repeated = repeated_starts(np.memmap(text_file, np.uint8, "r"), length, np.memmap(start_file, bool, "r"))
        begins = np.cumsum(sizes) - sizes
        at = np.flatnonzero(repeated)
        if not len(at):
            return
        # Runs of repeated starts, cut where stretches end.
        owner = np.searchsorted(begins, at, side="right") - 1
        new = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(owner) > 0)]))
        first, last, owner = at[new], at[np.append(new[1:] - 1, len(at) - 1)], owner[new]
        rows = pa.Table.from_batches(places).take(pa.array(owner))
        start = rows.column("start").to_numpy() + first - begins[owner]
        yield from pa.table([rows.column("id"), rows.column("text_key"), start, start + last - first + length], names).to_batches()

    kind = dealt.schema["id"].dataType.simpleString()
    in_order = dealt.repartition("name").sortWithinPartitions(F.asc_nulls_last("id"), "text_key", "start")
    return in_order.mapInArrow(found, f"id {kind}, text_key bigint, start bigint, stop bigint")


def joined_parts(parts: DataFrame) -> DataFrame:
    """The given parts of texts with those that touch or overlap made one."""
    before = Window.partitionBy("id", "text_key").orderBy("start", "stop")
    apart = F.col("start") > F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    runs = parts.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("run", F.sum("apart").over(before))
    return runs.groupBy("id", "text_key", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))


def one_of_each(texts: DataFrame) -> DataFrame:
    """The texts without second rows of the same id and text."""
    again = written(texts.groupBy("id", "text_key").count().where("count > 1").drop("count"))
    if again.isEmpty():
        return texts
    same = texts["id"].eqNullSafe(again["id"]) & (texts["text_key"] == again["text_key"])
    repeats = texts.join(again, same, "left_semi").dropDuplicates(["id", "text_key"])
    return texts.join(again, same, "left_anti").unionByName(repeats)


def cut_out(text: bytes, parts: list[dict]) -> bytes:
    """What is left of a text without the given parts."""
    parts = sorted((part["start"], part["stop"]) for part in parts)
    return b"".join(text[start:stop] for (_, start), (stop, _) in zip([(0, 0), *parts], [*parts, (len(text), 0)], strict=True))


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", length: int = LENGTH, frequent: int = FREQUENT, bits: int = FIELD_BITS
) -> DataFrame:
    """``id, text_key, n_bytes, n_spans, kept``: every text without the passages that stand earlier.

    Texts are compared as UTF-8 bytes in the order of their ids, null ids last. A
    byte is removed when a string of ``length`` bytes around it also starts earlier,
    in this text or in one before; strings do not cross texts, and overlaps count.
    ``n_spans`` counts the separate parts removed, ``kept`` holds the other bytes.
    A null text is empty. Rows equal in id and text are one document and give one
    row; unlike texts of one id follow each other in a fixed order. An empty table
    gives no rows.
    """
    texts = one_of_each(docs.select(F.col(id_col).alias("id"), text_key().alias("text_key"), whole_text().cast("binary").alias("bytes")))
    found = written(joined_parts(repeated_strings(dealt_stretches(texts, length, frequent, bits), length)))
    parts = found.groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("parts"))
    if found.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        parts = F.broadcast(parts)
    parts = parts.withColumnsRenamed({"id": "of_id", "text_key": "of_key"})
    joined = texts.join(parts, texts["id"].eqNullSafe(parts["of_id"]) & (texts["text_key"] == parts["of_key"]), "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, rows = batch.column("bytes"), batch.column("parts").to_pylist()
            kept = pa.array([cut_out(t, p or []) for t, p in zip(column.to_pylist(), rows, strict=True)], pa.binary())
            sizes, runs = pc.binary_length(column).cast(pa.int64()), pa.array([len(p or []) for p in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), sizes, runs, kept], ["id", "text_key", "n_bytes", "n_spans", "kept"]
            )

    kind = texts.schema["id"].dataType.simpleString()
    return joined.select("id", "text_key", "bytes", "parts").mapInArrow(
        cut, f"id {kind}, text_key bigint, n_bytes bigint, n_spans bigint, kept binary"
    )


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """The documents with ``text`` cut down to what does not stand earlier, and all other columns.

    A character cut in two is shown as the replacement character.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_key().alias("text_key"))
    left = without_repeats(docs, id_col, length).select("id", "text_key", F.make_valid_utf8(F.col("kept").cast("string")).alias("left"))
    cut = join_rows(docs, rows, left, id_col)
    return cut.select(*[F.col("left").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of the corpus stands earlier, and a digest of the rest."""
    left = without_repeats(read_table(spark, folder, "documents"))
    return left.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
