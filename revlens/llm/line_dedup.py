"""Repeated lines across documents, small edits included.

Two lines within ``k`` edits share at least one of the ``k + 1`` segments of the
shorter one, at nearly the same place (Li et al., 2011). Every line is indexed
by its segments and looks up those of its substrings that can be a segment of a
line of equal or slightly smaller length. A long segment is known by one shorter
piece of it, the one with the least hash: substrings that begin a few places apart
mostly have the same one, so the index grows with ``k`` and not with its cube.
Lines of one length have their keys worked out together. Of lines that meet, those
whose characters alone differ too much are left out; the others are compared by how
far each number of edits reaches on the diagonals within ``k`` (Ukkonen, 1985).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import text_key, whole_text, written
from revlens.llm.components import connected_components
from revlens.sources.tables import read_table

# Shorter lines (headings, "Yes.") are repeated only if they are equal.
SHORTEST_LINE = 20
# A segment of up to so many characters is its own piece; of a longer one it is two thirds.
WHOLE_SEGMENT = 16
# Odd multipliers of the piece hashes, with the inverse of the first modulo 2**64.
BASE, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
UNBASE = pow(BASE, -1, 2**64)
# Characters of equally long lines that are hashed together.
HASHED_CHARS = 1_000_000
# Lines that have their keys worked out together, in bytes.
HELD_BYTES = 16_000_000
# Characters are counted in so many classes, in groups of at least so many lines.
CLASSES, COUNTED_GROUP = 64, 4
# Rows of the segment index that one task sorts in memory, 17 bytes each.
TASK_ENTRIES = 4_000_000
ENTRY = np.dtype([("value", np.int64), ("line_key", np.int64), ("indexed", bool)])
# Entries travel in packs, each with those of one of so many parts of the keys, or of so many for each task if that is more.
LEAST_PARTS, TASK_PARTS, MOST_PARTS = 1024, 8, 1 << 16


def allowed_edits(length: int) -> int:
    """Edits allowed between a line of this length and a longer one.

    A third of the square root: 1 from 20 characters on, 2 from 36, 5 from 225, 10 from 900.
    """
    return isqrt(length) // 3


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that the least one is a random choice."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(MIX)
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=32)
def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``BASE`` and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(count, base, np.uint64)]) for base in (BASE, UNBASE))


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def running_hash(lines: list[str]) -> np.ndarray:
    """For equally long lines: hash of each beginning, the empty one first; differences of two give the hashes of pieces."""
    chars = code_points("".join(lines)).reshape(len(lines), -1).astype(np.uint64) + np.uint64(1)
    length = chars.shape[1]
    sums = np.zeros((len(lines), length + 1), np.uint64)
    np.cumsum(chars * powers(1 << length.bit_length())[0][:length], axis=1, out=sums[:, 1:])
    return sums


def least_pieces(sums: np.ndarray, width: int) -> np.ndarray:
    """For each line and each of its substrings of ``width`` characters: the least hash of the substring's pieces."""
    size = width if width <= WHOLE_SEGMENT else max(WHOLE_SEGMENT, 2 * width // 3)
    length = sums.shape[1] - 1
    down = powers(1 << length.bit_length())[1]
    least = mixed((sums[:, size:] - sums[:, :-size]) * down[: length + 1 - size])
    # Minima of so many neighbours, doubled until two of them cover all pieces.
    covered, pieces = 1, width - size + 1
    while 2 * covered <= pieces:
        least = np.minimum(least[:, :-covered], least[:, covered:])
        covered *= 2
    return np.minimum(least[:, : least.shape[1] - pieces + covered], least[:, pieces - covered :])


def salts(edits: int, width: int, places: np.ndarray) -> np.ndarray:
    """What tells the keys of segment numbers ``places`` apart, and those of other segment lengths."""
    return (places.astype(np.uint64) + np.uint64((width << 32) + (edits << 16) + 1)) * np.uint64(BASE)


@lru_cache(maxsize=2048)
def lookups(length: int) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """``edits, width, starts, places`` of a line's substrings that may be segment number ``places`` of a line not longer.

    With ``i`` segments to its left a segment can have moved by ``i`` places, or
    the edits to its right would not suffice; the same holds from the right end.
    """
    found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for shorter in range(max(SHORTEST_LINE, length - allowed_edits(length)), length + 1):
        edits, longer = allowed_edits(shorter), length - shorter
        if longer > edits:
            continue
        width, place = shorter // (edits + 1), np.arange(edits + 1)
        start, right = shorter * place // (edits + 1), edits - place
        first = np.maximum(np.maximum(0, start - place), start + longer - right)
        last = np.minimum(np.minimum(length - width, start + place), start + longer + right)
        if (edits, width) in found:
            first, last = np.minimum(first, found[edits, width][0]), np.maximum(last, found[edits, width][1])
        found[edits, width] = first, last
    ranges = []
    for (edits, width), (first, last) in found.items():
        many = np.maximum(0, last - first + 1)
        starts = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        ranges.append((edits, width, starts, np.repeat(np.arange(edits + 1), many)))
    return ranges


def line_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``line, key, indexed``: index keys of equally long lines, each line by its place in the list.

    A line is ``indexed`` by its own segments. The other keys are those of its substrings that
    may be a segment of a line not longer; neighbours with the same key give it once.
    """
    sums, length = running_hash(lines), len(lines[0])
    own_edits = allowed_edits(length)
    own_width, segments = length // (own_edits + 1), np.arange(own_edits + 1)
    own = mixed(least_pieces(sums, own_width)[:, length * segments // (own_edits + 1)] + salts(own_edits, own_width, segments))
    found = [(np.repeat(np.arange(len(lines)), own.shape[1]), own.ravel(), np.ones(own.size, bool))]
    for edits, width, starts, places in lookups(length):
        keys = mixed(least_pieces(sums, width)[:, starts] + salts(edits, width, places))
        new = np.ones(keys.shape, bool)
        new[:, 1:] = keys[:, 1:] != keys[:, :-1]
        if (edits, width) == (own_edits, own_width):
            new &= keys != own[:, places]
        line, at = np.nonzero(new)
        found.append((line, keys[line, at], np.zeros(len(line), bool)))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def own_keys(line: str) -> set[int]:
    """Index keys of a line: one for each segment."""
    _, keys, indexed = line_keys([line])
    return set(keys[indexed].tolist())


def lookup_keys(line: str) -> set[int]:
    """Keys by which a line meets lines not longer than itself, its own among them."""
    return set(line_keys([line])[1].tolist())


def same_length(one: str, other: str, at: int = 0, other_at: int = 0) -> int:
    """Length of the common beginning of two texts, read from the given places on."""
    most = min(len(one) - at, len(other) - other_at)
    low, step = 0, 1
    while low < most and one[at + low : at + low + step] == other[other_at + low : other_at + low + step]:
        low, step = low + step, 2 * step
    if low >= most:
        return max(0, most)
    high = min(most, low + step - 1)
    while low < high:
        middle = (low + high + 1) // 2
        if one[at + low : at + middle] == other[other_at + low : other_at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(one: str, other: str, edits: int) -> bool:
    """Whether two texts are at most ``edits`` insertions, deletions or changes apart.

    For each number of edits spent, ``reached`` tells how much of ``one`` can be matched
    on each diagonal from which the edits left still lead to the end.
    """
    longer = len(other) - len(one)
    if abs(longer) > edits:
        return False
    reached = {0: same_length(one, other)}
    for spent in range(1, edits + 1):
        if reached.get(longer, -1) >= len(one):
            return True
        left, now = edits - spent, {}
        for diagonal in range(max(-spent, longer - left), min(spent, longer + left) + 1):
            at = max(reached.get(diagonal, -2) + 1, reached.get(diagonal - 1, -1), reached.get(diagonal + 1, -2) + 1)
            at = min(at, len(one), len(other) - diagonal)
            if at < 0 or at + diagonal < 0:
                continue
            if at < len(one) and at + diagonal < len(other) and one[at] == other[at + diagonal]:
                at += same_length(one, other, at, at + diagonal)
            now[diagonal] = at
        reached = now
    return reached.get(longer, -1) >= len(one)


def document_lines(docs: DataFrame, id_col: str) -> DataFrame:
    """``id, place, line, line_key, long`` of every line with text, without white space around it."""
    trimmed = F.btrim("raw", F.lit(" \t\n\v\f\r"))
    rows = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(whole_text(), "\n")).alias("place", "raw"))
    lines = rows.select("id", "place", trimmed.alias("line")).where("line <> ''")
    return lines.withColumns({"line_key": F.xxhash64("line"), "long": F.char_length("line") >= SHORTEST_LINE})


def distinct_lines(batches: Iterable[pa.RecordBatch], held: int = HELD_BYTES) -> Iterator[dict[int, str]]:
    """Lines by their key, those of several batches together: more are equal or of one length, so each takes less time."""
    once, size = {}, 0
    for batch in batches:
        once.update(zip(batch.column("line_key").to_pylist(), batch.column("line").to_pylist(), strict=True))
        size += batch.nbytes
        if size > held:
            yield once
            once, size = {}, 0
    yield once


def packed_entries(entries: np.ndarray, parts: int) -> pa.RecordBatch:
    """``part, entries``: a row for each part of the keys, with its entries as bytes."""
    part = (entries["value"].view(np.uint64) % np.uint64(parts)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
    ends = pa.array(np.r_[starts, len(part)] * ENTRY.itemsize, pa.int32())
    packs = pa.Array.from_buffers(pa.binary(), len(starts), [None, ends.buffers()[1], pa.py_buffer(entries[order])])
    return pa.RecordBatch.from_arrays([pa.array(part[starts], pa.int32()), packs], ["part", "entries"])


def lines_that_meet(lines: DataFrame, count: int) -> DataFrame:
    """``value, line_key`` of all lines that share a key with another line, one of them by its index.

    Near copies share most of their keys, so the same lines meet under many of them. ``value``
    therefore stands for the lines that meet, not for the key, and they are compared once.
    """
    # Most lines have up to 20 keys.
    tasks = max(1 + count * 20 // TASK_ENTRIES, lines.sparkSession.sparkContext.defaultParallelism)
    parts = min(max(LEAST_PARTS, TASK_PARTS * tasks), MOST_PARTS)

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for once in distinct_lines(batches):
            by_length: dict[int, list[int]] = {}
            for key, line in once.items():
                by_length.setdefault(len(line), []).append(key)
            found = []
            for length, keys in by_length.items():
                many = max(1, HASHED_CHARS // length)
                for part in (keys[at : at + many] for at in range(0, len(keys), many)):
                    line, value, indexed = line_keys([once[key] for key in part])
                    entries = np.empty(len(value), ENTRY)
                    entries["value"], entries["line_key"], entries["indexed"] = value.view(np.int64), np.array(part, np.int64)[line], indexed
                    found.append(entries)
            if found:
                yield packed_entries(np.concatenate(found), parts)

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packs = [np.frombuffer(pack.as_buffer(), ENTRY) for batch in batches for pack in batch.column("entries")]
        if not packs:
            return
        value, key, indexed = (np.concatenate([pack[name] for pack in packs]) for name in ENTRY.names)
        order = np.lexsort((key, value))
        value, key, indexed = value[order], key[order], indexed[order]
        starts = np.flatnonzero(np.r_[True, value[1:] != value[:-1]][: len(value)])
        sizes = np.diff(np.r_[starts, len(value)])
        if not len(starts):
            return
        several = np.maximum.reduceat(key, starts) != np.minimum.reduceat(key, starts)
        shared = np.repeat(several & np.logical_or.reduceat(indexed, starts), sizes)
        new = np.r_[True, (value[1:] != value[:-1]) | (key[1:] != key[:-1])][: len(value)]
        group = np.add.reduceat(np.where(new, mixed(key.view(np.uint64)), np.uint64(0)), starts)
        value = np.repeat(group, sizes).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(value[shared & new]), pa.array(key[shared & new])], ["value", "line_key"])

    sent = lines.select("line_key", "line").mapInArrow(emit, "part int, entries binary")
    return sent.repartition(tasks, "part").mapInArrow(meet, "value bigint, line_key bigint").distinct()


def near_pairs(lines: list[str]) -> Iterator[tuple[int, int]]:
    """Links between lines few edits apart, by their places in the list.

    Lines already linked through others are not compared again, so a family of
    near copies costs about one comparison per line, not one per pair. An edit
    changes the counts of at most two characters by one, so most unlike lines are
    told apart by their counts.
    """
    order = sorted(range(len(lines)), key=lambda i: len(lines[i]))
    lengths = np.array([len(lines[i]) for i in order])
    edits = np.array([allowed_edits(length) for length in lengths.tolist()])
    first = np.searchsorted(lengths, lengths - edits)
    counts = None
    if len(lines) >= COUNTED_GROUP:
        counts = np.stack([np.bincount(code_points(lines[i]) % CLASSES, minlength=CLASSES) for i in order]).astype(np.int32)
    family = np.arange(len(lines))
    for i in range(1, len(lines)):
        before = np.arange(first[i], i)
        if counts is not None:
            apart = np.abs(counts[first[i] : i] - counts[i]).sum(axis=1) + lengths[i] - lengths[before]
            before = before[apart <= 2 * edits[before]]
        for j in before.tolist():
            if family[i] != family[j] and within_edits(lines[order[j]], lines[order[i]], int(edits[j])):
                family[family == family[i]] = family[j]
                yield order[i], order[j]


def compare_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within runs of rows of the same ``value``."""

    def groups() -> Iterator[tuple[list[int], list[str]]]:
        last, keys, lines = None, [], []
        for batch in batches:
            for value, key, line in zip(*(batch.column(c).to_pylist() for c in ("value", "line_key", "line")), strict=True):
                if value != last:
                    yield keys, lines
                    last, keys, lines = value, [], []
                keys.append(key)
                lines.append(line)
        yield keys, lines

    links: set[tuple[int, int]] = set()
    for keys, lines in groups():
        links.update((min(keys[i], keys[j]), max(keys[i], keys[j])) for i, j in near_pairs(lines))
        if len(links) > 100_000:
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links])
            links.clear()
    if links:
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links])


def repeated_lines(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id, place, family, long, repeated`` of every line with text.

    Lines belong to one family if they are equal or, from ``SHORTEST_LINE``
    characters on (``long``), linked by few edits. The
    family's line in the document with the smallest id, and there the first one,
    stays; the others are ``repeated``. Null texts have no lines; ids may repeat.
    """
    lines = document_lines(docs, id_col)
    placed = written(lines.select("id", "place", "line_key", "long"))
    lines = lines.where("long")
    shared = written(lines_that_meet(lines, placed.count()))
    texts = lines.join(shared.select("line_key").distinct(), "line_key", "left_semi").select("line_key", "line").distinct()
    together = shared.join(texts, "line_key").repartition("value").sortWithinPartitions("value", "line_key")
    links = written(together.select("value", "line_key", "line").mapInArrow(compare_groups, "a bigint, b bigint"))
    families = connected_components(links).withColumnRenamed("node", "line_key")
    placed = written(placed.join(families, "line_key", "left"))
    placed = placed.select("id", "place", "long", F.coalesce("root", "line_key").alias("family"))
    first = placed.groupBy("family").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "place")).alias("first"))
    stays = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("place") == F.col("first.place"))
    return placed.join(first, "family").select("id", "place", "family", "long", (~stays).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents with their repeated long lines taken out of ``text``; all rows and columns stay.

    Short ones stay, since a heading or an answer is needed where it stands. Unlike
    texts of one id, or without id, are documents of their own; rows equal in both
    are treated alike.
    """
    row = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), text_key().alias("text_key"))
    found = repeated_lines(docs.select(row.alias("row"), "text"), "row").where("repeated and long")
    places = found.groupBy(F.col("id").alias("line_row")).agg(F.collect_set("place").alias("gone"))
    packed = docs.select(F.struct("*").alias("doc"), row.alias("row"))
    joined = packed.join(places, F.col("row") == F.col("line_row"), "left")
    lines = F.split(F.col("doc.text"), "\n")
    kept = F.array_join(F.filter(lines, lambda line, place: ~F.array_contains("gone", place)), "\n")
    return joined.select(F.col("doc").withField("text", F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(kept)).alias("doc")).select("doc.*")


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus document: how many long lines it has, and which of all its lines repeat another."""
    docs = read_table(spark, folder, "documents")
    gone = F.sort_array(F.collect_list(F.when(F.col("repeated"), F.col("place"))))
    found = repeated_lines(docs).groupBy(F.col("id").alias("line_id")).agg(F.count_if("long").alias("long_lines"), gone.alias("repeated_lines"))
    joined = docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("line_id")), "left")
    return joined.select("doc_id", F.coalesce("long_lines", F.lit(0)).alias("long_lines"), F.coalesce("repeated_lines", F.array().cast("array<int>")).alias("repeated_lines"))
