"""Suffix order and common prefixes of a text that may be larger than memory.

Induced sorting: only the suffixes that start a rise after a fall (the seeds) are
compared. Every other suffix is one letter longer than one already in place, so
the sorted sequence is written by reading it: once upwards for falling suffixes,
once downwards for rising ones. What is still to come waits in queues by first
letter, on disk beyond a number of entries. Each entry carries the length of the
prefix that it has in common with its neighbour; the value of a longer pair is one
more than the smallest value between the two shorter suffixes. No common prefix is
followed beyond ``depth`` letters, and suffixes alike that far count as equal.
"""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ENTRY = np.dtype([("at", "<i8"), ("common", "<u2")])
LETTERS = 256
# Entries handled at once, entries waiting in memory, and seeds compared in memory.
BLOCK = 1 << 16
WAITING = 1 << 23
SEEDS = 1 << 16
CHUNK = 1 << 20


def entries(at: np.ndarray, common: np.ndarray | int) -> np.ndarray:
    block = np.empty(len(at), ENTRY)
    block["at"] = at
    block["common"] = common
    return block


class LetterQueues:
    """Entries by letter, in the order in which they came; on disk beyond ``waiting`` entries."""

    def __init__(self, waiting: int):
        self.waiting = waiting
        self.resident = 0
        self.blocks: list[deque] = [deque() for _ in range(LETTERS)]
        self.file = tempfile.TemporaryFile()
        self.size = 0

    def push(self, letter: int, block: np.ndarray) -> None:
        self.blocks[letter].append(block)
        self.resident += len(block)
        if self.resident > self.waiting:
            self.spill()

    def spill(self) -> None:
        """Move all waiting entries to the end of the file, one run for each letter."""
        self.file.seek(self.size)
        for queue in self.blocks:
            kept, moved = [b for b in queue if isinstance(b, tuple)], [b for b in queue if not isinstance(b, tuple)]
            if moved:
                run = np.concatenate(moved)
                self.file.write(run.tobytes())
                kept += [(self.size + i * ENTRY.itemsize, min(BLOCK, len(run) - i)) for i in range(0, len(run), BLOCK)]
                self.size += run.nbytes
                queue.clear()
                queue.extend(kept)
        self.resident = 0

    def take(self, letter: int, newest: bool = False) -> np.ndarray | None:
        """About ``BLOCK`` of the oldest (or newest) entries of a letter, in order; None when it has none."""
        queue, found, n = self.blocks[letter], [], 0
        while queue and n < BLOCK:
            block = queue.pop() if newest else queue.popleft()
            if isinstance(block, tuple):
                self.file.seek(block[0])
                block = np.frombuffer(self.file.read(block[1] * ENTRY.itemsize), ENTRY)
            else:
                self.resident -= len(block)
            found.append(block)
            n += len(block)
        return np.concatenate(found[::-1] if newest else found) if found else None


    def all_of(self, letter: int) -> np.ndarray:
        """All positions of a letter, oldest first."""
        found = [np.zeros(0, np.int64)]
        while (block := self.take(letter)) is not None:
            found.append(block["at"].copy())
        return np.concatenate(found)


class RangeMinima:
    """Smallest value of any range of a short array, from minima of ranges that double in length."""

    def __init__(self, values: np.ndarray):
        self.levels = np.empty((max(1, len(values).bit_length()), len(values)), values.dtype)
        self.levels[0] = values
        for k in range(1, len(self.levels)):
            half = 1 << (k - 1)
            self.levels[k] = self.levels[k - 1]
            np.minimum(self.levels[k - 1][:-half], self.levels[k - 1][half:], out=self.levels[k][:-half])

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minima of the ranges from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(np.float32))[1] - 1
        return np.minimum(self.levels[level, first], self.levels[level, last - (1 << level) + 1])


class Induction:
    """One reading of the sorted suffixes, which puts those of one kind that are a letter longer in their queues."""

    def __init__(self, text: np.ndarray, falls: np.ndarray, upwards: bool, depth: int, queues: LetterQueues):
        self.text, self.falls, self.upwards, self.depth, self.queues = text, falls, upwards, depth, queues
        self.begun = np.zeros(LETTERS, bool)
        # Per letter: smallest common prefix read since its last entry.
        self.since = np.zeros(LETTERS, np.uint16)

    def begin(self, position: int) -> None:
        """Put the suffix that nothing precedes in place."""
        letter = int(self.text[position])
        self.begun[letter] = True
        self.queues.push(letter, entries(np.array([position]), 0))

    def read(self, block: np.ndarray) -> None:
        at, common = block["at"], np.ascontiguousarray(block["common"])
        member = np.flatnonzero((at > 0) & (self.falls[at - 1] == self.upwards))
        minima = RangeMinima(common)
        if not len(member):
            np.minimum(self.since, minima.levels[0].min(), out=self.since)
            return
        letters = self.text[at[member] - 1]
        order = np.argsort(letters, kind="stable")
        member, letters = member[order], letters[order]
        first = np.flatnonzero(np.concatenate([[True], letters[1:] != letters[:-1]]))
        last = np.append(first[1:], len(letters)) - 1
        present = letters[first]
        before = np.concatenate([[0], member[:-1] + 1])
        before[first] = 0
        shared = minima.between(before, member)
        shared[first] = np.minimum(shared[first], self.since[present])
        shared = np.minimum(shared + 1, self.depth)
        shared[first[~self.begun[present]]] = 0
        np.minimum(self.since, common.min(), out=self.since)
        after = member[last] + 1
        more = after < len(common)
        self.since[present] = self.depth
        self.since[present[more]] = minima.between(after[more], np.full(more.sum(), len(common) - 1))
        self.begun[present] = True
        longer = entries(at[member] - 1, shared)
        for letter, i, j in zip(present.tolist(), first.tolist(), last.tolist(), strict=True):
            self.queues.push(letter, longer[i : j + 1])


def on_disk(size: int, kind: type) -> np.ndarray:
    """An array in an unnamed file, which goes when the array does."""
    return np.memmap(tempfile.TemporaryFile(), kind, shape=size)


def falling(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is larger than the one that starts a letter later; the end counts as smallest."""
    falls, later = on_disk(len(text), bool), True
    for stop in range(len(text), 0, -CHUNK):
        start = max(0, stop - CHUNK)
        part = text[start : stop + 1]
        change = np.flatnonzero(part[1:] != part[:-1])
        runs = np.diff(np.append(change, len(part) - 1), prepend=-1)
        falls[start : stop + 1] = np.repeat(np.append(part[change] > part[change + 1], later), runs)
        later = falls[start]
    return falls


def seeds_by_letter(text: np.ndarray, falls: np.ndarray, waiting: int) -> LetterQueues:
    """Every start of a rise after a fall, by its letter."""
    seeds = LetterQueues(waiting)
    for start in range(1, len(text), CHUNK):
        rises = ~falls[start : start + CHUNK] & falls[start - 1 : start + CHUNK - 1][: len(text) - start]
        at = np.flatnonzero(rises) + start
        letters = text[at]
        order = np.argsort(letters, kind="stable")
        at, letters = at[order], letters[order]
        for part in np.split(at, np.flatnonzero(letters[1:] != letters[:-1]) + 1):
            if len(part):
                seeds.push(int(text[part[0]]), entries(part, 0))
    return seeds


def common_prefix(text: np.ndarray, a: int, b: int, depth: int) -> int:
    n = min(depth, len(text) - max(a, b))
    unlike = np.flatnonzero(text[a : a + n] != text[b : b + n])
    return int(unlike[0]) if len(unlike) else n


def sorted_seeds(text: np.ndarray, seeds: np.ndarray, depth: int, known: int = 0) -> Iterator[np.ndarray]:
    """The seeds in order, in blocks, with common prefixes; the first ``known`` letters of all are equal.

    Too many seeds are split by their next letter, and each part is sorted in turn.
    """
    if known < depth and len(seeds) > SEEDS:
        letters = text[np.minimum(seeds + known, len(text) - 1)].astype(np.int16)
        letters[seeds + known >= len(text)] = -1
        order = np.argsort(letters, kind="stable")
        borders = np.flatnonzero(np.diff(letters[order])) + 1
        for part in np.split(seeds[order], borders):
            for i, block in enumerate(sorted_seeds(text, part, depth, known + 1)):
                if i == 0:
                    block["common"][0] = known
                yield block
        return
    for i in range(0, len(seeds), SEEDS):
        part = seeds[i : i + SEEDS]
        if known == depth:
            yield entries(part, depth)
            continue
        width = depth - known
        padded = np.append(text[known:], np.zeros(depth, text.dtype)) if part[-1] + depth > len(text) else text[known:]
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[part]
        if part[-1] + depth > len(text) and not text.all():  # some end early, which zeros could not tell from others
            strings = pa.array([text[s + known : s + depth].tobytes() for s in part.tolist()], pa.binary())
        else:
            strings = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(part), [None, pa.py_buffer(rows)])
        order = pc.sort_indices(strings).to_numpy()
        rows, at = rows[order], part[order]
        unlike = rows[1:] != rows[:-1]
        shared = np.where(unlike.any(axis=1), unlike.argmax(axis=1), width) + known
        yield entries(at, np.append(0, np.minimum(shared, len(text) - np.maximum(at[1:], at[:-1]))))


def suffix_order(text: np.ndarray, depth: int, visit: Callable[[np.ndarray], None], waiting: int = WAITING) -> None:
    """Call ``visit`` with all suffixes of ``text`` in falling order, in blocks.

    An entry has the start of a suffix and the length of the prefix, at most
    ``depth``, that it has in common with the entry visited before it. An empty
    text has no suffixes.
    """
    if not len(text):
        return
    falls = falling(text)
    seeds = seeds_by_letter(text, falls, waiting)
    queues, placed = LetterQueues(waiting), LetterQueues(waiting)
    upwards = Induction(text, falls, True, depth, queues)
    upwards.begin(len(text) - 1)
    for letter in range(LETTERS):
        last = None
        while (block := queues.take(letter)) is not None:
            upwards.read(block)
            placed.push(letter, block)
            last = int(block["at"][-1])
        for i, block in enumerate(sorted_seeds(text, seeds.all_of(letter), depth)):
            if i == 0:
                block["common"][0] = 0 if last is None else common_prefix(text, last, int(block["at"][0]), depth)
            upwards.read(block)
    queues = LetterQueues(waiting)
    downwards = Induction(text, falls, False, depth, queues)
    for letter in reversed(range(LETTERS)):
        last = None
        while (block := queues.take(letter)) is not None:
            downwards.read(block)
            visit(block)
            last = int(block["at"][-1])
        shared = None
        while (block := placed.take(letter, newest=True)) is not None:
            if shared is None:
                shared = 0 if last is None else common_prefix(text, last, int(block["at"][-1]), depth)
            turned = entries(block["at"][::-1], np.append(shared, block["common"][:0:-1]))
            shared = int(block["common"][0])
            downwards.read(turned)
            visit(turned)


def repeated_starts(text: np.ndarray, length: int, counted: np.ndarray, waiting: int = WAITING) -> np.ndarray:
    """Whether the ``length`` letters from each counted start also stand at an earlier counted start."""
    repeated = on_disk(len(text), bool) if len(text) else np.zeros(0, bool)
    none = len(text)
    earliest = none

    def mark(block: np.ndarray) -> None:
        nonlocal earliest
        at, alike = block["at"], block["common"] >= length
        starts = np.where(counted[at], at, none)
        first = np.flatnonzero(~alike)
        if alike[0]:
            first = np.append(0, first)
        smallest = np.minimum.reduceat(starts, first)
        if alike[0] and earliest < none:
            repeated[earliest] = True
            smallest[0] = min(smallest[0], earliest)
        repeated[starts[starts < none]] = True
        repeated[smallest[smallest < none]] = False
        earliest = int(smallest[-1])

    suffix_order(text, length, mark, waiting)
    return repeated
