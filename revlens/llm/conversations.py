"""Repairing the structure of conversations with the fewest, cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. A turn may be kept, given the other role or
deleted, and empty turns may be inserted. The cheapest edits follow from four states
(nothing yet, after a system, a user, an assistant turn), each with its cost so far.

Only cost vectors are kept, never a table of all turns (Hirschberg, 1975): costs
from the front and from the back meet in the middle, the best state there is fixed,
and both halves are solved in the same way. A vector also ranks its states by the
letters of their edits, so that of equally cheap repairs the one with the
alphabetically first edits is found. A long conversation is cut into blocks. Each
block is reduced to the costs between its first and last states, these are solved
like single turns, and then all blocks are solved side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import SPACE_CLASS, written
from revlens.operators.sequence import group_row_numbers

DELETE, INSERT, RENAME, UNFINISHED = 2, 5, 1, 5
BLOCK_TURNS = 1 << 14
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Per step: costs and edits between a state before it and one after it.
Step = dict[tuple[int, int], tuple[int, str | int]]
# Per (first state, last state): cost so far, and rank by the letters of the edits so far.
Costs = dict[tuple[int, int], tuple[int, int]]


def following(state: int) -> int:
    """The state after an inserted or renamed turn."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def turn_step(initial: str, unwanted: bool, unfinished: bool) -> Step:
    """Cheapest edits of one turn, with turns inserted before it, for every pair of states."""
    step: Step = {}

    def offer(before: int, after: int, cost: int, edits: str) -> None:
        step[before, after] = min(step.get((before, after), (cost, edits)), (cost, edits))

    for before in range(4):
        state = before
        for inserted in range(3):
            cost, edits = INSERT * inserted, "I" * inserted
            offer(before, state, cost + DELETE, edits + "D")
            if not unwanted:
                cost += UNFINISHED * unfinished
                kept = {"s": SYSTEM if state == START else None, "u": USER if state != USER else None, "a": ASSISTANT if state == USER else None}
                if kept.get(initial) is not None:
                    offer(before, kept[initial], cost, edits + "K")
                offer(before, following(state), cost + RENAME, edits + "R")
            state = following(state)
    return step


# Turns inserted at the end of a conversation, by the state before them.
ENDINGS = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}


def ranked(found: dict) -> Costs:
    order = {edits: i for i, edits in enumerate(sorted({x[1:] for x in found.values()}))}
    return {states: (x[0], order[x[1:]]) for states, x in found.items()}


def forwards(steps: Sequence[Step], starts: Iterable[int]) -> Costs:
    """Costs from the given states to every state after the steps."""
    costs: Costs = {(s, s): (0, 0) for s in starts}
    for step in steps:
        found: dict = {}
        for (first, state), (cost, rank) in costs.items():
            for after in range(4):
                if move := step.get((state, after)):
                    offer = (cost + move[0], rank, move[1])
                    found[first, after] = min(found.get((first, after), offer), offer)
        costs = ranked(found)
    return costs


def backwards(steps: Sequence[Step], end: int) -> Costs:
    """Costs from every state before the steps to the given one after them."""
    costs: Costs = {(end, end): (0, 0)}
    for step in reversed(steps):
        found: dict = {}
        for (state, last), (cost, rank) in costs.items():
            for before in range(4):
                if move := step.get((before, state)):
                    offer = (cost + move[0], move[1], rank)
                    found[before, last] = min(found.get((before, last), offer), offer)
        costs = ranked(found)
    return costs


def states_between(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way from ``start`` to ``end``."""
    if len(steps) == 1:
        return [end]
    middle = len(steps) // 2
    front, back = forwards(steps[:middle], [start]), backwards(steps[middle:], end)
    meeting = min(
        (cost + back[state, end][0], rank, back[state, end][1], state)
        for (_, state), (cost, rank) in front.items()
        if (state, end) in back
    )[3]
    return states_between(steps[:middle], start, meeting) + states_between(steps[middle:], meeting, end)


def best_end(steps: Sequence[Step]) -> int:
    """The state in which the cheapest repair of a whole conversation leaves its last turn."""
    costs = forwards(steps, [START])
    return min((cost + INSERT * len(ENDINGS[state]), rank, ENDINGS[state], state) for (_, state), (cost, rank) in costs.items())[3]


def repaired_turns(before: int, edits: str, role: str, text: str) -> list[dict]:
    """The turns that the edits of one turn leave, given the state before it."""
    turns, state = [], before
    for edit in edits:
        if edit == "K":
            turns.append({"role": role, "text": text})
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        elif edit != "D":
            state = following(state)
            turns.append({"role": ROLES[state], "text": text if edit == "R" else ""})
    return turns


def rows_by(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Neighbouring rows with equal values in the named columns."""
    return groupby((row for batch in batches for row in batch.to_pylist()), itemgetter(*names))


def in_batches(rows: Iterable[dict], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def step_of(row: dict) -> Step:
    return turn_step(row["role"][:1], row["fault"] in ("blank", "duplicate"), row["fault"] == "truncated")


def with_faults(turns: DataFrame, id_col: str) -> DataFrame:
    """``talk, place, block, turn, role, text, fault`` of every turn, in the order of its conversation."""
    named = turns.select(
        F.coalesce(F.to_json(F.struct(F.col(id_col).alias("id"))), F.lit("")).alias("talk"),
        F.col(id_col).alias("id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    placed = written(group_row_numbers(named, "talk", order, "place"))
    firsts = placed.groupBy("talk", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("talk", "place", F.lit(True).alias("first"))
    filled = F.regexp_replace("text", f"[{SPACE_CLASS}]+$", "")
    fault = (
        F.when(filled == "", "blank").when(F.col("first").isNull(), "duplicate").when(~filled.rlike(r"[.!?]\z"), "truncated")
    )
    block = F.floor(F.col("place") / BLOCK_TURNS).alias("block")
    return written(placed.join(firsts, ["talk", "place"], "left").select("id", "talk", "place", block, "turn", "role", "text", fault.alias("fault")))


BORDER = pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("rank", pa.int64())])


def block_borders(turns: DataFrame) -> DataFrame:
    """``talk, block, start, end, closing``: the states between which each block is repaired."""

    def reduced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("talk", pa.string()), ("block", pa.int64()), ("costs", pa.list_(BORDER))])

        def summaries() -> Iterator[dict]:
            for (talk, block), rows in rows_by(batches, "talk", "block"):
                costs = forwards([step_of(row) for row in rows], range(4))
                moves = [{"before": a, "after": b, "cost": c, "rank": r} for (a, b), (c, r) in costs.items()]
                yield {"talk": talk, "block": block, "costs": moves}

        return in_batches(summaries(), schema)

    def crossed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("talk", pa.string()), ("block", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("closing", pa.string())])

        def borders() -> Iterator[dict]:
            for _, group in groupby((row for batch in batches for row in batch.to_pylist()), itemgetter("talk")):
                blocks = list(group)
                steps = [{(m["before"], m["after"]): (m["cost"], m["rank"]) for m in b["costs"]} for b in blocks]
                ends = states_between(steps, START, best_end(steps))
                for i, b in enumerate(blocks):
                    closing = ENDINGS[ends[i]] if i == len(blocks) - 1 else ""
                    yield {"talk": b["talk"], "block": b["block"], "start": ends[i - 1] if i else START, "end": ends[i], "closing": closing}

        return in_batches(borders(), schema)

    kinds = turns.select("talk", "block", "place", "role", "fault").repartition("talk", "block").sortWithinPartitions("talk", "block", "place")
    costs = kinds.mapInArrow(reduced, "talk string, block bigint, costs array<struct<before:int,after:int,cost:bigint,rank:bigint>>")
    ordered = costs.repartition("talk").sortWithinPartitions("talk", "block")
    return ordered.mapInArrow(crossed, "talk string, block bigint, start int, end int, closing string")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Every turn with its fault and its cheapest edits.

    ``turns`` has a conversation's id, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are taken by number, null first, then by role and text. A
    null role or text counts as one space, a null id names one conversation. Returns
    ``id, talk, place, turn, role, text, fault, edits, cost, repaired``: ``talk`` is
    the id as JSON, ``fault`` is blank, duplicate (role and text stand earlier),
    truncated (no final ``.``, ``!`` or ``?``) or null, ``edits`` has the letters of
    Insert, then Keep, Rename or Delete, and ``repaired`` the turns that take this one's
    place. An empty table gives no rows.
    """
    judged = with_faults(turns, id_col)
    borders = written(block_borders(judged))
    schema = pa.schema(
        [
            ("talk", pa.string()),
            ("place", pa.int32()),
            ("edits", pa.string()),
            ("cost", pa.int64()),
            ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ]
    )

    def solved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edited() -> Iterator[dict]:
            for _, group in rows_by(batches, "talk", "block"):
                rows = list(group)
                steps, before = [step_of(row) for row in rows], rows[0]["start"]
                for i, after in enumerate(states_between(steps, before, rows[0]["end"])):
                    cost, edits = steps[i][before, after]
                    if i == len(rows) - 1:
                        edits, cost = edits + rows[i]["closing"], cost + INSERT * len(rows[i]["closing"])
                    left = repaired_turns(before, edits, rows[i]["role"], rows[i]["text"])
                    yield {"talk": rows[i]["talk"], "place": rows[i]["place"], "edits": edits, "cost": cost, "repaired": left}
                    before = after

        return in_batches(edited(), schema)

    within = judged.select("talk", "block", "place", "role", "text", "fault").join(borders, ["talk", "block"])
    edits = within.repartition("talk", "block").sortWithinPartitions("talk", "block", "place").mapInArrow(
        solved, "talk string, place int, edits string, cost bigint, repaired array<struct<role:string,text:string>>"
    )
    return judged.drop("block").join(edits, ["talk", "place"])


def conversation_audits(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits that repair it and a digest of the result.

    Takes the result of ``repair_conversations``. Returns ``id, gaps`` (turn numbers
    missing between the first and the last), ``blank, duplicate, truncated, illegal``
    (neighbours whose roles may not follow each other), ``cost, audit`` (the letters of
    all edits) and ``repaired_sha256`` (of the lines ``role:text``). Turns are read
    one after the other, so a conversation may be longer than memory.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("talk", pa.string()), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def audited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def talks() -> Iterator[dict]:
            for talk, rows in groupby((row for batch in batches for row in batch.to_pylist()), itemgetter("talk")):
                found, digest, audit, lines = dict.fromkeys(counts, 0), hashlib.sha256(), [], 0
                turn = initial = None
                for row in rows:
                    if row["turn"] is not None:
                        found["gaps"] += 0 if turn is None else max(0, row["turn"] - turn - 1)
                        turn = row["turn"]
                    if row["fault"]:
                        found[row["fault"]] += 1
                    found["illegal"] += initial is not None and initial + row["role"][:1] not in ("su", "ua", "au")
                    initial = row["role"][:1]
                    found["cost"] += row["cost"]
                    audit.append(row["edits"])
                    for line in row["repaired"]:
                        digest.update(f"{chr(10) if lines else ''}{line['role']}:{line['text']}".encode())
                        lines += 1
                yield {"talk": talk, **found, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

        return in_batches(talks(), schema)

    rows = repaired.select("talk", "place", "turn", F.substring("role", 1, 1).alias("role"), "fault", "edits", "cost", "repaired")
    kinds = ", ".join(f"{c} bigint" for c in counts)
    audits = rows.repartition("talk").sortWithinPartitions("talk", "place").mapInArrow(
        audited, f"talk string, {kinds}, audit string, repaired_sha256 string"
    )
    key = F.from_json("talk", F.lit(f"id {repaired.schema['id'].dataType.simpleString()}"))
    return audits.select(key["id"].alias("id"), *counts, "audit", "repaired_sha256")
