import hashlib
import heapq
import random
from itertools import groupby

import pytest

from revlens.llm import conversations

# All turns here are made up for the test.
TEXTS = ["Made up.", "Also made up!", "cut off", "", " \t", "Is it?", None]


def cheapest(turns):
    """Cheapest and alphabetically first edits by a search over all of them, and the turns left."""
    seen, kinds = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        kinds.append((not bare or (role, text) in seen, bool(bare) and bare[-1] not in ".!?"))
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, state, left = heapq.heappop(queue)
        if i == len(turns) and state in ("", "a"):
            return cost, audit, left
        if (i, state) in done:
            continue
        done.add((i, state))
        new = "a" if state == "u" else "u"
        name = {"u": "user", "a": "assistant"}[new]
        heapq.heappush(queue, (cost + 5, audit + "I", i, new, (*left, f"{name}:")))
        if i < len(turns):
            (role, text), (unwanted, unfinished) = turns[i], kinds[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, state, left))
            if not unwanted:
                more = cost + 5 * unfinished
                heapq.heappush(queue, (more + 1, audit + "R", i + 1, new, (*left, f"{name}:{text}")))
                if role[0] == new or (role[0] == "s" and state == ""):
                    heapq.heappush(queue, (more, audit + "K", i + 1, role[0], (*left, f"{role}:{text}")))


def in_order(row):
    """Talks and turns by number, null first, then by role and text."""
    talk, turn, role, text = row
    return talk is not None, talk or 0, turn is not None, turn or 0, role or " ", " " if text is None else text


@pytest.mark.parametrize("block", [3, 1 << 14])
def test_repairs_match_a_search_over_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    rng = random.Random(2)
    rows = [
        (talk, rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(TEXTS) if rng.random() < 0.5 else f"Turn {n}.")
        for talk in [None, *range(40)]
        for n in range(rng.randrange(1, 14))
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.id: r for r in conversations.conversation_audits(conversations.repair_conversations(turns)).collect()}
    groups = {k: list(g) for k, g in groupby(sorted(rows, key=in_order), key=lambda r: r[0])}
    assert got.keys() == groups.keys()
    for talk, group in groups.items():
        plain = [(r[2] or " ", " " if r[3] is None else r[3]) for r in group]
        cost, audit, left = cheapest(plain)
        row = got[talk]
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(left).encode()).hexdigest()
        numbers = {r[1] for r in group if r[1] is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[0][0] + b[0][0] for a, b in zip(plain, plain[1:], strict=False)]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_long_text_repeats_and_faults(spark):
    rows = [(1, 1, "user", "x" * 200_000 + "."), (1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes."), (1, 5, "user", " "), (1, 6, "user", "and")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as place", "1 as cost")
    repaired = conversations.repair_conversations(turns).orderBy("place").collect()
    assert [r.fault for r in repaired] == [None, None, "duplicate", "blank", "truncated"]
    assert [r.edits for r in repaired] == ["K", "K", "D", "D", "D"]


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.conversation_audits(conversations.repair_conversations(turns)).collect() == []
