"""Exact and near copies of documents, and repeated lines, against brute force."""

import random

import numpy as np
import pytest

from revlens.llm import exact_dedup, line_dedup, simhash
from revlens.llm.components import connected_components

ODD = [
    (1, "a b", "x"), (2, "ab ", "x"), (3, None, "x"), (4, "", None), (5, " \t\n", "y"), (None, "a b", "y"),
    (7, "word " * 30_000, "y"), (8, "a b", "x"), (8, "a b", "x"),
]


def test_exact_copies_keep_the_longest_then_the_smallest_id(corpus):
    rows = exact_dedup.exact_duplicates(corpus(ODD), counters=2).collect()
    found = sorted(((r.id or 0), r.keep_id, r.group_size, r.kept) for r in rows)
    assert found == [
        (0, 1, 5, False), (1, 1, 5, True), (2, 1, 5, False), (3, 5, 3, False), (4, 5, 3, False), (5, 5, 3, True), (7, 7, 1, True),
        (8, 1, 5, False), (8, 1, 5, False),
    ]


def test_dropping_exact_copies_keeps_columns_and_one_of_repeated_rows(corpus):
    docs = corpus([*ODD, (9, "same", "x"), (9, "same", "x")])
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [1, 5, 7, 9]


def test_summary_keeps_every_frequent_value():
    counts = exact_dedup.reduce_counters({"a": 50, "b": 30, "c": 1, "d": 1}, 2)
    assert counts == {"a": 49, "b": 29}


@pytest.mark.parametrize("distance", [2, 3])
def test_fingerprint_links_equal_brute_force(spark, distance):
    rng = np.random.default_rng(distance)
    values = rng.integers(0, 2**64, 60, np.uint64)
    near = [v ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, n, replace=False))) for v in values for n in (1, 2, 3, 4)]
    every = np.unique(np.concatenate([values, np.array(near, np.uint64), np.array([0, 7, 2**64 - 1], np.uint64)]))
    table = spark.createDataFrame([(int(v),) for v in every.view(np.int64)], "fingerprint long").repartition(4)
    company = simhash.with_company(table, distance)
    links = simhash.meetings(company, distance)
    found = {r.node: r.root for r in connected_components(links).collect()}
    root = {int(v): int(v) for v in every.view(np.int64)}
    for _ in range(10):
        for v in every:
            close = every[np.bitwise_count(every ^ v) <= distance].view(np.int64)
            low = min(root[int(c)] for c in close)
            root.update({int(c): low for c in close})
    assert {v: found.get(v, v) for v in root} == root


def test_simhash_of_few_or_no_words():
    assert simhash.simhash(" \n") == 0
    assert simhash.simhash("One  TWO") == simhash.simhash("one two") != 0


def test_near_copies_with_odd_rows(corpus):
    found = {r.id: r.component_id for r in simhash.near_duplicates(corpus(ODD)).collect()}
    assert found[5] == found[4] == found[3] == 3 and found[8] == 1
    assert simhash.drop_near_duplicates(corpus(ODD)).where("doc_id = 8").isEmpty()
    assert simhash.drop_near_duplicates(corpus([])).count() == 0


def test_unrelated_texts_with_null_or_equal_ids_all_stay(corpus):
    texts = ["a red bird sings in the tree", "seven boats left the harbour at noon", "bread needs flour and water", "nobody reads long manuals"]
    kept = simhash.drop_near_duplicates(corpus([(i, t, "x") for i, t in zip([None, None, 5, 5], texts, strict=True)]))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def distance(one, other):
    """Edit distance by the full table."""
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_edit_distance_and_keys_miss_nothing():
    rng = random.Random(3)
    for _ in range(1500):
        one = [rng.choice("abc") for _ in range(rng.randint(18, 60))]
        other = one[:]
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(other))
            other[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        one, other = sorted(("".join(one), "".join(other)), key=len)
        away = distance(one, other)
        assert all(line_dedup.within_edits(one, other, k) == (away <= k) for k in (0, 1, 2))
        if len(one) >= line_dedup.SHORTEST_LINE and away <= line_dedup.allowed_edits(len(one)):
            assert set(line_dedup.own_keys(one)) & (line_dedup.lookup_keys(other) | set(line_dedup.own_keys(other)))


def test_short_lines_repeat_if_they_are_equal(corpus):
    docs = corpus([(1, "Home\n\nNews", "x"), (2, " Home\nNews!\n\n", "x"), (3, "Hone\nHome", "x")])
    found = {(r.id, r.place): r.repeated for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {(1, 0): False, (1, 2): False, (2, 0): True, (2, 1): False, (3, 0): False, (3, 1): True}


def test_repeated_lines_are_taken_out(corpus):
    line = "This notice stands under every page of the site."
    docs = corpus([(1, f"One.\n{line}", "x"), (2, f"{line.replace('every', 'evry')}\nTwo.", "x"), (3, None, "x"), (4, "One.", "x")])
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {1: f"One.\n{line}", 2: "Two.", 3: None, 4: "One."}
    assert line_dedup.drop_repeated_lines(corpus([])).count() == 0


def test_unlike_texts_without_or_with_equal_ids_keep_their_lines(corpus):
    one, other = "The first text of this test repeats nothing at all.", "Quite different words stand in the second text."
    for doc_id in (None, 7):
        docs = corpus([(doc_id, f"{one}\n{other[::-1]}", "s"), (doc_id, other, "s")])
        assert sorted(r.text for r in line_dedup.drop_repeated_lines(docs).collect()) == sorted([f"{one}\n{other[::-1]}", other])


def test_edits_grow_with_the_line():
    # Made-up lines up to 905 characters, changed at random places.
    rng = random.Random(5)
    assert [line_dedup.allowed_edits(n) for n in (20, 36, 225, 900, 90_000)] == [1, 2, 5, 10, 100]
    for length in [*range(20, 300, 9), 905]:
        edits = line_dedup.allowed_edits(length)
        one = "".join(rng.choice("abcdefgh ") for _ in range(length))
        other = list(one)
        for at in sorted(rng.sample(range(length), edits), reverse=True):
            other[at : at + rng.randint(0, 1)] = rng.choice(["x", "y", "xy"[: rng.randint(0, 1)]])
        one, other = sorted((one, "".join(other)), key=len)
        away = distance(one, other)
        assert all(line_dedup.within_edits(one, other, k) == (away <= k) for k in (edits - 1, edits, edits + 1))
        if len(one) >= line_dedup.SHORTEST_LINE and away <= line_dedup.allowed_edits(len(one)):
            assert line_dedup.own_keys(one) & line_dedup.lookup_keys(other)


def test_families_of_long_lines_equal_all_pairs(corpus):
    # Made-up lines of 300 characters in families of near copies, each some edits from the one before.
    rng = random.Random(6)
    lines = []
    for _ in range(3):
        line = "".join(rng.choice("abcdefghijklmnop ") for _ in range(300)).replace(" ", "q", 1).strip()
        for edits in (0, 2, 4, 5, 9):
            changed = list(line)
            for at in rng.sample(range(1, len(line) - 1), edits):
                changed[at] = "z"
            line = "".join(changed)
            lines.append(line)
    near = [[j for j in range(i) if distance(one, lines[j]) <= line_dedup.allowed_edits(300)] for i, one in enumerate(lines)]
    root = list(range(len(lines)))
    for i, links in enumerate(near):
        root = [min(root[j] for j in (i, *links)) if r in {root[j] for j in (i, *links)} else r for r in root]
    found = {r.id: r.repeated for r in line_dedup.repeated_lines(corpus([(i, line, "x") for i, line in enumerate(lines)])).collect()}
    assert found == {i: root[i] != i for i in range(len(lines))}


def test_unlike_lines_with_a_common_part_are_told_apart_by_their_characters(monkeypatch):
    # Made-up lines: the same 40 characters, then 160 of their own; every tenth is a near copy of the line before it.
    rng, lines, compared = random.Random(4), [], []
    for i in range(200):
        own = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", [rng.random() ** 3 for _ in range(27)], k=160))
        lines.append(f"{lines[-1][:-1]}#" if i % 10 == 9 else f"This part stands in all of these lines: {own}")
    within = line_dedup.within_edits
    monkeypatch.setattr(line_dedup, "within_edits", lambda *pair: compared.append(pair) or within(*pair))
    assert {tuple(sorted(pair)) for pair in line_dedup.near_pairs(lines)} == {(i - 1, i) for i in range(9, 200, 10)}
    assert len(compared) < 100


def test_lines_that_share_many_keys_meet_once(spark):
    # Made-up lines: two that differ in one letter and have most keys in common, and one of its own.
    line = "The quick brown fox jumps over the lazy dog while seven wizards mix a potion of quartz and honey. " * 3
    lines = spark.createDataFrame([(1, line), (2, line.replace("wizards", "lizards", 1)), (3, line[::-1])], "line_key bigint, line string")
    met = line_dedup.lines_that_meet(lines, 3).collect()
    assert sorted(row.line_key for row in met) == [1, 2] and len({row.value for row in met}) == 1


def test_index_entries_travel_in_few_packs():
    rng = np.random.default_rng(5)
    entries = np.empty(50_000, line_dedup.ENTRY)
    entries["value"], entries["line_key"] = rng.integers(-(2**63), 2**63, (2, len(entries)))
    entries["indexed"] = entries["line_key"] % 3 == 0
    packs = line_dedup.packed_entries(entries, 100)
    found = [np.frombuffer(pack, line_dedup.ENTRY) for pack in packs.column("entries").to_pylist()]
    assert packs.column("part").to_pylist() == list(range(100))
    assert all((pack["value"].view(np.uint64) % np.uint64(100) == part).all() for part, pack in enumerate(found))
    assert sorted(np.concatenate(found).tolist()) == sorted(entries.tolist())
