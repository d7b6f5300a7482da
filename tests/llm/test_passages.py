import random

import numpy as np
import pytest

from revlens.llm import passages, suffix_order


def random_text(rng, size):
    return "".join(rng.choice("ab é") for _ in range(size))


def kept_by_definition(texts, length):
    """Every text without the bytes of strings seen earlier, and the number of parts removed."""
    seen, result = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            string = text[i : i + length]
            if string in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(string)
        runs = sum(1 for i in range(len(gone)) if gone[i] and not (i and gone[i - 1]))
        result.append((bytes(c for c, g in zip(text, gone, strict=True) if not g), runs))
    return result


@pytest.mark.parametrize("waiting", [10, 1 << 20])
def test_suffixes_come_in_order_with_common_prefixes(monkeypatch, waiting):
    monkeypatch.setattr(suffix_order, "SEEDS", 5)
    monkeypatch.setattr(suffix_order, "CHUNK", 7)
    rng = np.random.default_rng(3)
    for size in (1, 2, 40, 150):
        text = np.tile(rng.integers(0, 3, size).astype(np.uint8), 2)
        blocks = []
        suffix_order.suffix_order(text, 12, lambda b, blocks=blocks: blocks.append(b.copy()), waiting)
        found = np.concatenate(blocks)
        assert sorted(found["at"].tolist()) == list(range(len(text)))
        strings = [text[a : a + 12].tobytes() for a in found["at"].tolist()]
        assert strings == sorted(strings, reverse=True)
        for before, after, common in zip(strings, strings[1:], found["common"][1:].tolist(), strict=False):
            assert before[:common] == after[:common]
            assert before[common : common + 1] != after[common : common + 1] or common == 12


@pytest.mark.parametrize("frequent", [2, 500])
def test_removed_bytes_match_the_definition(spark, corpus, frequent, monkeypatch):
    monkeypatch.setattr(passages, "PORTION", 300)
    rng = random.Random(5)
    shared = random_text(rng, 90)
    texts = [random_text(rng, rng.randrange(60)) + shared[rng.randrange(40) :] + random_text(rng, rng.randrange(60)) for _ in range(25)]
    texts += ["", None, "a" * 500, texts[3], random_text(rng, 9000), "short", "Nothing else. " + "- " * 30 + "So."]
    docs = corpus([(i, t, "s") for i, t in enumerate(texts)])
    got = {r.id: (bytes(r.kept), r.n_spans) for r in passages.without_repeats(docs, length=24, frequent=frequent).collect()}
    assert [got[i] for i in range(len(texts))] == kept_by_definition([(t or "").encode() for t in texts], 24)


def test_repeated_rows_and_null_ids(spark, corpus):
    one, other = "The first of two passages, which is quite long. ", "Another passage that nothing else repeats at all."
    docs = corpus([(1, one, "s"), (1, one, "s"), (1, other, "s"), (None, one + "End", "s"), (None, "x", "s")])
    got = sorted(r.text for r in passages.drop_repeated_passages(docs, length=24).collect())
    assert got == sorted([one, other, "End", "x"])
    assert passages.drop_repeated_passages(docs).columns == docs.columns


def test_empty_table(spark, corpus):
    assert passages.without_repeats(corpus([(1, "x", "s")]).where("doc_id > 1")).collect() == []
