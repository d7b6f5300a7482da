"""Mixing sources and packing sequences: totals, order and round trips."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm import mixing, packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.TOKENIZER_FILE)
ROWS = [(i, "w " * (i % 7), f"s{i % 3}") for i in range(300)] + [(1000, "long " * 5000, "s0"), (1001, None, None), (1001, None, None), (None, "one", None)]


def test_mix_meets_targets_and_repeats_itself(corpus):
    rows = mixing.plan_reading(corpus(ROWS)).collect()
    by_source = {}
    for r in rows:
        total = by_source.setdefault(r.source, [r.target, r.source_size, 0])
        total[2] += r.taken
        assert 0 <= r.taken <= 2 * r.size and all(0 <= m.moment <= 1 for m in r.reads)
    assert all(abs(target - taken) <= 1 and target <= 2 * size + 1e-6 for target, size, taken in by_source.values())
    assert sum(t for t, _, _ in by_source.values()) == pytest.approx(1.5 * sum(s for _, s, _ in by_source.values()))
    again = mixing.plan_reading(corpus(ROWS).repartition(7)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_moment_inverts_the_integral(spark):
    schedule = ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5))
    shares = spark.range(11).select((F.col("id") / 10).alias("share"))
    for row in shares.select("share", mixing.moment(F.col("share"), schedule).alias("at")).collect():
        assert 0.5 * row["at"] + 0.5 * row["at"] ** 2 == pytest.approx(row["share"])


def test_mixed_documents_hold_the_words_taken(corpus):
    docs = corpus(ROWS)
    mixed = mixing.mix_documents(docs)
    taken = mixing.plan_reading(docs).agg(F.sum("taken")).first()[0]
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == taken
    assert mixing.mix_documents(corpus([])).count() == 0


def test_sequences_hold_every_token_once(corpus):
    texts = {1: "Hello  world\n", 2: None, 3: "ünï 😀 <|endoftext|> x" * 400, 4: "", 5: "b" * 5000}
    pieces = packing.pack_documents(corpus([(i, t, "x") for i, t in texts.items()]), TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in texts.items():
        own = sorted((p for p in pieces if p.id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert {p.doc_tokens for p in own} == {len(ids)}
    line = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    ends = np.cumsum([p[2] for p in line])
    assert [s * 1024 + o for s, o, _ in line] == [0, *ends[:-1]]
    assert packing.training_sequences(packing.pack_documents(corpus([]), TOKENIZER)).count() == 0


def test_curve_visits_every_cell_in_single_steps():
    cells = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1).T
    keys = packing.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1
