"""Token, tag and chunk tables checked against a plain-Python version on the odd tables."""

import pandas as pd
import pytest
import regex

from conftest import duck_rows, folder, rows_of
from revlens.plans import text_analysis

D = folder("odd")
WHITE = regex.compile(r"[ \t\n\x0b\f\r]+")
NOT_LETTER = regex.compile(r"[^\p{L}]")


def lookup(path, key, value):
    t = pd.read_parquet(path).dropna(subset=[key, value])
    return t.groupby(key)[value].min().to_dict()


def brute_tokens():
    lemmas = lookup(f"{D}/lemmas.parquet", "token", "lemma")
    tags = lookup(f"{D}/lexicon.parquet", "token", "pos")
    out = {}
    for rid, text in pd.read_parquet(f"{D}/reviews.parquet")[["review_id", "summary"]].itertuples(index=False):
        if text is None:
            continue
        rows = []
        for word in WHITE.split(text):
            token = NOT_LETTER.sub("", word.lower())
            if token:
                lemma = lemmas.get(token, token)
                rows.append((word, token, lemma, tags.get(lemma, "NN")))
        out[rid] = rows
    return out


def brute_chunks(tokens):
    found = set()
    for rid, rows in tokens.items():
        cls = ["J" if p == "JJ" else "N" if p == "NN" else "O" for *_, p in rows]
        i = 0
        while i < len(rows):
            j = i
            while j < len(rows) and cls[j] == cls[i]:
                j += 1
            words = " ".join(r[2] for r in rows[i:j])
            if cls[i] == "N" and j - i >= 2:
                found.add((rid, "nn", i, words))
            if cls[i] == "J" and j < len(rows) and cls[j] == "N":
                found.add((rid, "jn", i, words + " " + rows[j][2]))
            i = j
    return found


def test_annotation_and_chunks_match(spark):
    tokens = brute_tokens()
    want = {(rid, i) + row for rid, rows in tokens.items() for i, row in enumerate(rows)}
    got = {tuple(r) for r in text_analysis.annotate_review_tokens(spark, D).collect()}
    assert got == want
    assert {tuple(r) for r in text_analysis.chunk_noun_phrases(spark, D).collect()} == brute_chunks(tokens)


def test_sentences_and_tokens_match(spark):
    ws = "[ \t\n\x0b\f\r]"
    split = regex.compile(rf"(?<=[.!?]){ws}+")
    token = regex.compile(rf"[^()?!.,{ws[1:-1]}](?:[^{ws[1:-1]}]*[^()?!.,{ws[1:-1]}])?|[()?!.,]")
    sents, toks = set(), set()
    for rid, text in pd.read_parquet(f"{D}/reviews.parquet")[["review_id", "summary"]].itertuples(index=False):
        if text is None:
            continue
        pieces = [regex.sub(rf"^{ws}+|{ws}+$", "", p) for p in split.split(text)]
        for no, s in enumerate(p for p in pieces if p):
            sents.add((rid, no, s))
            toks.update((rid, no, i, t) for i, t in enumerate(token.findall(s)))
    assert {tuple(r) for r in text_analysis.split_review_sentences(spark, D).collect()} == sents
    assert {tuple(r) for r in text_analysis.tokenize_reviews(spark, D).collect()} == toks


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name, sql",
    [
        ("normalize_tokens", text_analysis.NORMALIZE_TOKENS_SQL),
        ("lemmatize_tokens", text_analysis.LEMMATIZE_TOKENS_SQL),
        ("tag_parts_of_speech", text_analysis.TAG_PARTS_OF_SPEECH_SQL),
        ("annotate_review_tokens", text_analysis.ANNOTATE_REVIEW_TOKENS_SQL),
        ("chunk_noun_phrases", text_analysis.CHUNK_NOUN_PHRASES_SQL),
    ],
)
def test_token_tables_match_sql(spark, scale, name, sql):
    assert rows_of(getattr(text_analysis, name)(spark, folder(scale))) == duck_rows(sql, scale)
