import random
import sys
import tempfile
from collections import Counter
from math import log, prod
from statistics import mean, median, pstdev

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import folder
from revlens.operators import keywords, phrases
from revlens.operators.text import sentences, stop_words, tokenize
from revlens.plans.key_phrases import extract_key_phrases_job
from revlens.plans.store import ReviewStore


def test_candidates_are_clean_ngrams(spark):
    df = spark.read.parquet(f"{folder('sf0.01')}/reviews.parquet").limit(300)
    scored = keywords.score_keywords(df).collect()
    stops = set(stop_words())
    assert scored
    for r in scored:
        words = r.phrase.split(" ")
        assert 1 <= len(words) <= 3 and r.phrase == r.phrase.lower()
        assert not stops.intersection(words) and r.score > 0


def test_empty_text_gives_no_phrases(spark):
    # Made-up reviews: null, blank and stop-word-only text.
    df = spark.createDataFrame([(1, None), (2, " "), (3, "it is the")], "review_id bigint, summary string")
    assert keywords.score_keywords(df).count() == 0


def test_repeated_phrase_scores_lower(spark):
    one = spark.createDataFrame([(1, "Sturdy handle. Sturdy handle. Sturdy handle. Cheap lid.")], "review_id bigint, summary string")
    got = {r.phrase: r.score for r in keywords.score_keywords(one).collect()}
    assert got["sturdy handle"] < got["cheap lid"]


def test_selection_band_and_order(spark):
    entries = spark.createDataFrame(
        [(1, f"p{s}", s, "0") for s in (0.1, 0.2, 0.3, 0.7, 0.8)], "review_id bigint, phrase string, score double, sentence string"
    )
    got = [r.score for r in phrases.select_key_phrases(entries).orderBy("rank").collect()]
    assert got == [0.7, 0.3]


def test_job_stores_payloads_once(spark):
    store = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"), base=folder("sf0.001"))
    before = store.reviews().filter(~F.col("processed")).count()
    first = extract_key_phrases_job(store).count()
    assert 0 < first <= before
    assert extract_key_phrases_job(store).count() == 0
    payload = phrases.key_phrase_entries(store.appended("review_metrics")).collect()
    assert all(0.2 < r.score <= 0.7 for r in payload)


def test_scores_follow_the_formula_with_no_row_per_token(spark):
    text = "Big lid broke. The LID of Rex fell, big lid!"
    one = spark.createDataFrame([(1, text)], "review_id bigint, summary string")
    scored = keywords.score_keywords(one, words=["the", "of"])
    assert "Window" not in scored._jdf.queryExecution().executedPlan().toString()
    got = {row.phrase: row for row in scored.collect()}
    # "lid" is used three times, once in capitals; the terms' counts are 2, 3, 1, 1, 1.
    usual = 1.6 + 0.64**0.5
    # Neighbours within three tokens: big, the, fell and big before it, broke, of, rex and fell after it.
    rel = 1 + (3 / 4 + 1) * 3 / 3
    h = rel * log(log(3.5)) / (1 / (1 + log(3)) + 3 / usual / rel + 1 / rel)
    assert got["lid"].score == round(h / (3 * (1 + h)), 6)
    assert (got["big lid"].sentence, got["big lid"].position, got["rex fell"].position) == ("0", 0, 7)


def plain_scores(sentences, stops):
    """The formula followed term by term, for the tokens of one review's sentences."""
    words = [[token.lower() if token.isalpha() else None for token in tokens] for tokens in sentences]
    uses = {}
    for number, tokens in enumerate(words):
        for i, term in enumerate(tokens):
            if term and term not in stops:
                uses.setdefault(term, []).append((number, i))
    counts = [len(held) for held in uses.values()]
    h = {}
    for term, held in uses.items():
        tf, numbers = len(held), [number for number, _ in held]
        tokens = [(i, sentences[number][i]) for number, i in held]
        capitals = sum(len(token) > 1 and token.isupper() for _, token in tokens)
        capitalized = sum(i > 0 and token[0].isupper() and not (len(token) > 1 and token.isupper()) for i, token in tokens)
        sides = [[w for n, i in held for w in words[n][max(i - 3, 0) : i] if w], [w for n, i in held for w in words[n][i + 1 : i + 4] if w]]
        rel = 1 + sum(len(set(side)) / len(side) for side in sides if side) * tf / max(counts)
        freq, spread = tf / (mean(counts) + pstdev(counts)), len(set(numbers)) / len(sentences)
        h[term] = rel * log(log(3 + median(set(numbers)))) / (max(capitals, capitalized) / (1 + log(tf)) + freq / rel + spread / rel)
    found = {}
    for number, tokens in enumerate(words):
        for i in range(len(tokens)):
            for phrase in (tuple(tokens[i:j]) for j in range(i + 1, min(i + 3, len(tokens)) + 1)):
                if all(term in h for term in phrase):
                    found.setdefault(phrase, []).append((number, sum(map(len, words[:number])) + i))
    scores = {phrase: prod(h[t] for t in phrase) / (len(at) * (1 + sum(h[t] for t in phrase))) for phrase, at in found.items()}
    return {" ".join(phrase): (pytest.approx(scores[phrase], abs=1e-6), *at[0]) for phrase, at in found.items()}


def made_up_reviews(count):
    rng = random.Random(4)
    tokens = ["lid", "Lid", "LID", "big", "Big", "rex", "Rex", "the", "of", "The", "x", "X", "k2", ",", "Éclair", "éclair"]
    return [[rng.choices(tokens, k=rng.randint(1, 9)) for _ in range(rng.randint(0, 5))] for _ in range(count)]


def test_reviews_scored_together_follow_the_formula_one_by_one():
    reviews = made_up_reviews(200)
    found = [{} for _ in reviews]
    for part in keywords.candidates(pa.array(reviews, pa.list_(pa.list_(pa.string()))), {"the", "of"}, 3, 3):
        for review, phrase, *rest in zip(*(column.tolist() for column in part), strict=True):
            assert phrase not in found[review]
            found[review][phrase] = tuple(rest)
    assert found == [plain_scores(review, {"the", "of"}) for review in reviews]


def test_more_reviews_take_no_more_python_calls():
    def calls(count):
        reviews, made = pa.array(made_up_reviews(count), pa.list_(pa.list_(pa.string()))), Counter()
        sys.setprofile(lambda frame, event, arg: made.update([event]))
        try:
            list(keywords.candidates(reviews, {"the", "of"}, 3, 3))
        finally:
            sys.setprofile(None)
        return made["call"]

    calls(10)
    assert calls(2000) <= calls(200) + 20


def made_up_texts():
    # Made up for the test, with white space that is not ASCII.
    rng = random.Random(7)
    parts = ["Big", "lid", "(old", "x)", ".", "!", "?!", "end.", "a.b", "Éclair,", "\xa0", "\u2003x", "😀", " ", "  ", "\n", "\v", "\x1c", "\x85"]
    return ["", " ", ". ", " !  a", "a.  \n b. ", *("".join(rng.choices(parts + [" "] * 12, k=rng.randint(1, 40))) for _ in range(500))]


def test_texts_are_split_like_the_token_table(spark):
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "review_id bigint, summary string")
    rows = tokenize(sentences(df)).orderBy("review_id", "sentence_no", "token_no").collect()
    expected = [{} for _ in texts]
    for row in rows:
        expected[row.review_id].setdefault(row.sentence_no, []).append(row.token)
    assert keywords.sentence_tokens([*texts, None]).to_pylist() == [*(list(found.values()) for found in expected), []]


@pytest.mark.parametrize("choice", [(0.2, 0.7, 5, True), (0.0, 0.4, 2, False)])
def test_only_candidates_that_can_be_chosen_leave_the_scoring(spark, choice):
    df = spark.read.parquet(f"{folder('sf0.001')}/reviews.parquet")
    df = df.unionByName(df.where("review_id % 9 = 0"))
    few, scored = keywords.score_keywords(df, choice=choice), keywords.score_keywords(df)
    chosen = [sorted(map(tuple, keywords.choose_key_phrases(rows, *choice).collect())) for rows in (few, scored)]
    assert chosen[0] == chosen[1] != []
    assert few.count() <= choice[2] * df.count() < scored.count()
