from itertools import product

import numpy as np
from pyspark.sql import functions as F

from conftest import folder, rows_of
from revlens.operators import context_tags
from revlens.plans.text_analysis import tag_parts_of_speech, tag_words_by_context
from revlens.sources.tables import Tables

LEXICON = "token string, pos string"
REVIEWS = "review_id bigint, summary string"


def test_counts_and_tags_equal_those_over_all_sequences():
    chance = np.random.default_rng(2)
    chain = context_tags.Chain(["A", "B", "C"], np.array([3.0, 1.0, 2.0]), chance.integers(0, 50, (4, 4)).astype(float))
    seen = chance.random((5, 3)) + 0.1
    for length in (1, 2, 4):
        word = chance.integers(0, 5, (6, length))
        left, right, n = chance.integers(0, 4, 6), chance.integers(0, 4, 6), chance.integers(1, 4, 6)
        uses, pairs, best = np.zeros((5, 3)), np.zeros((4, 4)), []
        for i in range(6):
            weights = {}
            for tags in product(range(3), repeat=length):
                path = [left[i], *tags, right[i]]
                weights[tags] = np.prod([chain.follow[a, b] for a, b in zip(path, path[1:])]) * np.prod([seen[w, t] for w, t in zip(word[i], tags)])
            best.append(max(weights, key=weights.get))
            for tags, weight in weights.items():
                share = n[i] * weight / sum(weights.values())
                np.add.at(uses, (word[i], list(tags)), share)
                path = [left[i], *tags, right[i]]
                np.add.at(pairs, (path[:-1], path[1:]), share)
        got_uses, got_pairs = context_tags.expected_counts(chain, word, seen, left, right, n, 5)
        assert np.allclose(got_uses / context_tags.UNITS, uses, atol=1e-4)
        assert np.allclose(got_pairs / context_tags.UNITS, pairs, atol=1e-4)
        assert context_tags.likeliest_tags(chain, word, seen, left, right).tolist() == [list(tags) for tags in best]


def test_words_of_the_lexicon_keep_their_tag(spark):
    t = Tables(spark, folder("sf0.001"))
    columns = ["review_id", "position", "lemma"]
    plain, learned = tag_parts_of_speech(spark, folder("sf0.001")), tag_words_by_context(spark, folder("sf0.001"))
    assert rows_of(plain.select(columns)) == rows_of(learned.select(columns))
    listed = t.lexicon.selectExpr("token AS lemma")
    assert rows_of(plain.join(listed, "lemma", "left_semi")) == rows_of(learned.join(listed, "lemma", "left_semi"))
    assert {row.pos for row in learned.select("pos").distinct().collect()} <= {row.pos for row in t.lexicon.collect()}


def test_words_taken_from_the_lexicon_get_their_tag_back(spark):
    t = Tables(spark, folder("sf0.01"))
    taken = {"small": "JJ", "weak": "JJ", "sticky": "JJ", "crack": "VB", "replace": "VB", "lid": "NN", "pocket": "NN", "blender": "NN"}
    known = {row.token: row.pos for row in t.lexicon.collect()}
    assert all(known[word] == pos for word, pos in taken.items())
    lexicon = t.lexicon.where(~F.col("token").isin(list(taken)))
    # Small tasks: the stretches of unknown words are spread.
    tagged = context_tags.tag_by_context(t.reviews, t.lemmas, lexicon, task_words=2_000)
    counts = tagged.where(tagged.lemma.isin(list(taken))).groupBy("lemma", "pos").count().collect()
    right, uses = sum(row["count"] for row in counts if taken[row.lemma] == row.pos), sum(row["count"] for row in counts)
    assert right > 0.85 * uses


def test_equal_reviews_get_equal_tags_and_odd_rows_do_no_harm(spark):
    # Made-up reviews, with a text of unknown words only, empty ones and a very long one.
    rows = [(1, "The zork works"), (2, "the ZORK works!"), (3, None), (4, " 12 "), (5, "zork blip zork"), (6, "the zork " * 3_000), (7, "zork the")]
    reviews, none = spark.createDataFrame(rows, REVIEWS), spark.createDataFrame([], "token string, lemma string")
    lexicon = spark.createDataFrame([("the", "DT"), ("works", "VB"), ("lamp", "NN"), (None, "NN"), ("odd", None)], LEXICON)
    tagged = context_tags.tag_by_context(reviews, none, lexicon).collect()
    assert len(tagged) == 3 + 3 + 3 + 6_000 + 2
    first, second = (sorted((row.position, row.lemma, row.pos) for row in tagged if row.review_id == i) for i in (1, 2))
    assert first == second and all(row.pos in ("DT", "VB", "NN") for row in tagged)
    assert context_tags.tag_by_context(reviews.limit(0), none, lexicon).isEmpty()
    untagged = context_tags.tag_by_context(reviews, none, lexicon.limit(0))
    assert {row.pos for row in untagged.collect()} == {None}
