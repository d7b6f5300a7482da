"""Part-of-speech tags, by their context, for words missing from the lexicon.

The model is a hidden Markov chain: how often a tag follows another, and how often an
unknown word has each tag. It is learned from the reviews by expectation-maximisation.
A word of the lexicon has one tag, so what comes before it and what comes after do not
depend on each other. Reviews therefore fall into stretches of unknown words between
two known tags. Equal stretches are counted and worked out once, however many reviews
have them.

Expected counts are kept in whole millionths, so their sums do not depend on how the
stretches were spread over tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.checkpoints import materialize
from revlens.operators.joins import broadcast_if_small
from revlens.operators.text import by_review, lemmatize, lookup, normalize, tag

ROUNDS = 5
UNITS = 1_000_000
# Words of unknown stretches handled by one task.
TASK_WORDS = 100_000
# Uses of a word that weigh as much as what holds for all words.
PRIOR_USES = 1.0
# Power of a tag's number of words in how likely it is for an unknown word.
OPENNESS = 2
# Stands for the start and the end of a review.
EDGE = ""


def stretches(reviews: DataFrame, lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``review_id, part, known, left, words, positions, right``: each known word and the unknown ones up to the next.

    ``known`` is the position and lemma of the known word, null for words at the start of a review.
    """
    tagged = tag(lemmatize(normalize(by_review(reviews.select("review_id", "summary"))), lemmas), lexicon, default=EDGE)
    in_order = Window.partitionBy("review_id").orderBy("position", "lemma")
    known = F.col("pos") != EDGE
    word = F.struct("position", "lemma")
    parts = (
        tagged.withColumn("part", F.sum(known.cast("int")).over(in_order))
        .groupBy("review_id", "part")
        .agg(
            F.max(F.when(known, word)).alias("known"),
            F.max("pos").alias("left"),
            F.array_sort(F.collect_list(F.when(~known, word))).alias("unknown"),
        )
    )
    following = F.lead("left", 1, EDGE).over(Window.partitionBy("review_id").orderBy("part"))
    return parts.select(
        "review_id", "part", "known", "left", F.col("unknown.lemma").alias("words"), F.col("unknown.position").alias("positions"), following.alias("right")
    )


class Chain:
    """How tags follow each other, and how common each is among words and uses. The last row and column stand for the edge."""

    def __init__(self, tags: list[str], types: np.ndarray, follow: np.ndarray):
        self.tags = tags
        # A tag that many words have takes in new ones; one of few words, such as articles, hardly does.
        self.types = types**OPENNESS / (types**OPENNESS).sum()
        self.follow = (follow + 1) / (follow + 1).sum(axis=1, keepdims=True)
        uses = follow[:-1].sum(axis=1) + 1
        self.uses = uses / uses.sum()

    def chances(self, counts: np.ndarray) -> np.ndarray:
        """For each word, from its expected uses with each tag: how well each tag explains it."""
        return (counts + PRIOR_USES * self.types) / (counts.sum(axis=1, keepdims=True) + PRIOR_USES) / self.uses


def _step(before: np.ndarray, follow: np.ndarray) -> np.ndarray:
    # Plain sums, whose result for a stretch does not depend on the others beside it.
    return (before[:, :, None] * follow[None]).sum(axis=1)


def expected_counts(chain: Chain, word: np.ndarray, seen: np.ndarray, left: np.ndarray, right: np.ndarray, n: np.ndarray, words: int):
    """Expected uses of ``words`` words by tag, and of pairs of tags, over stretches of one length, each found ``n`` times."""
    length, last = word.shape[1], len(chain.tags)
    inner = chain.follow[:-1, :-1]
    forward, backward = [], [None] * length
    state = chain.follow[left][:, :-1]
    for i in range(length):
        state = (state if i == 0 else _step(state, inner)) * seen[word[:, i]]
        state = state / state.sum(axis=1, keepdims=True)
        forward.append(state)
    state = chain.follow[:-1, right].T
    for i in reversed(range(length)):
        backward[i] = state = state / state.sum(axis=1, keepdims=True)
        state = _step(state * seen[word[:, i]], inner.T)
    uses, pairs = np.zeros((words, last), np.int64), np.zeros((last + 1, last + 1), np.int64)
    for i in range(length):
        share = forward[i] * backward[i]
        share = np.rint(share / share.sum(axis=1, keepdims=True) * UNITS).astype(np.int64) * n[:, None]
        np.add.at(uses, word[:, i], share)
        if i == 0:
            np.add.at(pairs[:, :last], left, share)
        else:
            both = forward[i - 1][:, :, None] * inner[None] * (seen[word[:, i]] * backward[i])[:, None, :]
            both = np.rint(both / both.sum(axis=(1, 2), keepdims=True) * UNITS).astype(np.int64)
            pairs[:last, :last] += (both * n[:, None, None]).sum(axis=0)
        if i == length - 1:
            np.add.at(pairs.T[:, :last], right, share)
    return uses, pairs


def likeliest_tags(chain: Chain, word: np.ndarray, seen: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The likeliest tags of stretches of one length (Viterbi); of equal ones, the first in the order of tags."""
    follow, seen = np.log(chain.follow), np.log(seen)
    best, came_from = follow[left][:, :-1] + seen[word[:, 0]], []
    for i in range(1, word.shape[1]):
        paths = best[:, :, None] + follow[None, :-1, :-1]
        came_from.append(paths.argmax(axis=1))
        best = paths.max(axis=1) + seen[word[:, i]]
    tags = [(best + follow[:-1, right].T).argmax(axis=1)]
    for origin in reversed(came_from):
        tags.append(origin[np.arange(len(word)), tags[-1]])
    return np.stack(tags[::-1], axis=1)


def of_one_length(places: pd.DataFrame, model: pd.DataFrame, batch: int = 2_000):
    """Stretches in batches of equal length: their ids, the rows of their words in ``model``, left, right, n."""
    rows = pd.Series(np.arange(len(model)), index=model["word"])
    places = places.assign(row=rows.loc[places["word"]].to_numpy()).sort_values(["length", "stretch", "i"])
    for length, equal in places.groupby("length"):
        for start in range(0, len(equal), batch * length):
            some = equal.iloc[start : start + batch * length]
            heads = some.iloc[::length]
            yield heads["stretch"].to_numpy(), some["row"].to_numpy().reshape(-1, length), heads["left"].to_numpy(), heads["right"].to_numpy(), heads["n"].to_numpy()


def tag_by_context(reviews: DataFrame, lemmas: DataFrame, lexicon: DataFrame, rounds: int = ROUNDS, task_words: int = TASK_WORDS) -> DataFrame:
    """``review_id, position, lemma, pos`` of every word: its tag in the lexicon, or one learned from the reviews.

    Without any tag in the lexicon, there is nothing to learn from and ``pos`` is null.
    """
    spark = reviews.sparkSession
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # One row per tag; the tag set does not grow with the reviews.
    tag_types = {row.pos: row.n for row in lookup(lexicon, "token", "pos").groupBy("pos").agg(F.count(F.lit(1)).alias("n")).orderBy("pos").collect() if row.pos != EDGE}
    tags = list(tag_types)
    parts = materialize(stretches(reviews, lemmas, lexicon))
    known = parts.where("known IS NOT NULL").select("review_id", "known.position", "known.lemma", F.col("left").alias("pos"))
    if not tags:
        return parts.select("review_id", F.explode(F.arrays_zip("positions", "words")).alias("w")).select(
            "review_id", F.col("w.positions").alias("position"), F.col("w.words").alias("lemma"), F.lit(None).cast("string").alias("pos")
        )
    number = {name: i for i, name in enumerate([*tags, EDGE])}
    last = len(tags)
    names = [f"t{j}" for j in range(last + 1)]

    # Known tags next to each other, and those that start a review.
    follow = np.zeros((last + 1, last + 1))
    beside = parts.where(F.size("words") == 0).groupBy("left", "right").count()
    openings = parts.groupBy("review_id").agg(F.min_by("left", "part").alias("right")).where(F.col("right") != EDGE)
    for row in beside.unionByName(openings.groupBy(F.lit(EDGE).alias("left"), "right").count()).collect():
        follow[number[row.left], number[row.right]] += row["count"]
    chain = Chain(tags, np.array(list(tag_types.values()), float), follow)

    codes = F.create_map(*(F.lit(item) for pair in number.items() for item in pair))
    unknown = parts.where(F.size("words") > 0)
    distinct = materialize(unknown.groupBy("left", "words", "right").agg(F.count(F.lit(1)).alias("n")).withColumn("stretch", F.monotonically_increasing_id()))
    slices = max(1, -(-(distinct.agg(F.sum(F.size("words"))).first()[0] or 0) // task_words))
    places = materialize(
        distinct.select(
            F.pmod(F.xxhash64("stretch"), F.lit(slices)).alias("slice"), "stretch", "n", F.size("words").alias("length"),
            codes[F.col("left")].alias("left"), codes[F.col("right")].alias("right"), F.posexplode("words").alias("i", "word"),
        )
    )
    held = materialize(places.select("slice", "word").distinct())

    def over_slices(model: DataFrame | None, work: Callable, schema: str) -> DataFrame:
        counts = held.join(model, "word", "left").fillna(0, names) if model is not None else held.withColumns({name: F.lit(0) for name in names})
        counted = counts.repartition(slices, "slice").groupBy("slice")
        return places.repartition(slices, "slice").groupBy("slice").cogroup(counted).applyInPandas(work, schema)

    def expect(chain: Chain) -> Callable:
        def work(places: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
            seen = chain.chances(model[names[:-1]].to_numpy(float) / UNITS)
            uses, pairs = np.zeros((len(model), last), np.int64), np.zeros((last + 1, last + 1), np.int64)
            for _, *batch in of_one_length(places, model):
                word, *ends = batch
                more_uses, more_pairs = expected_counts(chain, word, seen, *ends, len(model))
                uses, pairs = uses + more_uses, pairs + more_pairs
            words = pd.DataFrame(np.c_[uses, np.zeros(len(uses), np.int64)], columns=names).assign(word=model["word"].to_numpy(), tag=-1)
            return pd.concat([words, pd.DataFrame(pairs, columns=names).assign(word=None, tag=range(last + 1))])[["word", "tag", *names]]

        return work

    def decode(chain: Chain) -> Callable:
        def work(places: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
            seen = chain.chances(model[names[:-1]].to_numpy(float) / UNITS)
            found = [
                pd.DataFrame({"stretch": ids, "tags": [[tags[t] for t in row] for row in likeliest_tags(chain, word, seen, left, right)]})
                for ids, word, left, right, _ in of_one_length(places, model)
            ]
            return pd.concat(found)

        return work

    model = None
    for _ in range(rounds):
        counts = over_slices(model, expect(chain), "word string, tag int, " + ", ".join(f"{name} bigint" for name in names))
        counts = materialize(counts.groupBy("word", "tag").agg(*(F.sum(name).alias(name) for name in names)))
        learned = follow.copy()
        for row in counts.where("word IS NULL").collect():
            learned[row.tag] += np.array(row[2:], float) / UNITS
        chain = Chain(tags, np.array(list(tag_types.values()), float), learned)
        model = counts.where("word IS NOT NULL").drop("tag")
    decoded = materialize(over_slices(model, decode(chain), "stretch bigint, tags array<string>").join(distinct, "stretch").select("left", "words", "right", "tags"))
    pieces = unknown.join(broadcast_if_small(decoded, 200_000), ["left", "words", "right"])
    guessed = pieces.select("review_id", F.explode(F.arrays_zip("positions", "words", "tags")).alias("w")).select(
        "review_id", F.col("w.positions").alias("position"), F.col("w.words").alias("lemma"), F.col("w.tags").alias("pos")
    )
    return known.unionByName(guessed)
