"""Unsupervised keyword scoring of each review (after Campos et al., 2020).

Every review is scored on its own. A term is a lower-cased, all-letter token;
for a term with count ``tf`` in the review:

* ``case``   = max(all-capital uses of 2+ letters, capitalized uses not
  starting a sentence) / (1 + ln tf)
* ``pos``    = ln(ln(3 + median of the distinct sentence numbers holding it))
* ``freq``   = tf / (mean + population std of tf over non-stop-word terms)
* ``rel``    = 1 + (DL + DR) * tf / max tf, where DL and DR are distinct over
  total neighbouring terms on each side within ``window`` tokens of the
  sentence (0 with none)
* ``spread`` = sentences holding the term / all sentences
* term score ``H = rel * pos / (case + freq / rel + spread / rel)``

A candidate is 1 to ``max_words`` adjacent terms of one sentence with no stop
word; its score is ``prod(H) / (count * (1 + sum(H)))`` where ``count`` is how
often the candidate occurs. **Lower scores are better.** Each candidate is
reported once, at its first position.

No review needs another one, so the statistics are taken where the texts lie, with no
row per token: those of some thousand reviews at once, as arrays. Each text is split into
sentences and tokens in one search, by the same patterns as ``operators.text``.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import KEY_PHRASES, phrases_json
from revlens.operators.text import CONTEXT_CHARS, SENTENCE_BREAK, by_review, stop_words, token_pattern

WINDOW = 3
MAX_WORDS = 3
DECIMALS = 6


def sentence_tokens(texts: list[str | None], context_chars: str = CONTEXT_CHARS) -> pa.Array:
    """For each text an array of sentences, each an array of tokens: those of ``text.tokenize``."""
    # White space in these patterns is ASCII, as in Spark's. A sentence break is found as an empty token.
    search = re.compile(f"({token_pattern(context_chars)})|{SENTENCE_BREAK}", re.ASCII).findall
    found, ends = [], [0]
    for text in texts:
        text = text or ""
        if text.endswith(("\x85", "\u2028", "\u2029")):
            # Spark's "$" also stands before a last line separator, so white space there is trimmed.
            text = re.sub(r"(?<![.!?\s])\s+(?=.\Z)", "", text, flags=re.ASCII)
        found += search(text)
        ends.append(len(found))
    pieces = pa.array(found, pa.string())
    token = pc.binary_length(pieces).to_numpy() > 0
    text = np.repeat(np.arange(len(texts)), np.diff(ends))[token]
    part = np.cumsum(~token)[token] + text
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
    sentences = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(part)], pa.int32()), pieces.filter(pa.array(token)))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[starts], np.arange(len(texts) + 1)), pa.int32()), sentences)


def word_table(tokens: list[str], stops: set[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Lower-cased terms of distinct tokens: their names, each token's term and what is known of the token.

    Rows of the last array: only letters, a term of its own (no stop word), all capitals, capitalized.
    """
    names: dict[str, int] = {}
    terms = np.array([names.setdefault(token.lower(), len(names)) for token in tokens], np.int64)
    facts = [
        (
            token.isalpha(),
            token.isalpha() and token.lower() not in stops,
            len(token) > 1 and token == token.upper(),
            token[0] == token[0].upper() != token[0].lower(),
        )
        for token in tokens
    ]
    return list(names), terms, np.array(facts, bool).reshape(-1, 4).T


def different(values: np.ndarray) -> np.ndarray:
    """The distinct numbers in ascending order, by sorting, which is several times faster here than hashing."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


def diversity(held: np.ndarray, near: list[tuple[np.ndarray, np.ndarray]], terms: int, groups: int) -> np.ndarray:
    """Distinct over total neighbours of every term of a review; ``near`` has which uses have one, and its term."""
    pairs = np.concatenate([held[has] * terms + term for has, term in near])
    total, distinct = (np.bincount(found // terms, minlength=groups) for found in (pairs, different(pairs)))
    return distinct / np.maximum(total, 1)


def candidates(reviews: pa.Array, stops: set[str], window: int, max_words: int) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """``review, phrase, score, sentence, position`` of the candidates of many reviews, for each number of words.

    ``reviews`` has an array of sentences per review, each an array of tokens. All
    reviews are counted together: a term of a review is a number, its uses are that number's.
    """
    sentences = reviews.flatten()
    owner, sentence = (pc.list_parent_indices(lists).to_numpy() for lists in (reviews, sentences))
    encoded = sentences.flatten().dictionary_encode()
    token = encoded.indices.to_numpy()
    names, term, facts = word_table(encoded.dictionary.to_pylist(), stops)
    letters, useful, capitals, capitalized = facts[:, token]
    term, terms, review, count = term[token], len(names), owner[sentence], len(token)
    at = np.flatnonzero(useful)
    if not len(at):
        return
    first_sentence, first_token = (np.searchsorted(places, np.arange(len(reviews))) for places in (owner, review))
    inside = np.r_[False, sentence[1:] == sentence[:-1]]

    # One number per term of a review, in the order of the reviews.
    keys, held = np.unique(review[at] * terms + term[at], return_inverse=True)
    groups, home = len(keys), keys // terms
    tf = np.bincount(held)
    capital = capitalized[at] & inside[at] & ~capitals[at]
    case = np.maximum(np.bincount(held, capitals[at]), np.bincount(held, capital)) / (1 + np.log(tf))

    group, number = np.divmod(different(held * len(sentences) + sentence[at]), len(sentences))
    number -= first_sentence[home[group]]
    spread = np.bincount(group)
    start = np.cumsum(spread) - spread
    median = (number[start + (spread - 1) // 2] + number[start + spread // 2]) / 2

    sides = 0
    for side in (-1, 1):
        near = []
        for step in range(side, side * (window + 1), side):
            other = np.clip(at + step, 0, count - 1)
            has = (other == at + step) & (sentence[other] == sentence[at]) & letters[other]
            near.append((has, term[other[has]]))
        sides = sides + diversity(held, near, terms, groups)

    several = np.maximum(np.bincount(home, minlength=len(reviews)), 1)
    mean = np.bincount(home, tf, len(reviews)) / several
    usual = mean + np.sqrt(np.bincount(home, (tf - mean[home]) ** 2, len(reviews)) / several)
    most = np.zeros(len(reviews))
    np.maximum.at(most, home, tf)
    rel = 1 + sides * tf / most[home]
    all_sentences = np.bincount(owner, minlength=len(reviews))
    scores = rel * np.log(np.log(3 + median)) / (case + tf / usual[home] / rel + spread / all_sentences[home] / rel)

    h = np.zeros(count)
    h[at] = scores[held]
    start, phrase, words = at, held, pa.array(names, pa.string())
    for size in range(1, max_words + 1):
        if size > 1:
            last = np.minimum(start + size - 1, count - 1)
            goes_on = (last == start + size - 1) & inside[last] & useful[last]
            start, phrase = start[goes_on], phrase[goes_on] * terms + term[last[goes_on]]
        _, first, phrase, uses = np.unique(phrase, return_index=True, return_inverse=True, return_counts=True)
        first = start[first]
        parts = [first + i for i in range(size)]
        score = np.prod([h[part] for part in parts], axis=0) / (uses * (1 + np.sum([h[part] for part in parts], axis=0)))
        text = pc.binary_join_element_wise(*(words.take(pa.array(term[part])) for part in parts), " ")
        of = review[first]
        yield of, text, np.round(score, DECIMALS), sentence[first] - first_sentence[of], first - first_token[of]


def first_choices(
    parts: Iterable[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]], low: float, high: float, n: int, descending: bool
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Of the ``candidates`` of whole reviews, those that ``choose_key_phrases`` keeps."""
    inside = [[column[at] if isinstance(column, np.ndarray) else column.take(pa.array(at)) for column in part]
              for part in parts for at in [np.flatnonzero((part[2] > low) & (part[2] <= high))]]
    if not inside:
        return
    review, phrase, score, sentence, position = zip(*inside, strict=True)
    review, score, sentence, position = map(np.concatenate, (review, score, sentence, position))
    # Candidates come by their number of words, so of two at one place the first is the beginning of the other.
    order = np.lexsort((position, -score if descending else score, review))
    before = np.searchsorted(review[order], review[order])
    at = order[np.arange(len(order)) - before < n]
    yield review[at], pa.concat_arrays(phrase).take(pa.array(at)), score[at], sentence[at], position[at]


def score_keywords(
    reviews: DataFrame,
    text: str = "summary",
    words: list[str] | None = None,
    window: int = WINDOW,
    max_words: int = MAX_WORDS,
    context_chars: str = CONTEXT_CHARS,
    partitioned: bool = False,
    choice: tuple[float, float, int, bool] | None = None,
) -> DataFrame:
    """``(review_id, phrase, score, sentence, position)`` for every candidate of every review.

    ``sentence`` is the sentence number of the first occurrence as a string,
    ``position`` its token ordinal in the review (from 0). Set
    ``partitioned`` when ``reviews`` is already hash-partitioned by ``review_id``.
    With a ``choice`` (``low, high, n, descending``), candidates that
    ``choose_key_phrases`` would leave out are left out here, before they are sorted.
    """
    # Executors get this module's functions by value and need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    stops = {w.lower() for w in (stop_words() if words is None else words)}
    src = reviews.where("review_id IS NOT NULL").select("review_id", F.col(text).alias("summary"))
    src = src if partitioned else by_review(src)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = candidates(sentence_tokens(batch.column("summary").to_pylist(), context_chars), stops, window, max_words)
            for review, *columns in first_choices(parts, *choice) if choice else parts:
                phrase, score, sentence, position = map(pa.array, columns)
                rows = [batch.column("review_id").take(pa.array(review)), phrase, score, sentence.cast("int32"), position.cast("int32")]
                yield pa.RecordBatch.from_arrays(rows, ["review_id", "phrase", "score", "sentence", "position"])

    texts = src.where("summary IS NOT NULL").select("review_id", F.make_valid_utf8("summary").alias("summary"))
    id_type = src.schema["review_id"].dataType.simpleString()
    scored = texts.mapInArrow(found, f"review_id {id_type}, phrase string, score double, sentence int, position int")
    return scored.select("review_id", "phrase", "score", F.col("sentence").cast("string").alias("sentence"), "position")


def choose_key_phrases(
    scored: DataFrame, low: float = 0.2, high: float = 0.7, n: int = 5, descending: bool = True
) -> DataFrame:
    """Keep candidates with ``low < score <= high`` and the ``n`` first per review
    by score (highest first by default), then first position, then phrase."""
    order = F.desc("score") if descending else F.asc("score")
    w = Window.partitionBy("review_id").orderBy(order, F.asc("position"), F.asc("phrase"))
    return (
        scored.filter((F.col("score") > low) & (F.col("score") <= high))
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
    )


def key_phrase_payloads(chosen: DataFrame) -> DataFrame:
    """One ``review_metrics`` row per review with at least one chosen phrase."""
    entry = F.struct(
        F.col("rank"),
        F.struct(F.col("phrase").alias("phrase"), F.col("score").alias("score"), F.col("sentence").alias("sentence")).alias("p"),
    )
    ordered = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e.getField("p"))
    return chosen.groupBy("review_id").agg(ordered.alias("phrases")).select(
        "review_id", F.lit(KEY_PHRASES).alias("metric_type"), phrases_json("phrases").alias("metric")
    )
