"""A quality classifier learned from trusted good texts and unlabelled web text.

Bad pages are too varied to collect examples of, good ones are not. The
classifier minimises the non-negative unbiased risk of learning from positive
and unlabelled examples (Kiryo et al., 2017): the loss of taking unlabelled text
as bad, less the part that its good texts are known to contribute, never below
zero. That part follows from the share of good texts, which is estimated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import whole_text
from revlens.llm.training import fold, labelled_texts, sampled
from revlens.sources.tables import read_table

# Texts to learn from: so many labelled ones and so many unlabelled ones at most.
SAMPLE = 10_000
FOLDS, HELD_OUT = 4, 2
GOOD_SCORE = 0.7
# Weight of the penalty on large coefficients, divided by the number of trusted texts.
PENALTY = 3.0
STEPS = 500

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
LONG = 1 << 20


def text_measures(text: str) -> np.ndarray:
    """Measures of form of a whole text: characters, words, lines and repetition."""
    raw = text.encode("utf-8", "surrogatepass")
    counts = np.zeros(256)
    for start in range(0, len(raw), LONG):
        counts += np.bincount(np.frombuffer(raw[start : start + LONG], np.uint8), minlength=256)
    words, lines = raw.split(), raw.splitlines()
    n, size, rows = max(len(words), 1), max(len(raw), 1), max(len(lines), 1)
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    shares = [
        letters / size,
        counts[65:91].sum() / max(letters, 1),
        counts[48:58].sum() / size,
        *(counts[list(PUNCTUATION)] / n),
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n,
        1 - len(set(lines)) / rows,
        len(zlib.compress(raw, 1)) / (size + 20),
        sum(w[-1] in b".!?" for w in words) / n,
    ]
    return np.array([*np.sqrt(np.abs(shares)), np.log(n), np.log(size / n), np.log(n / rows)])


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the scaled measures and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def expand(self, measures: np.ndarray) -> np.ndarray:
        scaled = np.clip((measures - self.mean) / self.scale, -6, 6)
        return np.hstack([scaled, scaled**2 / 6, np.ones((len(scaled), 1))])

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.expand(measures) @ self.weights, -30, 30)))


def fit_with_prior(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> QualityModel:
    """Minimise the non-negative risk of a linear model with the logistic loss, by Adam."""
    both = np.vstack([positive, unlabelled])
    empty = QualityModel(both.mean(axis=0), both.std(axis=0) + 1e-3, np.zeros(1))
    good, mixed = empty.expand(positive), empty.expand(unlabelled)
    weights = np.zeros(good.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)

    def sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    for step in range(1, steps + 1):
        on_good, on_mixed = good @ weights, mixed @ weights
        as_bad = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_good).mean()
        pull = -prior * good.T @ sigmoid(-on_good) / len(good)
        push = mixed.T @ sigmoid(on_mixed) / len(mixed) - prior * good.T @ sigmoid(on_good) / len(good)
        # Below zero the second part only shows over-fitting: step back from it.
        slope = (pull + push if as_bad >= 0 else -push) + PENALTY / len(good) * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(empty.mean, empty.scale, weights)


def share_of_good(good_scores: np.ndarray, mixed_scores: np.ndarray) -> float:
    """Largest share of good texts that the unlabelled scores leave room for.

    Above any score there must be at least as many unlabelled texts as the good
    ones among them bring along; the tightest such bound is the estimate. Only
    scores that most good texts reach are used, where counts are large.
    """
    cuts = np.quantile(good_scores, np.linspace(0, 0.5, 101))
    reached = np.array([[(s >= cut).mean() for s in (good_scores, mixed_scores)] for cut in cuts])
    return float(np.clip((reached[:, 1] / reached[:, 0]).min(), 0.01, 0.99))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, rounds: int = 3) -> tuple[QualityModel, float]:
    """The classifier and the estimated share of good texts, each refined with the other."""
    prior = 0.5
    for _ in range(rounds):
        model = fit_with_prior(positive, unlabelled, prior)
        prior = share_of_good(model.score(positive), model.score(unlabelled))
    return fit_with_prior(positive, unlabelled, prior), prior


def measured(texts: DataFrame) -> np.ndarray:
    """Measures of a bounded sample of texts, one row each; computed by the executors."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_measures(text).tolist() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["measures"])

    return np.array([r[0] for r in texts.select("text").mapInArrow(measure, "measures array<double>").collect()])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id") -> QualityModel | None:
    """Learn from documents that ``labels`` marks as good and from the corpus as it is.

    The unlabelled part is a sample of all documents, whether a label mentions them
    or not. ``sample`` bounds either part. None if either part is empty.
    """
    trusted = measured(labelled_texts(docs, labels.where("quality = 1"), "quality", sample, id_col))
    ids = docs.select(F.col(id_col).alias("sampled_id")).where("sampled_id IS NOT NULL")
    chosen = sampled(ids, "sampled_id", sample).distinct()
    texts = docs.select(F.col(id_col).alias("id"), whole_text().alias("text"))
    web = measured(texts.join(F.broadcast(chosen), F.col("id") == F.col("sampled_id")))
    return fit_positive_unlabelled(trusted, web)[0] if len(trusted) and len(web) else None


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id") -> DataFrame:
    """``id, score``: how likely each whole text is good, from 0 to 1.

    A null or empty text is scored by its measures like any other. Without a
    model every score is 0.5.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores = model.score(np.array([text_measures(t) for t in texts])) if model and texts else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), whole_text().alias("text"))
    return source.mapInArrow(score, f"id {source.schema['id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every corpus document; one fold in four is never learned from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    learned = fold("doc_id", FOLDS) != HELD_OUT
    model = fit_quality(docs.where(learned), labels.where(learned))
    return score_quality(docs, model).select(
        F.col("id").alias("doc_id"),
        (fold("id", FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
