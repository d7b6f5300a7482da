"""Toxic texts by a weighted lexicon of word beginnings.

Texts are folded first, so that look-alike letters of other scripts and digits
standing for letters do not hide a word. An Aho-Corasick automaton finds all
lexicon entries in one pass; entries inside an exception phrase do not count.
The lexicon starts from a short list of insults and learns further word
beginnings, with their weights, from labelled texts in any language. The
weights found in a text, taken together and per word, give its score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import whole_text, written
from revlens.llm.training import fold, labelled_texts
from revlens.sources.tables import read_table

SAMPLE = 20_000
FOLDS, HELD_OUT = 4, 2
TOXIC_SCORE = 0.3
# Lexicon entries at most, and the candidates they are chosen from.
ENTRIES, CANDIDATES = 500, 20_000
SHORTEST, LONGEST = 4, 9
# Toxic texts that must hold an entry; insults known before count as seen so often.
FEWEST_TEXTS = 4
# Least weight of a known insult that no clean text holds.
KNOWN_WEIGHT = 6.0

# How the measures of a text combine where no labels tell: any clear insult is toxic.
STANDARD = (4.5, 2.1, -1.9, 3.0, -5.5)

# Common insults, known before any label is seen.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumbass", "filthy", "freak", "fuck", "idiot",
    "imbecile", "jerk", "loser", "moron", "pathetic", "retard", "scum", "shit", "stupid", "trash", "worthless",
)
# Harmless phrases with an entry in them.
EXCEPTIONS = ("clown fish", "jerk chicken", "jerk seasoning", "trash bag", "trash bin", "trash can", "trash collection")

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = str.maketrans(
    "аеорсухкмтнвіјѕԁһӏαβεικνορτυχ",
    "aeopcyxkmtnbijsdhlabeiknoptux",
)
# Digits and signs used in place of letters. The letter l is folded to i, as 1 stands for both.
DIGITS = str.maketrans("01345789@$!|", "oieastbga" + "sii")
IN_WORD = re.compile(r"(?<![0-9@$!|])[0-9@$!|]{1,3}(?=[^\W\d_])|(?<=[^\W\d_])[0-9@$]{1,3}(?![\w@$])")
OTHER_SCRIPTS = re.compile("[\u0370-\u052f]")
BETWEEN_WORDS = re.compile(r"[\W\d_]+")


def folded(text: str) -> str:
    """The words of a text in lower case, look-alike characters replaced, with one space around each."""
    text = text if text.isascii() else unicodedata.normalize("NFKC", text)
    text = text.lower()
    if not text.isascii() and OTHER_SCRIPTS.search(text):
        text = text.translate(LOOK_ALIKES)
    text = IN_WORD.sub(lambda found: found[0].translate(DIGITS), text)
    return BETWEEN_WORDS.sub(" ", f" {text} ").replace("l", "i")


def beginnings(words: str) -> set[str]:
    """What an entry can be: the first letters of a word of a folded text."""
    found = set()
    for word in set(words.split()):
        found.update(word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by entry, and how the measures of a text combine to a score."""

    entries: dict[str, float]
    exceptions: tuple[str, ...]
    combination: tuple[float, ...]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(f" {entry}", (len(entry) + 1, weight))
        for phrase in self.exceptions:
            line = folded(phrase)
            found.add_word(line, (len(line), 0.0))
        found.make_automaton()
        return found


def text_hits(text: str, automaton: ahocorasick.Automaton) -> tuple[float, ...]:
    """Measures of a whole text: total weight of its entries, the same per word, and its length."""
    words = folded(text)
    n = words.count(" ") - 1
    hits, excepted = [], []
    for end, (length, weight) in automaton.iter(words):
        if weight:
            hits.append((end - length + 1, weight))
        else:
            excepted.append((end - length + 1, end))
    if excepted:
        hits = [(at, w) for at, w in hits if not any(start <= at < end for start, end in excepted)]
    # Of entries that begin the same word only the heaviest counts.
    by_word: dict[int, float] = {}
    for at, weight in hits:
        by_word[at] = max(weight, by_word.get(at, 0.0))
    total = sum(by_word.values())
    return math.log1p(total), math.sqrt(total / (n + 5)), math.log1p(n) if total else 0.0, float(total > 0)


def choose_entries(
    toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int, size: int = ENTRIES
) -> dict[str, float]:
    """Weights of at most ``size`` word beginnings that tell toxic texts from clean ones.

    An entry's weight is the logarithm of how much more frequent it is in toxic
    texts. Entries are taken in order of weight times the texts they mark; one
    that extends or shortens a chosen entry adds nothing and is left out.
    """
    known = [folded(word).strip() for word in INSULTS]
    toxic = Counter(toxic) + Counter(dict.fromkeys(known, FEWEST_TEXTS))
    weighed = {}
    for entry, n in toxic.items():
        weight = math.log((n + 0.1) / (n_toxic + 3)) - math.log((clean.get(entry, 0) + 0.5) / (n_clean + 1))
        if entry in known and not clean.get(entry):
            weight = max(weight, KNOWN_WEIGHT)
        if n >= FEWEST_TEXTS and (weight > 1.5 or entry in known and weight > 0):
            weighed[entry] = weight
    chosen: dict[str, float] = {}
    for entry in sorted(weighed, key=lambda e: (-weighed[e] * math.sqrt(toxic[e]), -len(e), e)):
        if len(chosen) < size and not any(entry.startswith(c) or c.startswith(entry) for c in chosen):
            chosen[entry] = weighed[entry]
    return chosen


def fit_logistic(measures: np.ndarray, labels: np.ndarray, penalty: float = 0.3) -> tuple[float, ...]:
    """Logistic regression by Newton's method; the last number is the constant."""
    x = np.hstack([measures, np.ones((len(measures), 1))])
    weights = np.zeros(x.shape[1])
    shrink = np.diag([penalty] * measures.shape[1] + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + shrink, x.T @ (p - labels) + shrink @ weights)
    return tuple(weights.tolist())


def entry_counts(texts: DataFrame) -> DataFrame:
    """``entry, toxic, clean``: in how many labelled texts a word begins like this."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(), Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                found[label].update(beginnings(folded(text)))
            clean, toxic = found
            entries = list(clean | toxic)
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries, pa.string()), pa.array([toxic[e] for e in entries], pa.int64()), pa.array([clean[e] for e in entries], pa.int64())],
                ["entry", "toxic", "clean"],
            )

    counted = texts.mapInArrow(count, "entry string, toxic bigint, clean bigint")
    return counted.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def hits_of(texts: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Measures and label of a bounded sample of texts; computed by the executors."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            rows = [[*text_hits(text, automaton)] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("label")], ["measures", "label"])

    found = texts.mapInArrow(measure, "measures array<double>, label int").collect()
    return np.array([[*r.measures, r.label] for r in found])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = SAMPLE,
    exceptions: tuple[str, ...] = EXCEPTIONS,
    id_col: str = "doc_id",
    size: int = ENTRIES,
) -> ToxicityModel:
    """Learn lexicon and score from at most ``sample`` documents with a label in ``labels.toxic``.

    The lexicon gets at most ``size`` entries of ``SHORTEST`` to ``LONGEST`` letters. An
    entry matches all words that begin with it, so longer words are found by their
    beginnings. Of a text labelled both ways the label 0 counts.

    Without labels of both kinds the known insults and a standard combination serve.
    """
    texts = written(labelled_texts(docs, labels, "toxic", sample, id_col).groupBy("text").agg(F.min("label").alias("label")))
    n_clean, n_toxic = (texts.where(F.col("label") == label).count() for label in (0, 1))
    known = [folded(word).strip() for word in INSULTS]
    # The strongest candidates only: a bounded number of rows reaches the driver.
    strength = F.col("toxic") / (F.col("clean") + 0.5) * F.sqrt("toxic")
    useful = entry_counts(texts).where((F.col("toxic") >= FEWEST_TEXTS) | F.col("entry").isin(known))
    rows = useful.orderBy(F.col("entry").isin(known).desc(), strength.desc(), "entry").limit(CANDIDATES).collect()
    entries = choose_entries({r.entry: r.toxic for r in rows}, {r.entry: r.clean for r in rows}, n_toxic, n_clean, size)
    model = ToxicityModel(entries, exceptions, STANDARD)
    if not (n_clean and n_toxic):
        return model
    found = hits_of(texts, model)
    return replace(model, combination=fit_logistic(found[:, :-1], found[:, -1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id") -> DataFrame:
    """``id, score`` of every whole text."""
    return docs.select(F.col(id_col).alias("id"), toxicity_column(model)(whole_text()).alias("score"))


def toxicity_column(model: ToxicityModel):
    """A column function that gives each text its score, from 0 to 1; empty texts get the lowest score."""
    *weights, constant = model.combination

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = model.automaton()
        for texts in batches:
            found = np.array([text_hits(text, automaton) for text in texts.to_pylist()]).reshape(-1, len(weights))
            yield pa.array(1 / (1 + np.exp(-np.clip(found @ np.array(weights) + constant, -30, 30))))

    return toxicity


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = TOXIC_SCORE) -> DataFrame:
    """The documents that score below ``limit``, with all their columns. A null text is empty and stays."""
    return docs.where(toxicity_column(model)(whole_text()) < limit)


def learned_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model of a corpus; one fold in four is never learned from."""
    learned = fold("doc_id", FOLDS) != HELD_OUT
    return fit_toxicity(docs.where(learned), labels.where(learned))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every corpus document."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, learned_model(docs, read_table(spark, folder, "labels")))
    return scored.select(
        F.col("id").alias("doc_id"),
        (fold("id", FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
