"""Language identification by rank-order profiles of letter sequences.

A language's profile lists its most frequent sequences of one to three letters
in order of frequency (Cavnar and Trenkle, 1994). A text's own list is compared
with every profile: each sequence adds the number of places by which it is out
of place, and the nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.common import whole_text
from revlens.llm.training import fold
from revlens.sources.tables import read_table

PROFILE = 400
# Texts a profile is learned from, and languages learned, at most.
TEXTS_PER_LANGUAGE = 2000
LANGUAGES = 500
FOLDS, HELD_OUT = 5, 0
UNKNOWN = "und"
BLOCK = 1 << 20
NOT_LETTERS = regex.compile(r"\P{L}+")


def letter_sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all sequences of one to three letters of a whole text, and their counts.

    Case, digits and punctuation do not count; a space stands for any word border.
    """
    letters = NOT_LETTERS.sub(" ", f" {text} ").lower()
    codes, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    if letters == " ":
        return codes, counts
    for start in range(0, len(letters), BLOCK):
        # Blocks overlap, so that no sequence is lost between them.
        one = np.frombuffer(letters[start : start + BLOCK + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        two = one[:-1] * np.uint32(2654435761) + one[1:]
        three = two[:-1] * np.uint32(2654435761) + one[2:]
        found, n = np.unique(np.concatenate([one[:BLOCK][one[:BLOCK] != 32], two[:BLOCK], three[:BLOCK]]), return_counts=True)
        codes, counts = summed([codes, found], [counts, n])
    return codes, counts


def summed(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, with the sum of its counts."""
    found, place = np.unique(np.concatenate(codes), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)


def most_frequent(codes: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The most frequent codes, most frequent first; equal counts in order of code."""
    return codes[np.lexsort((codes, -counts))[:size]]


def distances(own: np.ndarray, profiles: list[tuple[np.ndarray, np.ndarray]], size: int = PROFILE) -> np.ndarray:
    """Mean out-of-place distance of a list to each profile, from 0 (same order) to 1 (nothing shared)."""
    found = []
    ranks = np.arange(len(own))
    for codes, places in profiles:
        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        found.append(np.where(codes[at] == own, np.minimum(np.abs(places[at] - ranks), size), size).mean() / size)
    return np.array(found)


def fit_profiles(texts: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """Profile of every ``lang`` of a table of ``text, lang``: at most ``size`` codes each, most frequent first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                parts.setdefault(lang, []).append(letter_sequences(text))
            for lang, found in parts.items():
                codes, counts = summed(*map(list, zip(*found, strict=True)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts)],
                    ["lang", "code", "n"],
                )

    counted = texts.mapInArrow(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    rows = counted.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row.lang, []).append(row.code)
    return profiles


def labelled_sample(
    docs: DataFrame, id_col: str = "doc_id", texts_per_language: int = TEXTS_PER_LANGUAGE, languages: int = LANGUAGES
) -> DataFrame:
    """``text, lang`` of at most ``texts_per_language`` documents of each language.

    Of more than ``languages`` values of ``lang`` the most frequent ones are learned;
    their profiles have to fit in every task.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("sampled_id"), "lang")
    common = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).select("lang")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("sampled_id"), "sampled_id"))
    chosen = known.join(F.broadcast(common), "lang").withColumn("place", place).where(F.col("place") <= texts_per_language)
    chosen = chosen.groupBy("sampled_id").agg(F.min("lang").alias("lang"))
    texts = docs.select(F.col(id_col).alias("id"), whole_text().alias("text"))
    return texts.join(F.broadcast(chosen), F.col("id") == F.col("sampled_id")).select("text", "lang")


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id") -> DataFrame:
    """``id, lang_pred, score`` of every whole text.

    The score is the lead of the nearest profile over the next one, from 0 to 1.
    Texts without a letter (or null) are ``und`` with score 0.
    """
    names = sorted(profiles)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_profiles = []
        for name in names:
            codes = np.array(profiles[name], np.uint32)
            order = np.argsort(codes)
            sorted_profiles.append((codes[order], order))
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                own = most_frequent(*letter_sequences(text))
                if not len(own) or not names:
                    found.append((UNKNOWN, 0.0))
                    continue
                away = distances(own, sorted_profiles)
                best, second = [*np.sort(away)[:2], 1.0][:2]
                found.append((names[int(np.argmin(away))], float((second - best) / second) if second else 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["id", "lang_pred", "score"],
            )

    source = docs.select(F.col(id_col).alias("id"), whole_text().alias("text"))
    return source.mapInArrow(predict, f"id {source.schema['id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every corpus document; one fold in five is never learned from."""
    docs = read_table(spark, folder, "documents")
    profiles = fit_profiles(labelled_sample(docs.where(fold("doc_id", FOLDS) != HELD_OUT)))
    return identify_language(docs, profiles).select(
        F.col("id").alias("doc_id"), (fold("id", FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score"
    )
