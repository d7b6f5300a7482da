"""Whole-folder text jobs over the stored reviews: sentences, tokens, lemmas,
tags, chunks and the chunk TF-IDF that feeds the topic job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import context_tags, coverage, phrases, reports, terms, text
from revlens.operators.checkpoints import materialize
from revlens.sources.tables import Tables


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return text.by_review(Tables(spark, folder).reviews.select("review_id", "product_id", "summary"))


def tagged_tokens(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return text.annotate(_reviews(spark, folder), t.lemmas, t.lexicon)


def split_review_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return text.sentences(Tables(spark, folder).reviews)


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize(text.sentences(Tables(spark, folder).reviews))


def normalize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return text.normalize(Tables(spark, folder).reviews).select("review_id", "position", "token")


def lemmatize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return text.lemmatize(text.normalize(t.reviews), t.lemmas).select("review_id", "position", "token", "lemma")


def tag_parts_of_speech(spark: SparkSession, folder: str) -> DataFrame:
    return tagged_tokens(spark, folder).select("review_id", "position", "lemma", "pos")


def tag_words_by_context(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``tag_parts_of_speech``, but words missing from the lexicon get a tag learned from how all reviews use them."""
    t = Tables(spark, folder)
    return context_tags.tag_by_context(t.reviews, t.lemmas, t.lexicon)


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Unigrams: every review's lemmas without English stop words, repeats kept."""
    t = Tables(spark, folder)
    lem = text.lemmatize(text.normalize(t.reviews), t.lemmas)
    return text.remove_stop_words(lem).select("review_id", "position", "lemma")


def lemma_pos_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return text.lemma_pos_pairs(tagged_tokens(spark, folder))


def annotate_review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return tagged_tokens(spark, folder)


def chunk_noun_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return text.chunk_phrases(tagged_tokens(spark, folder))


def chunk_terms(reviews: DataFrame, lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Term occurrences ``(product_id, review_id, term)`` from noun-phrase chunks."""
    chunks = text.chunks(reviews, lemmas, lexicon, carry=("product_id",))
    return chunks.select("product_id", "review_id", F.col("chunk").alias("term"))


def topic_phrase_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's stored topic phrases with the ratings of its reviews that mention them, and of the others."""
    t = Tables(spark, folder)
    chunks = text.chunks(t.reviews, t.lemmas, t.lexicon, carry=("product_id", "rating"))
    return phrases.phrase_ratings(reports.topic_rows(t.product_metrics), chunks, t.reviews)


def summarize_products(spark: SparkSession, folder: str) -> DataFrame:
    """At most 200 tokens for each product, by the sentences that cover what most of its reviewers write about."""
    t = Tables(spark, folder)
    return coverage.summarize_products(t.reviews, t.stop_words)


def product_chunk_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    tf = materialize(terms.term_frequencies(chunk_terms(t.reviews, t.lemmas, t.lexicon)))
    return terms.tf_idf_with_index(tf, t.reviews).select(
        "product_id", "review_id", "term", "tf", "idf", "weight", "term_index"
    )


# -- the same results as DuckDB SQL, over views named like the tables ---------

NORMALIZE_TOKENS_SQL = r"""
WITH words AS (
  SELECT review_id, w.word, w.n
  FROM reviews, unnest(regexp_split_to_array(summary, '[ \t\n\x0B\f\r]+')) WITH ORDINALITY AS w(word, n)
  WHERE summary IS NOT NULL
), kept AS (
  SELECT review_id, n, regexp_replace(lower(word), '[^\p{L}]', '', 'g') AS token FROM words
)
SELECT review_id, CAST(row_number() OVER (PARTITION BY review_id ORDER BY n) - 1 AS INTEGER) AS position, token
FROM kept WHERE token <> ''
"""

LEMMATIZE_TOKENS_SQL = f"""
WITH tokens AS ({NORMALIZE_TOKENS_SQL}),
lem AS (SELECT token, min(lemma) AS lemma FROM lemmas WHERE token IS NOT NULL AND lemma IS NOT NULL GROUP BY token)
SELECT t.review_id, t.position, t.token, coalesce(l.lemma, t.token) AS lemma
FROM tokens t LEFT JOIN lem l ON l.token = t.token
"""

TAG_PARTS_OF_SPEECH_SQL = f"""
WITH lemmatized AS ({LEMMATIZE_TOKENS_SQL}),
lex AS (SELECT token, min(pos) AS pos FROM lexicon WHERE token IS NOT NULL AND pos IS NOT NULL GROUP BY token)
SELECT t.review_id, t.position, t.lemma, coalesce(x.pos, 'NN') AS pos
FROM lemmatized t LEFT JOIN lex x ON x.token = t.lemma
"""

ANNOTATE_REVIEW_TOKENS_SQL = r"""
WITH words AS (
  SELECT review_id, w.word, w.n
  FROM reviews, unnest(regexp_split_to_array(summary, '[ \t\n\x0B\f\r]+')) WITH ORDINALITY AS w(word, n)
  WHERE summary IS NOT NULL
), kept AS (
  SELECT review_id, n, word, regexp_replace(lower(word), '[^\p{L}]', '', 'g') AS token FROM words
), tokens AS (
  SELECT review_id, CAST(row_number() OVER (PARTITION BY review_id ORDER BY n) - 1 AS INTEGER) AS position, word, token
  FROM kept WHERE token <> ''
),
lem AS (SELECT token, min(lemma) AS lemma FROM lemmas WHERE token IS NOT NULL AND lemma IS NOT NULL GROUP BY token),
lex AS (SELECT token, min(pos) AS pos FROM lexicon WHERE token IS NOT NULL AND pos IS NOT NULL GROUP BY token),
lemmatized AS (
  SELECT t.review_id, t.position, t.word, t.token, coalesce(l.lemma, t.token) AS lemma
  FROM tokens t LEFT JOIN lem l ON l.token = t.token
)
SELECT t.review_id, t.position, t.word, t.token, t.lemma, coalesce(x.pos, 'NN') AS pos
FROM lemmatized t LEFT JOIN lex x ON x.token = t.lemma
"""

CHUNK_NOUN_PHRASES_SQL = f"""
WITH tagged AS ({TAG_PARTS_OF_SPEECH_SQL}),
classed AS (
  SELECT review_id, position, lemma,
         CASE pos WHEN 'JJ' THEN 'J' WHEN 'NN' THEN 'N' ELSE 'O' END AS cls
  FROM tagged
), marked AS (
  SELECT *, lead(cls) OVER w AS next_cls, lead(lemma) OVER w AS next_lemma,
         CASE WHEN lag(cls) OVER w = cls THEN 0 ELSE 1 END AS new_run
  FROM classed WINDOW w AS (PARTITION BY review_id ORDER BY position)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY review_id ORDER BY position) AS run FROM marked
), grouped AS (
  SELECT review_id, run, cls, min(position) AS start, count(*) AS n,
         string_agg(lemma, ' ' ORDER BY position) AS words,
         arg_max(next_cls, position) AS next_cls, arg_max(next_lemma, position) AS next_lemma
  FROM runs WHERE cls <> 'O' GROUP BY review_id, run, cls
)
SELECT review_id, CASE WHEN cls = 'N' THEN 'nn' ELSE 'jn' END AS pattern, CAST(start AS INTEGER) AS start,
       CASE WHEN cls = 'N' THEN words ELSE words || ' ' || next_lemma END AS chunk
FROM grouped
WHERE (cls = 'N' AND n >= 2) OR (cls = 'J' AND next_cls = 'N')
"""
