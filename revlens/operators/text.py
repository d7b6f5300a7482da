"""Text operators over whole review tables: sentences, tokens, lemmas, tags, chunks.

Every step is a column expression or a join with a small lookup table, so
text work stays inside the JVM:

* sentence and token splitting use ``split`` / ``regexp_extract_all`` and
  higher-order array functions;
* lemmas and tags come from caller-supplied lookup tables joined by
  broadcast (after a row-count check), which keeps token rows where they are;
* chunks are runs of equal tags, numbered with windows over each review.

Callers that regroup token rows per review (chunks, lemma/tag pairs) should
hash-partition the reviews by ``review_id`` first (``by_review``): the
partitioning survives the explode and the broadcast joins, so the regrouping
needs no second shuffle.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.joins import broadcast_if_small

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"\s"
SENTENCE_BREAK = r"(?<=[.!?])\s+"
# Punctuation split off the ends of words by the sentence tokenizer.
CONTEXT_CHARS = "()?!.,"
DEFAULT_POS = "NN"
# Characters of reviews for one task. Their token rows take up to a hundred times as much memory.
TASK_CHARS = 2_000_000
# Lemma and tag tables of at most this many rows are held by every task as dictionaries.
MAX_DICTIONARY = 500_000


def by_review(reviews: DataFrame, partitions: int | None = None) -> DataFrame:
    """Reviews hash-partitioned by ``review_id`` for text work.

    Text work costs CPU per character, not per stored byte, so the partition
    count is set explicitly: twice the session's shuffle partitions by
    default, and more if a task would get over ``TASK_CHARS`` characters of
    ``summary``, so that its token rows are sorted in memory. Being different from the shuffle partition count also keeps
    this exchange from being dropped when the input already comes out of a
    join on ``review_id``, where adaptive execution could merge it into a
    few tasks.
    """
    if partitions is None:
        chars = reviews.agg(F.sum(F.char_length("summary"))).first()[0] or 0
        partitions = max(2 * int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-chars // TASK_CHARS))
    return reviews.repartition(partitions, "review_id")


def _class_escape(chars: str) -> str:
    return "".join("\\" + c if c in "\\^-[]" else c for c in chars)


def token_pattern(context_chars: str = CONTEXT_CHARS) -> str:
    """Regex for tokens of a sentence: a context character on its own, or the
    middle of a word from its first to its last non-context character."""
    cc = _class_escape(context_chars)
    return rf"[^{cc}\s](?:\S*[^{cc}\s])?|[{cc}]"


def sentence_array(text: Column) -> Column:
    """``array<string>`` of trimmed, non-empty sentences: a break follows each
    '.', '!' or '?' that is followed by white space."""
    pieces = F.transform(F.split(text, SENTENCE_BREAK), lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.filter(pieces, lambda s: s != "")


def sentences(reviews: DataFrame, text: str = "summary") -> DataFrame:
    """``(review_id, sentence_no, sentence)``, numbered from 0; null or blank text gives none."""
    return reviews.select("review_id", F.posexplode(sentence_array(F.col(text))).alias("sentence_no", "sentence")).select(
        "review_id", F.col("sentence_no").cast("int").alias("sentence_no"), "sentence"
    )


def tokenize(sentence_rows: DataFrame, context_chars: str = CONTEXT_CHARS) -> DataFrame:
    """``(review_id, sentence_no, token_no, token)``: words split at white space,
    with context characters at either end of a word split off one by one."""
    toks = F.regexp_extract_all(F.col("sentence"), F.lit(token_pattern(context_chars)), 0)
    return sentence_rows.select("review_id", "sentence_no", F.posexplode(toks).alias("token_no", "token")).select(
        "review_id", "sentence_no", F.col("token_no").cast("int").alias("token_no"), "token"
    )


def word_tokens(text: Column) -> Column:
    """``array<struct<word, token>>``: white-space words with their normalized
    form (lower case, Unicode letters only); words left empty are dropped."""
    pairs = F.transform(
        F.split(text, r"\s+"),
        lambda w: F.struct(w.alias("word"), F.regexp_replace(F.lower(w), r"[^\p{L}]", "").alias("token")),
    )
    return F.filter(pairs, lambda p: p.getField("token") != "")


def normalize(reviews: DataFrame, text: str = "summary", carry: tuple[str, ...] = ()) -> DataFrame:
    """``(review_id, position, word, token)`` for every kept word, numbered from 0,
    plus the review columns named in ``carry``."""
    return reviews.select("review_id", *carry, F.posexplode(word_tokens(F.col(text))).alias("position", "t")).select(
        "review_id", *carry, F.col("position").cast("int").alias("position"), "t.word", "t.token"
    )


def _one_value(table: DataFrame, key: str, value: str) -> DataFrame:
    return table.filter(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key).agg(F.min(value).alias(value))


def lookup(table: DataFrame, key: str, value: str) -> DataFrame:
    """A lookup table with one value per key (the smallest, if a key repeats), size-checked for broadcast."""
    return broadcast_if_small(_one_value(table, key, value))


def lemmatize(tokens: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Add ``lemma``: the lemma table's entry for the exact token, else the token."""
    lk = lookup(lemmas, "token", "lemma").withColumnRenamed("lemma", "_lemma")
    return tokens.join(lk, "token", "left").withColumn("lemma", F.coalesce("_lemma", "token")).drop("_lemma")


def tag(lemmatized: DataFrame, lexicon: DataFrame, default: str = DEFAULT_POS) -> DataFrame:
    """Add ``pos``: the lexicon's tag for the exact lemma, else ``default``."""
    lk = lookup(lexicon, "token", "pos").withColumnRenamed("token", "lemma").withColumnRenamed("pos", "_pos")
    return lemmatized.join(lk, "lemma", "left").withColumn("pos", F.coalesce("_pos", F.lit(default))).drop("_pos")


def annotate(
    reviews: DataFrame, lemmas: DataFrame, lexicon: DataFrame, text: str = "summary", carry: tuple[str, ...] = ()
) -> DataFrame:
    """``(review_id, position, word, token, lemma, pos)``: one row per kept token
    (plus the review columns named in ``carry``)."""
    return tag(lemmatize(normalize(reviews, text, carry), lemmas), lexicon).select(
        "review_id", *carry, "position", "word", "token", "lemma", "pos"
    )


def stop_words(language: str = "english") -> list[str]:
    """Spark's built-in stop-word list for a language."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords(language)


def remove_stop_words(tagged: DataFrame, words: list[str] | None = None, column: str = "lemma") -> DataFrame:
    """Drop rows whose ``column``, or original ``word`` if there is one, is a stop word; repeats of others stay.

    The original word still has its apostrophe: "don't" is on the list, "dont" is not.
    """
    words = [w.lower() for w in (stop_words() if words is None else words)]
    columns = [column, *(c for c in ("word",) if c in tagged.columns)]
    for name in columns:
        bare = F.regexp_replace(F.lower(F.translate(name, "’", "'")), r"^[^\p{L}]+|[^\p{L}]+$", "")
        tagged = tagged.filter(~F.coalesce(bare, F.lit("")).isin(words))
    return tagged


def token_arrays(tagged: DataFrame) -> DataFrame:
    """Regroup token rows into one ``array<struct<position, lemma, pos>>`` per review, in order."""
    return tagged.groupBy("review_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "lemma", "pos"))).alias("toks")
    )


def lemma_pos_pairs(tagged: DataFrame) -> DataFrame:
    """``(review_id, pairs)``: the (lemma, pos) pairs of each review in position order."""
    return token_arrays(tagged).select(
        "review_id",
        F.transform("toks", lambda t: F.struct(t.getField("lemma").alias("lemma"), t.getField("pos").alias("pos"))).alias(
            "pairs"
        ),
    )


def chunk_phrases(tagged: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(review_id, pattern, start, chunk)``: adjective-noun and noun-noun runs of each review.

    Two patterns over each review's tag sequence, matched separately,
    leftmost-longest and without overlap within a pattern: ``jn`` is one or
    more JJ then one NN, ``nn`` two or more NN. Such matches are exactly the
    maximal runs of equal tags: an NN run of length two or more, or a JJ run
    whose next token is NN (plus that noun). A run is told from others of its
    tag by the number of other tokens before it, so one window over the
    review's positions is enough, which reuses the partitioning by
    ``review_id``. Tokens that no match can hold are left out before the
    lemmas of a run are put together. Columns
    named in ``carry`` (constant per review) are kept on the output.
    """
    w = Window.partitionBy("review_id").orderBy("position")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    cls = F.when(F.col("pos") == "JJ", "J").when(F.col("pos") == "NN", "N").otherwise("O")
    is_nn = (F.col("cls") == "N") & ((F.col("_last_cls") == "N") | (F.col("_next_cls") == "N"))
    may_be_jn = (F.col("cls") == "J") & (F.col("_next_cls") != "O")
    runs = (
        tagged.select("review_id", *carry, "position", "lemma", cls.alias("cls"))
        .select(
            "*",
            F.lag("cls").over(w).alias("_last_cls"),
            F.lead("cls").over(w).alias("_next_cls"),
            F.lead("lemma").over(w).alias("_next_lemma"),
            F.count_if(F.col("cls") != "J").over(so_far).alias("_not_j"),
            F.count_if(F.col("cls") != "N").over(so_far).alias("_not_n"),
        )
        .filter(is_nn | may_be_jn)
        .withColumn("_run", F.when(F.col("cls") == "J", F.col("_not_j")).otherwise(F.col("_not_n")))
        .groupBy("review_id", *carry, "_run", "cls")
        .agg(
            F.min("position").alias("start"),
            F.sort_array(F.collect_list(F.struct("position", "lemma"))).alias("_lemmas"),
            F.max_by("_next_cls", "position").alias("_next_cls"),
            F.max_by("_next_lemma", "position").alias("_next_lemma"),
        )
    )
    words = F.array_join("_lemmas.lemma", " ")
    nouns = F.col("cls") == "N"
    return runs.filter(nouns | (F.col("_next_cls") == "N")).select(
        "review_id",
        *carry,
        F.when(nouns, F.lit("nn")).otherwise(F.lit("jn")).alias("pattern"),
        F.col("start").cast("int").alias("start"),
        F.when(nouns, words).otherwise(F.concat(words, F.lit(" "), F.col("_next_lemma"))).alias("chunk"),
    )


def noun_phrases(words: list[str], lemmas: dict[str, str], tags: dict[str, str]) -> list[str]:
    """The chunks of ``chunk_phrases`` in one text's normalized words, in order."""
    found, run, kind = [], [], ""
    for word in words:
        lemma = lemmas.get(word, word)
        tag = tags.get(lemma, DEFAULT_POS)
        if tag == kind:
            run.append(lemma)
            continue
        if kind == "NN" and len(run) > 1:
            found.append(" ".join(run))
        elif kind == "JJ" and tag == "NN":
            found.append(" ".join([*run, lemma]))
        run, kind = [lemma], tag
    if kind == "NN" and len(run) > 1:
        found.append(" ".join(run))
    return found


def chunks(reviews: DataFrame, lemmas: DataFrame, lexicon: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(review_id, *carry, chunk)``: what ``chunk_phrases`` finds in whole reviews, which are spread by ``by_review``.

    Every text is read once, where it is stored, with no row per word. The phrases are spread,
    not the texts, and stay so: counting them per review needs no other shuffle. Only lookup
    tables too large for a task's memory are joined to the words instead.
    """
    texts = reviews.select("review_id", *carry, "summary")
    tables = [(lemmas, "lemma"), (lexicon, "pos")]
    found = [_one_value(table, "token", value).limit(MAX_DICTIONARY + 1).collect() for table, value in tables]
    if max(map(len, found)) > MAX_DICTIONARY:
        return chunk_phrases(annotate(by_review(texts), lemmas, lexicon, carry=carry), carry).select("review_id", *carry, "chunk")
    # Executors get this module's functions by value and need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    known = reviews.sparkSession.sparkContext.broadcast([dict(map(tuple, rows)) for rows in found])

    @F.pandas_udf("array<string>")
    def phrases(texts: pd.Series) -> pd.Series:
        return pd.Series([noun_phrases(text.split(), *known.value) if text else [] for text in texts], dtype=object)

    letters = F.regexp_replace(F.lower("summary"), r"[^\p{L}\s]+", "")
    found_phrases = by_review(texts.withColumn("_phrases", phrases(letters)))
    # Not explode: it adds a filter on empty lists below the shuffle, which finds all phrases a second time.
    return found_phrases.select("review_id", *carry, F.explode_outer("_phrases").alias("chunk")).where("chunk IS NOT NULL")
