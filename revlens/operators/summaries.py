"""Review summaries.

Two ways to summarize every review of a table:

* ``summarize_extractive`` (no model): sentences are ranked by the mean
  in-review frequency of their content words (after Luhn, 1958), the best
  ones are kept while they fit in ``max_tokens`` words, and the kept ones are
  put back in their original order. This is extractive and not equivalent to
  an abstractive model.
* ``summarize_with_model``: batched inference with a caller's pretrained
  sequence-to-sequence model, run on executors through
  ``pyspark.ml.functions.predict_batch_udf``; the model is loaded once per
  Python worker and gets the task prefix and output length cap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revlens.operators.text import by_review, sentences, stop_words

MAX_TOKENS = 200
# Stored reviews are short; a summary is at most this part of one, or its best sentence.
SHARE = 0.5
TASK_PREFIX = "summarize:"


def summarize_extractive(
    reviews: DataFrame, text: str = "summary", max_tokens: int = MAX_TOKENS, words: list[str] | None = None,
    share: float = SHARE,
) -> DataFrame:
    """``(review_id, summary, n_sentences, n_tokens)`` for every review with text.

    A summary holds at most ``max_tokens`` words and ``share`` of the review's.

    Sentences are kept in rank order (score descending, then position) while
    the running word count stays within ``max_tokens``; when even the best
    sentence is longer, its first ``max_tokens`` words are kept.
    """
    stops = [w.lower() for w in (stop_words() if words is None else words)]
    src = by_review(reviews.select("review_id", F.col(text).alias("summary")))
    sents = sentences(src).withColumn("n_words", F.size(F.split(F.col("sentence"), r"\s+")))
    # Content words as rows, so the cleaning runs in generated code.
    word_rows = (
        sents.select("review_id", "sentence_no", F.explode(F.split(F.col("sentence"), r"\s+")).alias("w"))
        .withColumn("w", F.regexp_replace(F.translate(F.lower("w"), "’", "'"), r"^[^\p{L}]+|[^\p{L}]+$", ""))
        .filter(~F.col("w").isin(stops))
        .withColumn("w", F.regexp_replace("w", r"[^\p{L}]", ""))
        .filter((F.col("w") != "") & ~F.col("w").isin(stops))
    )
    freq = word_rows.groupBy("review_id", "w").agg(F.count(F.lit(1)).alias("f"))
    scores = (
        word_rows.join(freq, ["review_id", "w"])
        .groupBy("review_id", "sentence_no")
        .agg(F.avg("f").alias("score"))
    )
    ranked = sents.join(scores, ["review_id", "sentence_no"], "left").withColumn(
        "score", F.coalesce(F.col("score"), F.lit(0.0))
    )
    w = Window.partitionBy("review_id").orderBy(F.desc("score"), F.asc("sentence_no"))
    ranked = ranked.withColumn("rank", F.row_number().over(w)).withColumn(
        "running", F.sum("n_words").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    budget = F.least(F.lit(max_tokens), F.floor(share * F.sum("n_words").over(Window.partitionBy("review_id"))))
    ranked = ranked.withColumn("budget", budget)
    first_words = F.array_join(F.slice(F.split(F.col("sentence"), r"\s+"), 1, max_tokens), " ")
    kept = ranked.filter((F.col("running") <= F.col("budget")) | (F.col("rank") == 1)).select(
        "review_id",
        "sentence_no",
        F.when(F.col("n_words") > max_tokens, first_words).otherwise(F.col("sentence")).alias("sentence"),
        F.least(F.col("n_words"), F.lit(max_tokens)).alias("n_words"),
    )
    return kept.groupBy("review_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("sentence_no", "sentence"))), lambda s: s.getField("sentence")),
            " ",
        ).alias("summary"),
        F.count(F.lit(1)).alias("n_sentences"),
        F.sum("n_words").cast("bigint").alias("n_tokens"),
    )


def summarize_with_model(
    reviews: DataFrame,
    make_predict_fn: Callable[[], Callable],
    text: str = "summary",
    max_tokens: int = MAX_TOKENS,
    task_prefix: str = TASK_PREFIX,
    batch_size: int = 16,
) -> DataFrame:
    """``(review_id, summary)`` from a caller's model, in Arrow batches on executors.

    ``make_predict_fn()`` is called once per Python worker and must return a
    function from a NumPy array of input strings to an array of summaries;
    each input is ``task_prefix`` + text, and ``max_tokens`` is passed as
    ``max_output_length`` when the function accepts it.
    """
    import inspect

    from pyspark.ml.functions import predict_batch_udf

    def loader():
        predict = make_predict_fn()
        takes_cap = "max_output_length" in inspect.signature(predict).parameters

        def run(texts):
            return predict(texts, max_output_length=max_tokens) if takes_cap else predict(texts)

        return run

    udf = predict_batch_udf(loader, return_type=StringType(), batch_size=batch_size)
    prompt = F.concat(F.lit(task_prefix + " "), F.col(text))
    return reviews.filter(F.col(text).isNotNull()).select("review_id", udf(prompt).alias("summary"))
