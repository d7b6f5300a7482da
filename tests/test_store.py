"""Store tables after stopped writes and replacements, and small rules of text and topics."""

import os
import tempfile

from revlens.functions.columns import parse_topics
from revlens.operators.summaries import summarize_extractive
from revlens.operators.text import remove_stop_words
from revlens.plans.store import ReviewStore
from revlens.streaming.key_phrase_stream import read_review_stream


def metrics(spark, *ids):
    return spark.createDataFrame([(i, "key_phrases", "{}") for i in ids], "review_id long, metric_type string, metric string")


def ids(df):
    return sorted(r.review_id for r in df.collect())


def test_a_write_without_commit_marker_is_not_read(spark):
    store = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"))
    store.append("review_metrics", metrics(spark, 1, 2))
    half = f"{store.root}/review_metrics/part-stopped"
    metrics(spark, 3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert not os.path.exists(f"{half}/_SUCCESS")
    assert ids(store.appended("review_metrics")) == [1, 2]


def test_replacing_a_table_hides_what_was_there(spark):
    store = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"))
    store.append("review_metrics", metrics(spark, 1, 1, 2))
    for _ in range(2):
        store.replace("review_metrics", store.review_metrics().distinct())
        assert ids(store.review_metrics()) == [1, 2]
    store.append("review_metrics", metrics(spark, 5))
    assert ids(store.review_metrics()) == [1, 2, 5]


def test_review_stream_sees_appended_folders(spark):
    store = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"))
    row = [(1, "p", 0.0, 5.0, "Good knife.", False, "f", 1)]
    names = "review_id long, product_id string, helpfulness double, rating double, summary string, processed boolean, file_name string, record_no long"
    store.append("reviews", spark.createDataFrame(row, names))
    seen = []
    query = (
        read_review_stream(spark, f"{store.root}/reviews").writeStream.foreachBatch(lambda batch, _: seen.extend(ids(batch)))
        .option("checkpointLocation", tempfile.mkdtemp(prefix="run-")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert seen == [1]


def test_only_arrays_of_strings_are_topics(spark):
    texts = ['["a", "b \\" ]"]', "[]", "[1,2]", '[["a"]]', '["a"] junk', '["a",]', None]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string")
    assert {r.n: r.p for r in table.select("n", parse_topics("t").alias("p")).collect() if r.p is not None} == {0: ["a", 'b " ]'], 1: []}


def test_contractions_are_stop_words(spark):
    rows = [(1, "Don't", "dont"), (2, "well", "well"), (3, "didn’t,", "didnt"), (4, "knife", "knife")]
    kept = remove_stop_words(spark.createDataFrame(rows, "review_id long, word string, lemma string"))
    assert ids(kept) == [2, 4]


def test_summaries_are_shorter_than_their_text(spark):
    text = "The knife cuts bread. The knife cuts meat and bread well. My aunt came. It rained all day long in May."
    row = summarize_extractive(spark.createDataFrame([(1, text)], "review_id long, summary string")).first()
    assert row.n_tokens <= 10 or row.n_sentences == 1
    assert len(row.summary) < len(text)
