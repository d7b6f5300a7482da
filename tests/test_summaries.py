from revlens.operators import summaries

TEXT = (
    "The kettle boils fast. The kettle handle got loose after a week. Shipping was slow. "
    "Overall the kettle boils water well and the handle is the only problem."
)


def test_extractive_summary_keeps_order_and_budget(spark):
    df = spark.createDataFrame([(1, TEXT), (2, None)], "review_id bigint, summary string")
    rows = summaries.summarize_extractive(df, max_tokens=20).collect()
    assert [r.review_id for r in rows] == [1]
    row = rows[0]
    assert row.n_tokens <= 20 and len(row.summary.split()) == row.n_tokens
    sentences = [s.strip() for s in TEXT.replace(". ", ".|").split("|")]
    kept = [s for s in sentences if s in row.summary]
    assert kept and row.summary == " ".join(kept)


def test_long_first_sentence_is_cut(spark):
    long = " ".join(["word"] * 300) + "."
    df = spark.createDataFrame([(1, long)], "review_id bigint, summary string")
    row = summaries.summarize_extractive(df).first()
    assert row.n_tokens == 200


def test_model_path_runs_batches(spark):
    # A stand-in model made up for the test: it echoes the first three words.
    def make_predict_fn():
        import numpy as np

        def predict(texts, max_output_length=200):
            return np.array([" ".join(t.split()[1:4])[:max_output_length] for t in texts])

        return predict

    df = spark.createDataFrame([(1, "Great kettle boils fast"), (2, None)], "review_id bigint, summary string")
    rows = summaries.summarize_with_model(df, make_predict_fn).collect()
    assert [(r.review_id, r.summary) for r in rows] == [(1, "Great kettle boils")]
