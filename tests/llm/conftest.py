import pytest


@pytest.fixture
def corpus(spark):
    """Builds a documents table from (doc_id, text, source) rows, with a column that clashes with working names."""

    def build(rows):
        full = [(i, t, "en", s, len(t or ""), "kept") for i, t, s in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, id string").repartition(3)

    return build
