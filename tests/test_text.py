from revlens.operators import text


def reviews(spark, *texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "review_id bigint, summary string")


def test_sentences_and_tokens(spark):
    df = reviews(spark, "It works (mostly). Buy it! Price 2.5 is ok", None, " ")
    sents = [(r.review_id, r.sentence_no, r.sentence) for r in text.sentences(df).orderBy("review_id", "sentence_no").collect()]
    assert sents == [(1, 0, "It works (mostly)."), (1, 1, "Buy it!"), (1, 2, "Price 2.5 is ok")]
    toks = [r.token for r in text.tokenize(text.sentences(df)).orderBy("sentence_no", "token_no").collect()]
    assert toks[:9] == ["It", "works", "(", "mostly", ")", ".", "Buy", "it", "!"]
    assert "2.5" in toks


def test_normalize_keeps_letters_of_any_script(spark):
    df = reviews(spark, "&quot;meh&quot; Café 良い 42 😀 Straße")
    toks = [r.token for r in text.normalize(df).orderBy("position").collect()]
    assert toks == ["quotmehquot", "café", "良い", "straße"]


def tagged(spark, words_tags):
    rows = [(1, i, w, w, w, t) for i, (w, t) in enumerate(words_tags)]
    return spark.createDataFrame(rows, "review_id bigint, position int, word string, token string, lemma string, pos string")


def chunks(spark, words_tags):
    return sorted((r.pattern, r.start, r.chunk) for r in text.chunk_phrases(tagged(spark, words_tags)).collect())


def test_chunks(spark):
    assert chunks(spark, [("great", "JJ"), ("battery", "NN"), ("life", "NN")]) == [
        ("jn", 0, "great battery"), ("nn", 1, "battery life")]
    assert chunks(spark, [("cheap", "JJ"), ("thin", "JJ"), ("case", "NN")]) == [("jn", 0, "cheap thin case")]
    assert chunks(spark, [("the", "DT"), ("case", "NN")]) == []
    assert chunks(spark, [("a", "NN"), ("b", "NN"), ("c", "NN"), ("d", "VB"), ("e", "JJ"), ("f", "NN"), ("g", "NN")]) == [
        ("jn", 4, "e f"), ("nn", 0, "a b c"), ("nn", 5, "f g")]


def test_chunks_of_tags_without_a_match(spark):
    assert chunks(spark, [("a", "NN"), ("b", None), ("c", "JJ"), ("d", "JJ"), ("e", "VB"), ("f", "NN"), ("g", "JJ")]) == []


def test_chunks_of_a_repeated_review_hold_its_words_twice(spark):
    twice = tagged(spark, [("the", "DT"), ("fox", "NN"), ("den", "NN")])
    got = [(r.pattern, r.start, r.chunk) for r in text.chunk_phrases(twice.union(twice)).collect()]
    assert got == [("nn", 1, "fox fox den den")]


def test_chunks_take_one_window_over_the_tokens(spark):
    plan = text.chunk_phrases(tagged(spark, [("big", "JJ"), ("fox", "NN")]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 1


def test_lookups_default_and_repeated_keys(spark):
    df = reviews(spark, "Batteries are great")
    # A made-up lemma table with a repeated key: the smallest lemma wins.
    lemmas = spark.createDataFrame([("batteries", "battery"), ("are", "be"), ("are", "zz")], "token string, lemma string")
    lexicon = spark.createDataFrame([("battery", "NN"), ("great", "JJ")], "token string, pos string")
    got = [(r.lemma, r.pos) for r in text.annotate(df, lemmas, lexicon).orderBy("position").collect()]
    assert got == [("battery", "NN"), ("be", "NN"), ("great", "JJ")]


def test_stop_words_keep_repeats(spark):
    rows = spark.createDataFrame([(1, 0, "the"), (1, 1, "box"), (1, 2, "box")], "review_id bigint, position int, lemma string")
    assert [r.lemma for r in text.remove_stop_words(rows).collect()] == ["box", "box"]


def test_pairs_in_order(spark):
    t = tagged(spark, [("b", "NN"), ("a", "JJ")])
    pairs = text.lemma_pos_pairs(t).first().pairs
    assert [(p.lemma, p.pos) for p in pairs] == [("b", "NN"), ("a", "JJ")]


def test_text_work_gets_more_tasks_with_more_text(spark, monkeypatch):
    reviews = spark.createDataFrame([(i, "Good sound. " * 10) for i in range(50)], "review_id bigint, summary string")
    least = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert text.by_review(reviews).rdd.getNumPartitions() == least
    monkeypatch.setattr(text, "TASK_CHARS", 100)
    assert text.by_review(reviews).rdd.getNumPartitions() == 60
    assert text.by_review(reviews.where("summary IS NULL")).rdd.getNumPartitions() == least


def test_chunks_of_whole_texts_equal_those_of_tagged_words(spark, monkeypatch):
    # Made-up texts with odd spaces, capitals and signs.
    texts = ["Great\u00a0sound, big  RED Fox\x0bden!", "ΟΔΟΣ big big.", None, " ", "big", "the big-bad fox 42 runs İn dens", "big 7 fox"]
    reviews = spark.createDataFrame([(i, f"p{i}", text) for i, text in enumerate(texts)], "review_id bigint, product_id string, summary string")
    lemmas = spark.createDataFrame([("dens", "den"), ("dens", "zen"), (None, "x")], "token string, lemma string")
    lexicon = spark.createDataFrame([("big", "JJ"), ("red", "JJ"), ("the", "DT"), ("runs", "VB")], "token string, pos string")
    carry = ("product_id",)
    tagged = text.chunk_phrases(text.annotate(reviews, lemmas, lexicon, carry=carry), carry=carry)
    expected = sorted(map(tuple, tagged.select("review_id", "product_id", "chunk").collect()))
    whole = text.chunks(reviews, lemmas, lexicon, carry)
    assert expected and sorted(map(tuple, whole.collect())) == expected
    assert "Window" not in whole._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(text, "MAX_DICTIONARY", 2)
    assert sorted(map(tuple, text.chunks(reviews, lemmas, lexicon, carry).collect())) == expected


def test_reviews_are_shuffled_once_as_phrases(spark):
    columns = "review_id bigint, product_id string, summary string"
    # Made-up reviews; one of them is stored twice, some have no phrase.
    reviews = spark.createDataFrame([(1, "p", "big fox, big fox den"), (2, "p", None), (3, "p", "big"), (4, "q", "fox den"), (4, "q", "fox den")], columns)
    lemmas = spark.createDataFrame([], "token string, lemma string")
    lexicon = spark.createDataFrame([("big", "JJ")], "token string, pos string")
    counts = text.chunks(reviews, lemmas, lexicon, ("product_id",)).groupBy("product_id", "review_id", "chunk").count()
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("ArrowEvalPython ") == 1
    assert plan.index("Exchange ") < plan.index("ArrowEvalPython ")
    assert sorted(map(tuple, counts.collect())) == [("p", 1, "big fox", 2), ("p", 1, "fox den", 1), ("q", 4, "fox den", 2)]
