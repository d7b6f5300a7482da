"""Classifiers on held-out texts, fingerprints, and pages. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from revlens.llm import language, quality, spotsigs, toxicity, wrappers

WORDS = {
    "en": "the house and garden with many green trees near water where people walk".split(),
    "de": "das haus und der garten mit vielen grünen bäumen am wasser wo leute gehen".split(),
}


def sentence(rng, lang, n=30):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n)).capitalize() + "."


def labelled(spark, rows, column):
    return spark.createDataFrame(rows, f"doc_id long, {column} int")


def test_language_of_held_out_texts(spark, corpus):
    rng = random.Random(1)
    texts = spark.createDataFrame([(sentence(rng, lang), lang) for lang in WORDS for _ in range(20)], "text string, lang string")
    profiles = language.fit_profiles(texts)
    docs = corpus([(1, sentence(rng, "en"), "x"), (2, sentence(rng, "de"), "x"), (3, "12 !", "x"), (4, None, "x")])
    found = {r.id: r.lang_pred for r in language.identify_language(docs, profiles).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert {r.lang_pred for r in language.identify_language(docs, {}).collect()} == {"und"}


def test_letter_sequences_do_not_depend_on_blocks(monkeypatch):
    text = "Some text, cut in blocks of any size. " * 20
    whole = language.letter_sequences(text)
    monkeypatch.setattr(language, "BLOCK", 7)
    assert all((a == b).all() for a, b in zip(whole, language.letter_sequences(text), strict=True))


def test_quality_without_bad_examples(spark, corpus):
    rng = random.Random(2)
    junk = ["spam " * 60, "### $$$ " * 20, "A | B | C | D | " * 10]
    rows = [(i, rng.choice(junk) if i % 5 == 0 else sentence(rng, "en", rng.randint(20, 60)), "x") for i in range(600)]
    labels = labelled(spark, [(i, 1) for i, _, _ in rows[:300] if i % 5], "quality")
    docs = corpus(rows)
    scores = {r.id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    right = [(scores[i] >= quality.GOOD_SCORE) == bool(i % 5) for i in range(300, 600)]
    assert sum(right) / len(right) > 0.95
    assert quality.fit_quality(corpus([]), labels) is None


def test_folding_finds_hidden_words():
    assert toxicity.folded("M0R0N, 1d10t! іdіоt 1,234").split() == ["moron", "idiot", "idiot"]


def test_toxicity_learns_new_words_and_spares_exceptions(spark, corpus):
    rng = random.Random(3)
    rows = [(i, sentence(rng, "de") + (" Blödwort hier." if i % 4 == 0 else ""), "x") for i in range(200)]
    docs = corpus(rows)
    model = toxicity.fit_toxicity(docs, labelled(spark, [(i, int(i % 4 == 0)) for i in range(200)], "toxic"))
    tests = corpus([(1, "Ein BLÖDWORT.", "x"), (2, "Put it in the trash can.", "x"), (3, None, "x"), (4, "You 1d10t", "x")])
    assert {r.doc_id for r in toxicity.drop_toxic(tests, model).collect()} == {2, 3}
    assert toxicity.drop_toxic(tests, model).columns == tests.columns


def test_fingerprints_follow_the_running_text(corpus):
    body = "The brown fox jumps over the lazy dog, and a red bird sings in the old tree by the river."
    docs = corpus([(1, body, "x"), (2, f"Home | News\n{body}", "x"), (3, "Menu News Sport", "x"), (4, None, "x")])
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", spotsigs.words_of(F.col("text")))
    signed = {r.doc_id: r.spots for r in text.select("doc_id", spotsigs.signatures(F.col("words"), F.col("text")).alias("spots")).collect()}
    assert signed[1] == signed[2] and len(signed[1]) > 4
    assert len(signed[3]) == 1 and signed[4] == []


def test_articles_of_hosts_with_and_without_article_elements(spark):
    def page(n):
        return (
            f"<html><body><nav><a href='/'>Home</a></nav><div class='post-{n}'><h1>Title {n} &amp; more</h1><p>All rights reserved.</p>"
            f"<section><p>Text <b>{n}</b>\n goes on<p>and ends.</section></div><div class='comments'><p>Nice {n}</p></div><!-- <p>x --><script>'<p>'</script>"
        )

    rows = [(n, f"http://a.example/{n}", page(n)) for n in range(8)]
    rows += [(20, None, "<article><h1>A</h1>b<br>c</article><footer>f</footer>"), (21, "http://b.example", None), (22, "http://b.example", "just text")]
    found = {r.page_id: r.text for r in wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3 & more\nText 3 goes on\nand ends."
    assert (found[20], found[21], found[22]) == ("A\nb c", "", "just text")


def test_articles_keep_what_stands_beside_their_largest_part(spark):
    def inner(n):
        return f"<h1>Title {n}</h1><p>Lead {n}</p><div class='content'><p>{f'Long text {n}. ' * 40}</p></div>"

    def whole(n):
        return f"Title {n}\nLead {n}\n{f'Long text {n}. ' * 40}".strip()

    rows = [(n, f"http://a.example/{n}", f"<body><div><p>Other {n}</p><article>{inner(n)}</article></div>") for n in range(6)]
    rows += [(n, f"http://b.example/{n}", f"<body><p>Our site</p><div>{inner(n)}</div><article>Teaser {n}</article>") for n in range(10, 16)]
    found = {r.page_id: r.text for r in wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: whole(n) for n in range(6)} | {n: f"{whole(n)}\nTeaser {n}" for n in range(10, 16)}


def test_headings_that_all_pages_share_stay_with_their_text(spark):
    def page(n):
        return (
            f"<article><h1>Dish {n}</h1><p>Rate this page.</p><h2>Ingredients</h2><ul><li>Salt {n}<li>Oil {n}</ul><table><tr><td>Time</td><td>{n} min</td></table>"
            f"<p>Steps:</p><p>Stir {n} times.</p><h2>About us</h2><p>We cook.</p></article>"
        )

    rows = [(n, f"http://a.example/{n}", page(n)) for n in range(8)]
    found = {r.page_id: r.text for r in wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: f"Dish {n}\nIngredients\nSalt {n}\nOil {n}\nTime\n{n} min\nSteps:\nStir {n} times." for n in range(8)}


def test_numbers_and_signs_are_no_language(spark, corpus):
    profiles = {"en": [1, 2], "fr": [3]}
    docs = corpus([(i, text, "s") for i, text in enumerate(["½ ²", "①②", "Ⅷ", "12 - 3", "", None])])
    assert {r.lang_pred for r in language.identify_language(docs, profiles).collect()} == {"und"}


def test_quality_does_not_depend_on_which_documents_have_labels(spark, corpus):
    # Made-up texts: half are sentences, half are junk. Labels name all, all but one, or few of them.
    rng = random.Random(8)
    words = ["river", "stone", "letter", "morning", "garden", "window", "story", "answer"]
    texts = []
    for i in range(400):
        plain = " ".join(rng.choice(words) for _ in range(40)).capitalize() + "."
        texts.append(plain if i % 2 else "".join(rng.choice("$#{}=0123456789 ") for _ in range(250)))
    docs = corpus([(i, text, "s") for i, text in enumerate(texts)])
    for named in (400, 399, 120):
        labels = spark.createDataFrame([(i, i % 2) for i in range(named)], "doc_id long, quality int")
        scores = {r.id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
        assert sum((scores[i] >= 0.7) == bool(i % 2) for i in range(400)) >= 390


def test_digits_fold_inside_words_only():
    # Mild insults written with digits, made up for the test.
    assert toxicity.folded("shi7 assh0l3").split() == ["shit", "asshoie"]
    assert toxicity.folded("in 2007, 37 of 70") == " in of "


def test_pages_are_read_whatever_their_outer_elements_are_called():
    story = "<h1>A day out</h1><p>We went to the river and stayed until the evening.</p>"
    wanted = "A day out\nWe went to the river and stayed until the evening."
    pages = [
        f"<body class='page right-sidebar'>{story}</body>",
        f"<html class='has-nav home'><body>{story}</body></html>",
        f"<html><head><meta charset='utf-8'><title>x</title><body>{story}",
        f"<html><head><title>x</title><div>{story}</div>",
        f"<body><form action='/'><nav>Home</nav><div>{story}</div><footer>Contact</footer></form></body>",
        f"<body><div class='with-sidebar'><header>Our site</header><main>{story}</main><div class='sidebar'>More</div></div></body>",
        f"<body><header>Our site</header><article><header><h1>A day out</h1></header>{story[18:]}</article></body>",
    ]
    assert [wrappers.main_text(page, None) for page in pages] == [wanted] * len(pages)


def test_asides_stay_out_whatever_their_length():
    comments = "<div class='comments'>" + "<article><p>I liked this very much indeed.</p></article>" * 20 + "</div>"
    page = f"<body><article><h1>Bread</h1><p>Flour <span class='share'>Send <span>it</span></span>and <b>water</b>.</p></article>{comments}</body>"
    assert wrappers.main_text(page, None) == "Bread\nFlour and water."
    assert wrappers.main_text("<form><p>Name</p><input></form><p>Text", None) == "Text"


def test_site_headers_go_on_hosts_of_any_size(spark):
    def page(n):
        return f"<body><header><p>Our site</p></header><div><h1>Title {n}</h1><p>Text {n} goes on.</p></div></body>"

    rows = [(n, f"http://{'a' if n else 'b'}.example/{n}", page(n), "old") for n in range(8)]
    found = wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert found.columns == ["page_id", "url", "html", "text"]
    assert {r.page_id: r.text for r in found.collect()} == {n: f"Title {n}\nText {n} goes on." for n in range(8)}
