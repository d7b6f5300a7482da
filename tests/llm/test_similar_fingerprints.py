"""The search for similar fingerprints against a comparison of all pairs."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from revlens.llm import spotsigs


def made_up_texts():
    """Families of texts with more and more words changed, of very different lengths, and odd rows."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for length in (12, 60, 61, 300):
        for _ in range(4):
            base = [rng.choice(["the", "of", "is"]) if i % 3 == 0 else rng.choice(words) for i in range(length)]
            texts.append(" ".join(base))
            for changes in (1, 2, 4, 8, 16):
                edited = list(base)
                for _ in range(changes):
                    edited[rng.randrange(length)] = rng.choice(words)
                texts.append(" ".join(edited[: length - changes // 4]))
            texts.append(" ".join(base))
    return [*texts, None, "", " ", "noanchor", "the", "the end of it"]


def test_every_similar_pair_is_found(spark, corpus):
    docs = corpus([(i, text, "web") for i, text in enumerate(made_up_texts())])
    members, links = spotsigs.similar_fingerprints(docs)
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", spotsigs.words_of(F.col("text")))
    spots = {r.doc_id: frozenset(r.spots) for r in text.select("doc_id", spotsigs.signatures(F.col("words"), F.col("text")).alias("spots")).collect()}
    marks = {r.id: r.mark for r in members.collect()}
    assert marks.keys() == spots.keys()
    assert all((marks[a] == marks[b]) == (spots[a] == spots[b]) for a, b in combinations(spots, 2))
    want = {
        frozenset((marks[a], marks[b]))
        for a, b in combinations(spots, 2)
        if spots[a] != spots[b] and len(spots[a] & spots[b]) >= 0.8 * len(spots[a] | spots[b])
    }
    got = [frozenset((r.a, r.b)) for r in links.collect()]
    assert len(want) > 15 and set(got) == want and len(got) == len(want)


def test_no_documents_and_repeated_ids(spark, corpus):
    members, links = spotsigs.similar_fingerprints(corpus([(1, "x", "web")]).limit(0))
    assert members.count() == links.count() == 0
    members, links = spotsigs.similar_fingerprints(corpus([(None, "the red cup", None), (1, "the red cup", "web"), (1, "a blue pan", "web")]))
    assert members.count() == 3 and members.select("mark").distinct().count() == 2 and links.count() == 0
