import math

import numpy as np


def test_group_row_numbers_match_window(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from revlens.operators.sequence import group_row_numbers

    rng = random.Random(5)
    # One group holds most rows, as a skewed product would.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 20)}", rng.randint(1, 9), f"t{i}") for i in range(3000)]
    # Pass through a shuffle first, so row order inside tasks varies between runs.
    df = spark.createDataFrame(rows, "g string, c int, t string").repartition(11).groupBy("g", "t").agg(F.max("c").alias("c"))
    got = {(r.g, r.t): r.idx for r in group_row_numbers(df, "g", [F.desc("c"), F.asc("t")], "idx", partitions=7).collect()}
    w = Window.partitionBy("g").orderBy(F.desc("c"), F.asc("t"))
    want = {(r.g, r.t): r.idx for r in df.withColumn("idx", F.row_number().over(w) - 1).collect()}
    assert got == want


def test_vocabulary_and_tf_idf_match_brute_force(spark):
    import json

    import pandas as pd

    from conftest import folder
    from revlens.plans import reporting

    d = folder("odd")
    metrics = pd.read_parquet(f"{d}/review_metrics.parquet").drop_duplicates()
    reviews = pd.read_parquet(f"{d}/reviews.parquet")
    product_of = dict(zip(reviews.review_id, reviews.product_id))
    occ = []
    for rid, mtype, metric in metrics.itertuples(index=False):
        if mtype != "key_phrases" or rid not in product_of:
            continue
        try:
            entries = json.loads(metric)["phrases"]
        except Exception:
            continue
        occ += [(product_of[rid], rid, e["phrase"]) for e in entries if e.get("phrase") is not None]
    occ = pd.DataFrame(occ, columns=["product_id", "review_id", "term"])
    counts = occ.groupby(["product_id", "term"]).size().reset_index(name="count")
    counts = counts.sort_values(["product_id", "count", "term"], ascending=[True, False, True])
    counts["term_index"] = counts.groupby("product_id").cumcount()
    want = {(r.product_id, r.term): (r.count, r.term_index) for r in counts.itertuples()}
    got = {(r.product_id, r.term): (r["count"], r.term_index) for r in reporting.product_vocabulary(spark, d).collect()}
    assert got == want

    tf = occ.groupby(["product_id", "review_id", "term"]).size().reset_index(name="tf")
    df = tf.groupby(["product_id", "term"]).size().rename("df")
    m = reviews.groupby("product_id").size().rename("m")
    tf = tf.join(df, on=["product_id", "term"]).join(m, on="product_id")
    tf["weight"] = tf["tf"] * np.log((tf["m"] + 1) / (tf["df"] + 1))
    want_w = {(r.review_id, r.term): round(r.weight, 9) for r in tf.itertuples()}
    got_w = {(r.review_id, r.term): round(r.weight, 9) for r in reporting.product_tf_idf(spark, d).collect()}
    assert got_w == want_w
