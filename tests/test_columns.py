"""Column functions on small inputs made up for the test."""

import pytest
from pyspark.sql import functions as F

from revlens.functions import columns as C


@pytest.mark.parametrize(
    "votes, expected",
    [("3/4", 0.75), ("5/4", 1.25), ("1/2/9", 0.5), ("0/0", 0.0), ("3/0", 0.0), ("7", 0.0), ("1.5/2", 0.0), ("", 0.0),
     ("n/a", 0.0), (None, 0.0)],
)
def test_helpfulness_ratio(spark, votes, expected):
    df = spark.createDataFrame([(votes,)], "v string")
    assert df.select(C.helpfulness_ratio("v")).first()[0] == pytest.approx(expected)


def test_review_text_cuts_characters_not_bytes(spark):
    df = spark.createDataFrame([("a", "é" * 600)], "h string, b string")
    out = df.select(C.review_text("h", "b").alias("s")).first()["s"]
    assert len(out) == 511 and out.startswith("a é")


def test_review_text_needs_both_parts(spark):
    df = spark.createDataFrame([("a", None)], "h string, b string")
    assert df.select(C.review_text("h", "b")).first()[0] is None


def test_category_and_file_name(spark):
    df = spark.createDataFrame([(" http://h/d/Toys_&_Games.s000a0.txt.gz \r",)], "url string")
    row = df.select(C.file_name_of("url").alias("f")).select("f", C.category_of("f").alias("c")).first()
    assert row["f"] == "Toys_&_Games.s000a0.txt.gz" and row["c"] == "Toys_&_Games"


@pytest.mark.parametrize("score, expected", [("1.0", 1.0), ("5", 5.0), ("five", None), ("N/A", None), ("", None)])
def test_rating_of(spark, score, expected):
    df = spark.createDataFrame([(score,)], "s string")
    assert df.select(C.rating_of("s")).first()[0] == expected


def test_payload_round_trip(spark):
    df = spark.createDataFrame([(1,)], "x int").select(
        F.array(F.struct(F.lit("plastic handle").alias("phrase"), F.lit(0.41).alias("score"), F.lit("0").alias("sentence"))).alias("p")
    )
    js = df.select(C.phrases_json("p").alias("j"))
    back = js.select(C.parse_phrases("j").alias("p")).first()["p"]
    assert back[0]["phrase"] == "plastic handle" and back[0]["sentence"] == "0"
