import pandas as pd
import pytest

from conftest import folder
from revlens.operators.records import fold_records, project_reviews, render_records, split_rejects
from revlens.operators.sequence import running_count


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_records_do_not_depend_on_block_size(spark, scale):
    lines = spark.read.parquet(f"{folder(scale)}/dump_lines.parquet")
    small, large = ({(r.file_name, r.record_no): dict(r.fields) for r in fold_records(lines, block_size=n).collect()} for n in (7, 1 << 16))
    assert small == large and len(small) > 100


def test_hand_written_cases(spark):
    # Made-up dump lines for the test, covering the format's edge cases.
    rows = [
        ("a.txt.gz", 1, "k: a: b\r"), ("a.txt.gz", 2, "x:abc"), ("a.txt.gz", 3, "e:"),
        ("a.txt.gz", 4, "k: second"), ("a.txt.gz", 5, "\r"), ("a.txt.gz", 6, ""), ("a.txt.gz", 7, "  \t"),
        ("a.txt.gz", 8, "p: 1"), ("a.txt.gz", 9, "junk line"), ("a.txt.gz", 10, "q: 2"),
    ]
    got = {r.record_no: dict(r.fields) for r in fold_records(lines_df(spark, rows), block_size=4).collect()}
    assert got == {1: {"k": "second", "x": "bc", "e": ""}, 2: {"p": "1"}, 3: {"q": "2"}}


def test_lines_without_a_number_are_left_out_but_counted(spark):
    # Made-up dump lines for the test.
    rows = [("a.txt.gz", None, "x: 1"), ("a.txt.gz", 1, "k: 1"), ("a.txt.gz", 2, ""), ("a.txt.gz", 5, "k: 2"), (None, 1, "k: 3")]
    got = {(r.file_name, r.record_no): dict(r.fields) for r in fold_records(lines_df(spark, rows), block_size=4).collect()}
    assert got == {("a.txt.gz", 2): {"k": "1"}, ("a.txt.gz", 3): {"k": "2"}}


def test_lines_are_shuffled_once_for_numbers_and_totals(spark):
    records = fold_records(spark.read.parquet(f"{folder('sf0.001')}/dump_lines.parquet"))
    records.collect()
    plan = records._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan


def test_render_then_parse_round_trip(spark):
    records = fold_records(spark.read.parquet(f"{folder('odd')}/dump_lines.parquet"))
    again = fold_records(render_records(records))
    as_dict = lambda df: {(r.file_name, r.record_no): dict(r.fields) for r in df.collect()}
    assert as_dict(again) == as_dict(records)


def test_rejects_and_projection(spark):
    # Made-up records: one loads, one lacks its body, one has a word for a score, one has no product.
    base = {"product/productId": "B000000001", "product/title": "Steel Kettle: 2 Litre", "review/helpfulness": "3/4",
            "review/score": "1.0", "review/summary": "Loose handle", "review/text": "The plastic handle broke in a week."}
    no_text = {k: v for k, v in base.items() if k != "review/text"}
    bad_score = dict(base, **{"review/score": "five"})
    no_product = {k: v for k, v in base.items() if k != "product/productId"}
    recs = spark.createDataFrame(
        [("Home_&_Kitchen.txt.gz", i + 1, f) for i, f in enumerate([base, no_text, bad_score, no_product])],
        "file_name string, record_no bigint, fields map<string,string>",
    )
    valid, rejects = split_rejects(recs)
    assert [r.record_no for r in valid.collect()] == [1]
    assert sorted(r.record_no for r in rejects.collect()) == [2, 3]
    row = project_reviews(recs).filter("record_no = 1").first()
    assert row.category == "Home_&_Kitchen" and row.helpfulness == 0.75 and row.rating == 1.0
    assert row.summary == "Loose handle The plastic handle broke in a week."
    assert project_reviews(recs).count() == 3


def test_running_count_small_blocks(spark):
    pdf = pd.DataFrame({"g": ["a"] * 50 + ["b"] * 30, "o": list(range(50)) + list(range(100, 130))})
    pdf["f"] = (pdf["o"] % 3 == 0)
    df = spark.createDataFrame(pdf)
    from pyspark.sql import functions as F

    got = running_count(df, ["g"], "o", F.col("f"), "n", block_size=7).toPandas().sort_values(["g", "o"])
    expected = pdf.sort_values(["g", "o"]).groupby("g")["f"].cumsum().to_numpy()
    assert list(got["n"]) == list(expected)
