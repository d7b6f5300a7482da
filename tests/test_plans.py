"""Plan checks: filters reach the Parquet scan, and Python runs only where a model is fitted."""

import re

import pytest

from conftest import folder
from revlens.plans import ingest, reporting, text_analysis

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        reporting.top_reviewed_products,
        reporting.category_review_stats,
        reporting.rating_histogram,
        reporting.helpful_negative_reviews,
        reporting.product_tf_idf,
        text_analysis.chunk_noun_phrases,
        ingest.parse_dump_records,
    ],
)
def test_no_python_in_plan(spark, fn):
    plan = plan_of(fn(spark, folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(reporting.reviews_of_products(spark, folder("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*(EqualTo|In)\(product_id", plan)
    assert "ReadSchema: struct<review_id:bigint,product_id:string,helpfulness:double,rating:double,summary:string>" in plan
