"""Results must not depend on how many tasks the work is spread over."""

import pytest

from conftest import folder
from revlens.operators import keywords
from revlens.operators.records import fold_records
from revlens.plans import reporting, text_analysis


def as_set(df):
    return {repr(sorted(r.asDict(recursive=True).items())) for r in df.collect()}


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: fold_records(s.read.parquet(f"{d}/dump_lines.parquet"), block_size=128),
        lambda s, d: keywords.score_keywords(s.read.parquet(f"{d}/reviews.parquet")),
        lambda s, d: text_analysis.chunk_noun_phrases(s, d),
        lambda s, d: reporting.product_vocabulary(s, d),
        lambda s, d: reporting.top_products_by_category(s, d),
    ],
)
def test_same_result_for_any_partition_count(spark, build):
    d = folder("sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = as_set(build(spark, d))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = as_set(build(spark, d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert few == many and few
