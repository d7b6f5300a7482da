"""The moment at which a product's ratings changed most.

A break parts a product's records into earlier and later ones. Its strength is the
variation of the ratings that the two means explain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import rating_of
from revlens.operators.checkpoints import materialize
from revlens.operators.joins import broadcast_if_small
from revlens.operators.records import PRODUCT_ID, SCORE, field, with_product

# Fewest records on either side of a break.
MIN_RECORDS = 10
# Strengths this close to the largest count as equal.
TIE = 1e-9
DAY = 86_400


def timed_ratings(records: DataFrame) -> DataFrame:
    """``product_id, seconds, rating`` of the records with a product, a rating and a whole number as time."""
    time = F.trim(field("review/time"))
    seconds = F.when(time.rlike("^[+-]?[0-9]+$"), time.try_cast("bigint"))
    timed = with_product(records).select(field(PRODUCT_ID).alias("product_id"), seconds.alias("seconds"), rating_of(field(SCORE)).alias("rating"))
    return timed.where("seconds IS NOT NULL AND rating IS NOT NULL")


def find_rating_breaks(ratings: DataFrame, min_records: int = MIN_RECORDS) -> DataFrame:
    """The strongest break of each product that has one; of equal ones, the earliest.

    Takes ``product_id, seconds, rating`` rows. Counts and sums up to a moment are put together from
    those of earlier days and of the same day, so a product's records never meet in one task.
    """
    day = F.floor(F.col("seconds") / DAY).alias("day")
    sums = [F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")]
    moments = ratings.groupBy("product_id", day, "seconds").agg(*sums)
    days = ratings.groupBy("product_id", day).agg(*sums)
    product = Window.partitionBy("product_id")
    earlier_days = product.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "product_id", "day",
        F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("days_n"),
        F.coalesce(F.sum("total").over(earlier_days), F.lit(0.0)).alias("days_total"),
        F.sum("n").over(product).alias("all_n"),
        F.sum("total").over(product).alias("all_total"),
    )
    same_day = Window.partitionBy("product_id", "day").orderBy("seconds").rowsBetween(Window.unboundedPreceding, -1)
    before, after = F.col("num_before"), F.col("num_after")
    breaks = materialize(
        moments.withColumns({"day_n": F.coalesce(F.sum("n").over(same_day), F.lit(0)), "day_total": F.coalesce(F.sum("total").over(same_day), F.lit(0.0))})
        .join(days, ["product_id", "day"])
        .withColumns({"num_before": F.col("days_n") + F.col("day_n"), "total_before": F.col("days_total") + F.col("day_total")})
        .withColumn("num_after", F.col("all_n") - before)
        .where((before >= min_records) & (after >= min_records))
        .withColumns({"mean_before": F.col("total_before") / before, "mean_after": (F.col("all_total") - F.col("total_before")) / after})
        .withColumn("strength", before * after / (before + after) * F.pow(F.col("mean_after") - F.col("mean_before"), 2))
        .select("product_id", F.col("seconds").alias("break_time"), "num_before", "num_after", "mean_before", "mean_after", "strength")
    )
    strongest = breaks.groupBy("product_id").agg(F.max("strength").alias("largest"))
    near = breaks.join(broadcast_if_small(strongest), "product_id").where(F.col("strength") >= F.col("largest") - TIE)
    columns = [name for name in breaks.columns if name != "product_id"]
    return near.groupBy("product_id").agg(F.min(F.struct(*columns)).alias("first")).select("product_id", "first.*")
