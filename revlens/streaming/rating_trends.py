"""Review volume and mean rating per category and month, followed while dump lines arrive.

Two streams follow each other. The first puts records together: its state holds, per
file, the record that is still open and lines that came before their turn. It sends a
row for every record. The last record of a file may still grow, so it is sent at once
and taken back when more of it arrives. The second stream adds the rows up by the
month in which a review was written. Its state keeps all months, so a review that
arrives years late still counts, and taking a row back is adding its opposite.

Both streams keep their progress in Spark checkpoints, and the rows between them lie
in files that Spark commits once. A restart therefore neither loses nor repeats
a review.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from revlens.functions.columns import category_of, rating_of, strip_ascii
from revlens.operators.records import PRODUCT_ID, SCORE
from revlens.plans.store import ReviewStore, new_run_folder
from revlens.sources.tables import table_path
from revlens.streaming.ingest_stream import read_line_stream

TIME = "review/time"
SEPARATOR, PRODUCT, RATING, SECONDS, OTHER = range(5)
# What the state keeps of a line.
LINE = np.dtype([("line_no", "<i8"), ("field", "<i1"), ("value", "<f8")])
# Lines put together at a time, which takes several times the memory of the lines.
LINES_AT_ONCE = 100_000
CHANGES = "file_name string, seconds bigint, rating double, n bigint"
TRENDS = "category string, month date, num_reviews bigint, mean_rating double"


def field_values(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, field, value``: the few values of a record that the trends need.

    The text of a review is left out here, before lines are sent to their file's state.
    """
    text = strip_ascii("line")
    colon = F.instr(text, ":")
    key, value = F.substring(text, F.lit(1), colon - 1), F.substr(text, colon + 2)
    seconds = F.when(F.trim(value).rlike("^[+-]?[0-9]+$"), F.trim(value).try_cast("bigint"))
    known = F.when(colon == 0, SEPARATOR).when(key == PRODUCT_ID, PRODUCT).when(key == SCORE, RATING).when(key == TIME, SECONDS).otherwise(OTHER)
    number = F.when(key == PRODUCT_ID, 1.0).when(key == SCORE, rating_of(value)).when(key == TIME, seconds.cast("double"))
    return lines.select("file_name", "line_no", known.cast("int").alias("field"), F.when(colon > 0, number).alias("value"))


def counted_records(lines: np.ndarray) -> pd.DataFrame:
    """``seconds, rating`` of the records that count: with a product, a rating and a time.

    The last of repeated fields holds, also when it is not a number.
    """
    frame = pd.DataFrame({"record": np.cumsum(lines["field"] == SEPARATOR), "field": lines["field"], "value": lines["value"]})
    frame = frame[frame["field"].between(PRODUCT, SECONDS)].drop_duplicates(["record", "field"], keep="last")
    table = frame.pivot(index="record", columns="field", values="value").reindex(columns=[PRODUCT, RATING, SECONDS]).dropna()
    return pd.DataFrame({"seconds": table[SECONDS].astype("int64"), "rating": table[RATING]})


def in_order(lines: np.ndarray, following: int) -> np.ndarray:
    """Lines from number ``following`` on, sorted by number; the first of repeated lines holds."""
    numbers = lines["line_no"]
    if not (numbers[1:] > numbers[:-1]).all():
        lines = lines[np.argsort(numbers, kind="stable")]
        numbers = lines["line_no"]
        repeated = numbers[1:] == numbers[:-1]
        if repeated.any():
            lines = lines[np.r_[True, ~repeated]]
    return lines[np.searchsorted(lines["line_no"], following) :]


def still_open(lines: np.ndarray) -> np.ndarray:
    """The last line for each field, which is enough of an open record."""
    last = {int(field): i for i, field in enumerate(lines["field"]) if field != OTHER}
    return lines[sorted(last.values())]


def assemble(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in lines of one file; send records found, and take back what was sent of a record that grew.

    Lines are kept as plain numbers, and only ``LINES_AT_ONCE`` of them are put together at a time.
    """
    following, before, waiting = state.get if state.exists else (1, b"", b"")
    before, waiting = np.frombuffer(before, LINE), np.frombuffer(waiting, LINE)
    arrived = (frame[["line_no", "field", "value"]].to_records(index=False).astype(LINE) for frame in frames)
    lines = in_order(np.concatenate([waiting, *arrived]), following)
    ready = int(np.count_nonzero(lines["line_no"] == following + np.arange(len(lines))))

    def changes(records: np.ndarray, n: int) -> Iterator[pd.DataFrame]:
        counted = counted_records(records)
        if len(counted):
            yield counted.assign(file_name=key[0], n=n)[["file_name", "seconds", "rating", "n"]]

    opened = before
    for start in range(0, ready, LINES_AT_ONCE):
        whole = np.concatenate([opened, lines[start : min(start + LINES_AT_ONCE, ready)]])
        ends = np.flatnonzero(whole["field"] == SEPARATOR)
        ended = int(ends[-1]) + 1 if len(ends) else 0
        yield from changes(whole[:ended], 1)
        opened = still_open(whole[ended:])
    if ready:
        yield from changes(opened, 1)
        yield from changes(before, -1)
    state.update((int(following + ready), opened.tobytes(), lines[ready:].tobytes()))


def written_month(seconds: str) -> Column:
    """First day of the month of a Unix time, in UTC whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.col(seconds) / 86400).try_cast("int")), "month")


def follow_records(lines: DataFrame, folder: str) -> None:
    """Run the first stream until the available lines are used up."""
    changes = field_values(lines).groupBy("file_name").applyInPandasWithState(
        assemble, CHANGES, "following bigint, opened binary, waiting binary", "append", GroupStateTimeout.NoTimeout
    )
    writer = changes.writeStream.format("parquet").option("path", f"{folder}/changes").option("checkpointLocation", f"{folder}/_records")
    writer.trigger(availableNow=True).start().awaitTermination()


def follow_months(spark: SparkSession, folder: str) -> None:
    """Run the second stream until the available changes are added; every step writes the whole report."""
    changes = spark.readStream.schema(CHANGES).parquet(f"{folder}/changes")
    months = changes.groupBy(F.lower(category_of("file_name")).alias("category"), written_month("seconds").alias("month")).agg(
        F.sum("n").alias("num_reviews"), F.sum(F.col("rating") * F.col("n")).alias("ratings")
    )

    def report(step: DataFrame, number: int) -> None:
        kept = step.where("num_reviews > 0 AND month IS NOT NULL")
        trends = kept.select("category", "month", "num_reviews", (F.col("ratings") / F.col("num_reviews")).alias("mean_rating"))
        trends.coalesce(1).write.parquet(f"{folder}/trends/step-{number:012d}-{uuid4().hex}")

    writer = months.writeStream.outputMode("complete").foreachBatch(report).option("checkpointLocation", f"{folder}/_months")
    writer.trigger(availableNow=True).start().awaitTermination()


def rating_trends(spark: SparkSession, lines_path: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the lines that arrived since the last call with ``folder``; returns the report.

    ``category`` in lower case, ``month`` (its first day), ``num_reviews`` and
    ``mean_rating``. Records without a product id, a rating or a whole-number time are
    left out. How the lines are divided into arrivals does not change the report.
    """
    follow_records(read_line_stream(spark, lines_path, max_files_per_trigger), folder)
    follow_months(spark, folder)
    steps = ReviewStore(spark, folder).committed(f"{folder}/trends/step-*")
    return spark.read.schema(TRENDS).parquet(steps[-1]) if steps else spark.createDataFrame([], TRENDS)


def stream_rating_trends(spark: SparkSession, folder: str) -> DataFrame:
    """The report over all dump lines of a folder, read as a stream."""
    return rating_trends(spark, table_path(folder, "dump_lines"), new_run_folder(spark, "rating-trends"))
