import random
import tempfile
import tracemalloc
from collections import defaultdict
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest

from brute import is_number, records_of
from conftest import folder
from revlens.sources.tables import read_table
from revlens.streaming.ingest_stream import LINE_SCHEMA
from revlens.streaming.rating_trends import OTHER, PRODUCT, RATING, SECONDS, SEPARATOR, assemble, rating_trends, stream_rating_trends


def expected_trends(lines):
    months = defaultdict(list)
    for (name, _), fields in records_of(lines).items():
        score, seconds = fields.get("review/score", ""), fields.get("review/time", "")
        if "product/productId" in fields and is_number(score) and seconds.lstrip("+-").isdecimal():
            written = datetime.fromtimestamp(int(seconds), timezone.utc).date().replace(day=1)
            months[name.split(".")[0].lower(), written].append(float(score))
    return {key: (len(ratings), pytest.approx(sum(ratings) / len(ratings))) for key, ratings in months.items()}


def found_trends(report):
    rows = report.collect()
    found = {(r.category, r.month): (r.num_reviews, r.mean_rating) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trends_over_all_lines(spark, scale):
    assert found_trends(stream_rating_trends(spark, folder(scale))) == expected_trends(read_table(spark, folder(scale), "dump_lines"))


def test_arrivals_in_pieces_and_restarts(spark):
    # Pieces end anywhere, some come before their turn, and each call restarts both streams.
    lines = read_table(spark, folder("sf0.001"), "dump_lines")
    rows = sorted(tuple(r) for r in lines.select("file_name", "line_no", "line").collect())
    rng = random.Random(1)
    cuts = sorted(rng.sample(range(len(rows)), 40))
    pieces = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)], strict=True)]
    rng.shuffle(pieces)
    arriving, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for i in range(3):
        part = [row for piece in pieces[i::3] for row in piece]
        spark.createDataFrame(part, LINE_SCHEMA).coalesce(2).write.mode("append").parquet(arriving)
        report = rating_trends(spark, arriving, work, max_files_per_trigger=1)
    assert found_trends(report) == expected_trends(lines)
    # Nothing new arrived, so nothing changes.
    assert found_trends(rating_trends(spark, arriving, work)) == expected_trends(lines)


class KeptState:
    exists = False

    def update(self, value):
        self.get, self.exists = value, True


def test_long_files_take_little_memory_per_line():
    # Made-up records of five lines, in blocks that arrive out of turn.
    records, block = 100_000, 10_000
    field = np.tile([PRODUCT, RATING, SECONDS, OTHER, SEPARATOR], records)
    number = np.arange(1, len(field) + 1)
    value = np.select([field == PRODUCT, field == RATING, field == SECONDS], [1.0, number % 5 + 1.0, number * 1.0], np.nan)
    lines = pd.DataFrame({"line_no": number, "field": field, "value": value})
    starts = random.Random(2).sample(range(0, len(lines), block), len(lines) // block)
    state, n, seconds = KeptState(), 0, 0
    tracemalloc.start()
    for changes in assemble(("a.txt.gz",), (lines[start : start + block] for start in starts), state):
        n += changes["n"].sum()
        seconds += (changes["seconds"] * changes["n"]).sum()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (n, seconds) == (records, number[field == SECONDS].sum())
    assert state.get == (len(lines) + 1, b"", b"")
    assert peak < 80 * len(lines)
