import tempfile

from conftest import folder
from revlens.plans.ingest import REVIEW_COLUMNS, ingest
from revlens.plans.store import ReviewStore
from revlens.sources.tables import Tables, table_path
from revlens.streaming.ingest_stream import LINE_SCHEMA, IngestStream, complete_until, read_line_stream, stream_ingest
from revlens.streaming.key_phrase_stream import stream_key_phrases


def test_stream_load_equals_batch_load(spark):
    d = folder("odd")
    t = Tables(spark, d)
    batch = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"), base=d)
    expected = sorted(tuple(r) for r in ingest(batch, t.dump_manifest, t.dump_lines).reviews.select(*REVIEW_COLUMNS).collect())
    streamed = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"), base=d)
    got = sorted(tuple(r) for r in stream_ingest(streamed, lambda: t.dump_manifest, table_path(d, "dump_lines")).collect())
    # Ids follow arrival: the same numbers, rising within each file, but a file's last record comes last.
    assert sorted(r[1:] for r in got) == sorted(r[1:] for r in expected)
    assert [r[0] for r in got] == [r[0] for r in expected]
    in_file = sorted((r[5], r[6], r[0]) for r in got)
    assert all(a[2] < b[2] for a, b in zip(in_file, in_file[1:]) if a[0] == b[0])


def test_restart_adds_nothing(spark):
    d = folder("sf0.001")
    t = Tables(spark, d)
    store = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"), base=d)
    first = stream_ingest(store, lambda: t.dump_manifest, table_path(d, "dump_lines")).count()
    job = IngestStream(store, lambda: t.dump_manifest)
    query = job.start(read_line_stream(spark, table_path(d, "dump_lines")), f"{store.root}/_checkpoints/ingest")
    query.awaitTermination()
    job.finish()
    assert store.appended("reviews").count() == first


# Made-up dump lines: three records, one of them with a repeated key.
DUMP = [
    "product/productId: B00AAAAAAA", "product/title: Mug", "review/helpfulness: 1/2", "review/score: 4.0", "review/summary: Old", "review/summary: Good",
    "review/text: Holds tea.", "", "product/productId: B00BBBBBBB", "product/title: Pan", "review/helpfulness: 0/0", "review/score: 2.0",
    "review/summary: Bad", "review/text: Sticks.", "", "", "product/productId: B00AAAAAAA", "product/title: Mug", "review/helpfulness: 2/2",
    "review/score: 5.0", "review/summary: Fine", "review/text: Still whole.",
]


def arrive(spark, folder, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_records_cut_between_arrivals_and_files_listed_late(spark):
    # Each file is cut at another line; its second piece comes first for every fifth file.
    numbered = list(enumerate(DUMP, 1))
    names = [f"Kitchen.c{cut:02d}.txt.gz" for cut in range(len(DUMP) + 1)]
    first, second = [], []
    for cut, name in enumerate(names):
        pieces = [(name, n, line) for n, line in numbered[:cut]], [(name, n, line) for n, line in numbered[cut:]]
        early, late = pieces[::-1] if cut % 5 == 4 else pieces
        first += early
        second += late
    store = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"))
    lines = tempfile.mkdtemp(prefix="run-")

    def manifest(listed):
        return lambda: spark.createDataFrame([(f"host/dir/{name}",) for name in listed], "url string")

    arrive(spark, lines, first)
    stream_ingest(store, manifest(names[:-3]), lines, last=False)
    arrive(spark, lines, second)
    got = stream_ingest(store, manifest(names), lines).collect()
    want = {(name, n, text) for name in names for n, text in ((1, "Good Holds tea."), (2, "Bad Sticks."), (3, "Fine Still whole."))}
    assert {(r.file_name, r.record_no, r.summary) for r in got} == want and len(got) == len(want)
    assert sorted(r.review_id for r in got) == list(range(min(r.review_id for r in got), min(r.review_id for r in got) + len(got)))
    assert store.rejects().count() == 0


def test_lines_complete_a_file_up_to_its_first_gap(spark):
    # Made-up files: numbers of the lines that are there, those of separators, and how many lines were loaded before.
    files = {
        "whole": (range(1, 11), (4, 9), None, 9),
        "gap in a block": ((1, 2, 4, 5), (2, 5), None, 2),
        "gap between blocks": ((1, 2, 3, 5, 6), (2, 6), None, 2),
        "starts late": ((2, 3, 4), (3,), None, None),
        "goes on": (range(8, 14), (8, 12), 7, 12),
        "goes on late": ((9, 10), (10,), 7, None),
        "sent again": (range(1, 8), (4, 7), 7, None),
        "copies": ((1, 1, 2, 2, 3, 3, 4, 4, 6), (3, 6), None, 3),
        "no separator": ((1, 2, 3), (), None, None),
        "without numbers": ((None, None, 1, 2), (2,), None, 2),
    }
    rows = [(name, n, "" if n in ends else "k: v") for name, (present, ends, _, _) in files.items() for n in present]
    done = [(name, before, 1) for name, (_, _, before, _) in files.items() if before]
    lines = spark.createDataFrame([*rows, ("whole", 11, None)], LINE_SCHEMA)
    until = complete_until(lines, spark.createDataFrame(done, "file_name string, done_lines bigint, done_records bigint"), block_size=4)
    assert {r.file_name: r.until for r in until.collect()} == {name: end for name, (_, _, _, end) in files.items() if end}


def test_arrived_lines_are_read_once_to_find_complete_records(spark):
    lines = spark.read.parquet(table_path(folder("sf0.001"), "dump_lines"))
    done = spark.createDataFrame([], "file_name string, done_lines bigint, done_records bigint")
    plan = complete_until(lines, done)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_key_phrase_stream(spark):
    d = folder("sf0.001")
    store = ReviewStore(spark, tempfile.mkdtemp(prefix="run-"), base=d)
    added = stream_key_phrases(store, table_path(d, "reviews"))
    assert added.count() > 0
    assert added.groupBy("review_id").count().filter("count > 1").count() == 0
