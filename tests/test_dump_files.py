import gzip
import os
import tempfile

import pandas as pd

from revlens.operators.records import fold_records
from revlens.sources.dumps import read_dump_lines, read_manifest

# Made-up dump records for the test, in the dump's key: value format.
RECORDS = [
    {"product/productId": "B000000001", "product/title": "Steel Kettle: 2 Litre", "review/helpfulness": "3/4",
     "review/score": "1.0", "review/summary": "Loose handle", "review/text": "The plastic handle broke in a week."},
    {"product/productId": "0000000002", "product/title": "A Novel", "review/helpfulness": "0/0",
     "review/score": "5.0", "review/summary": "Great", "review/text": "Could not stop reading."},
]


def write_dump(path, records, newline="\n", final_blank=True, compress=True):
    blocks = [newline.join(f"{k}: {v}" for k, v in r.items()) for r in records]
    text = (newline + newline).join(blocks) + (newline + newline if final_blank else "")
    data = text.encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_gzip_and_plain_dumps_read_in_order(spark):
    d = tempfile.mkdtemp(prefix="run-")
    write_dump(os.path.join(d, "Home_&_Kitchen.txt.gz"), RECORDS * 3)
    write_dump(os.path.join(d, "Books.txt.gz"), RECORDS, newline="\r\n", final_blank=False)
    write_dump(os.path.join(d, "Toys.txt"), RECORDS * 2, compress=False)
    lines = read_dump_lines(spark, d)
    pdf = lines.toPandas()
    for name, group in pdf.groupby("file_name"):
        assert sorted(group["line_no"]) == list(range(1, len(group) + 1))
    records = {(r.file_name, r.record_no): dict(r.fields) for r in fold_records(lines).collect()}
    assert [records[k] for k in sorted(records)] == RECORDS + RECORDS * 3 + RECORDS * 2
    assert records[("Books.txt.gz", 2)] == RECORDS[1]
    assert len([k for k in records if k[0] == "Home_&_Kitchen.txt.gz"]) == 6


def test_manifest_lines(spark):
    d = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(d, "links.txt")
    with open(path, "w") as f:
        f.write("http://h/a/Books.txt.gz\nhttp://h/a/Toys.txt.gz \n")
    assert [r.url for r in read_manifest(spark, path).collect()] == ["http://h/a/Books.txt.gz", "http://h/a/Toys.txt.gz "]


def test_plain_dump_split_across_tasks(spark):
    d = tempfile.mkdtemp(prefix="run-")
    write_dump(os.path.join(d, "Garden.txt"), RECORDS * 400, compress=False)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_dump_lines(spark, d)
        pdf = lines.toPandas()
        assert spark.read.text(d).rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(pdf["line_no"]) == list(range(1, len(pdf) + 1))
    records = fold_records(spark.createDataFrame(pdf)).collect()
    assert len(records) == 800 and all(dict(r.fields) in RECORDS for r in records)
