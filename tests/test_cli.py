import gzip
import os
import tempfile

from conftest import folder
from revlens.__main__ import main
from revlens.plans.store import ReviewStore

# A made-up dump record for the test.
RECORD = (
    "product/productId: B000000001\nproduct/title: Steel Kettle: 2 Litre\nreview/helpfulness: 3/4\n"
    "review/score: 1.0\nreview/summary: Loose handle\nreview/text: The plastic handle broke in a week.\n\n"
)


def test_ingest_from_gzip_files_then_phrases(spark, capsys):
    d = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{d}/dumps")
    with gzip.open(f"{d}/dumps/Home_&_Kitchen.txt.gz", "wb") as f:
        f.write((RECORD * 3).encode("utf-8"))
    with open(f"{d}/links.txt", "w") as f:
        f.write("http://example.invalid/dumps/Home_&_Kitchen.txt.gz\n")
    snap = folder("sf0.001")
    main(["ingest", "--store", f"{d}/store", "--snapshot", snap, "--manifest", f"{d}/links.txt", "--dumps", f"{d}/dumps"])
    assert "reviews appended: 3" in capsys.readouterr().out
    main(["phrases", "--store", f"{d}/store", "--snapshot", snap])
    store = ReviewStore(spark, f"{d}/store", base=snap)
    new = store.reviews().filter("file_name = 'Home_&_Kitchen.txt.gz'").collect()
    with_phrases = {r.review_id for r in store.appended("review_metrics").collect()}
    assert len(new) == 3 and all(r.processed == (r.review_id in with_phrases) for r in new)
    assert "key-phrase payloads appended" in capsys.readouterr().out
