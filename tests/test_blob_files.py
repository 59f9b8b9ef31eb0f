"""A folder of files stands for the same blobs as a table; the files are made up."""

import os
from urllib.parse import quote

from twinflow.operators import attachments as A
from twinflow.sources.files import read_blob_files

BLOBS = {("ticket", "77"): b"xy", ("ticket", "a b+c%d"): b"z", ("issue", "https://tracker.test/content/5?x=1&y=é"): b"\x00\xff" * 50}


def test_files_equal_the_table(spark, scratch):
    for (side, key), content in BLOBS.items():
        os.makedirs(f"{scratch}/{side}", exist_ok=True)
        with open(f"{scratch}/{side}/{quote(key, safe='')}", "wb") as f:
            f.write(content)
    open(f"{scratch}/ticket/78", "wb").close()  # without bytes: passed over
    blobs = read_blob_files(spark, scratch)
    assert {(r.side, r.blob_key): bytes(r.content) for r in blobs.collect()} == BLOBS
    refs = spark.createDataFrame([(1, i, side, key) for i, (side, key) in enumerate([*BLOBS, ("ticket", "78")])],
                                 "seq long, pos int, side string, blob_key string")
    got = {(r.side, r.blob_key): (r.found, r.size) for r in A.load_sizes(refs, blobs).collect()}
    assert got == {k: (True, len(v)) for k, v in BLOBS.items()} | {("ticket", "78"): (False, None)}
