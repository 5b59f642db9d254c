"""Web archives in ZIP packages, and exact vector search."""

import hashlib
import io
import math
import random
import struct
import tracemalloc
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import archive, nearest
from storepulse.session import work_dir

from . import plain


def test_archived_pages_come_back(spark):
    same, long = "<p>" + "x" * 200, "é" * 5000
    # the pages are made up for this test
    rows = [(5, "http://a/é b", same), (3, None, same), (9, "http://b", same), (1, "u", "short"), (2, "u", "short"),
            (4, "u\r\nX: 1", None), (6, "", ""), (7, "u", long), (None, "u", same)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r.page: r for r in archive.archive_and_read(df).collect()}
    assert set(got) == {r[0] for r in rows}
    for page, _, html in rows:
        body = (html or "").encode()
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        first = 3 if page in (5, 9) else None
        assert (r.record_type, r.refers_to) == ("revisit" if first else "response", first)
        assert r.payload == (None if first else bytearray(body))
    assert archive.archive_and_read(df.where("page_id < 0")).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_stored_members_of_plain_and_zip64_packages(wide):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("a", b"first", zipfile.ZIP_STORED)
        package.writestr("squeezed", b"no" * 50, zipfile.ZIP_DEFLATED)
        with package.open("b", "w", force_zip64=True) as member:
            member.write(b"second")
        package.comment = b"a note"
    raw = out.getvalue()
    if wide:  # the same directory with 64-bit fields for member a, and a ZIP64 end record
        end = raw.rindex(b"PK\x05\x06")
        size, at = struct.unpack_from("<II", raw, end + 12)
        entry = bytearray(raw[at:at + 46 + 1])
        struct.pack_into("<II", entry, 20, 0xFFFFFFFF, 0xFFFFFFFF)
        struct.pack_into("<H", entry, 30, 28)
        struct.pack_into("<I", entry, 42, 0xFFFFFFFF)
        directory = bytes(entry) + struct.pack("<HHQQQ", 1, 24, 5, 5, 0) + raw[at + 47:at + size]
        body = raw[:at] + directory
        record = struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, 3, 3, len(directory), at)
        locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, len(body), 1)
        raw = body + record + locator + struct.pack("<4sHHHHIIH", b"PK\x05\x06", 0, 0, 3, 3, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    file = io.BytesIO(raw)
    found = {name: archive.read_range(file, *where) for name, where in archive.stored_members(file, len(raw)).items()}
    assert found == {"a": b"first", "b": b"second"}


def test_nearest_vectors_equal_full_search(spark):
    rnd = random.Random(3)
    vectors = {i: [rnd.gauss(0, 0.2) for _ in range(8)] for i in range(300)}
    for i in range(100, 160):
        vectors[i] = vectors[7]  # many copies tie
    vectors[20] = [1e6] * 8
    odd = {400: None, 401: [], 402: [None] * 8, 403: [float("nan")] * 8, 404: [float("inf")] + [0.0] * 7}
    df = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<float>").repartition(4)
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    got = nearest.nearest_vectors(df, F.col("vec_id") % 20 == 0, k=5).collect()
    assert sorted(map(tuple, got)) == plain.nearest(whole, [i for i in sorted(whole) if i % 20 == 0], 5)
    few = df.where("vec_id in (0, 1, 2)")
    assert nearest.nearest_vectors(few, F.col("vec_id") % 20 == 0, k=5).count() == 2
    assert nearest.nearest_vectors(df.where("vec_id < 0"), F.lit(True)).count() == 0


def test_repeated_keys_are_one_vector(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 5.0]), (2, [3.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = nearest.nearest_vectors(df, F.col("vec_id") == 0, k=5).collect()
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 2, 64 * 192), (0, 2, 1, 64 * 128)]


def test_a_full_block_stays_within_bounded_memory():
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(size=(8192, 64)) * 64).astype(np.int64)
    ids = np.arange(8192)
    tracemalloc.start()
    q, v, score = nearest.search_block(vectors, ids, vectors, ids, 20)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 200 << 20 and len(q) == 20 * 8192
    for row in (0, 4000, 8191):
        exact = vectors @ vectors[row]
        wanted = [i for i in np.lexsort((ids, -exact)) if i != row][:20]
        mine = q == row
        assert sorted(zip(-score[mine], v[mine])) == [(-exact[i], i) for i in wanted]


def test_reading_tasks_follow_the_size_of_packages(spark):
    # made-up pages that hardly compress
    rnd = random.Random(8)
    rows = [(i, "u", rnd.randbytes(3000).hex()) for i in range(400)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    packages = archive.write_packages(archive.mark_revisits(df), work_dir(spark, "archives"))
    read = archive.read_packages(packages, task_bytes=50_000)
    size = packages.agg(F.sum("bytes")).first()[0]
    assert read.rdd.getNumPartitions() >= size / 50_000 > 20
    per_task = [r[1] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 400 and max(per_task) < 100
