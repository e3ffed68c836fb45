"""Round trips of pages through archives."""

from __future__ import annotations

import hashlib
from functools import reduce

import pytest
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubops.llm import warc

DATE = "2024-01-31T00:00:00Z"


@pytest.fixture
def pages(spark):
    long = "<p>é</p>\r\n\r\n" * 200
    rows = [(1, "http://a/é?x=%20", long), (2, None, long), (9, "http://b/\r\nX: y", long), (9, "http://b/", long), (None, "u", long)]
    rows += [(3, "", None), (4, "x", ""), (5, "x", "same"), (6, "x", "same"), (7, "x", "z" * 3_000_000), (8, "y", "WARC/1.1\r\n\r\n")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)).repartition(3)


def test_round_trip(spark, pages, tmp_path):
    folder = f"{tmp_path}/archives"
    index = warc.write_archives(pages, folder, DATE)
    found = warc.read_archives(index, folder).collect()
    texts = [(r.page_id, r.html or "") for r in pages.collect()]
    name = lambda i: "" if i is None else str(i)
    revisits = {"1": "9", "2": "9", "": "9"}
    expected = [
        (name(i), len(t.encode()), hashlib.sha1(t.encode()).hexdigest(), "revisit" if name(i) in revisits else "response", revisits.get(name(i)))
        for i, t in texts
    ]
    rows = [(r.record, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    payloads = {r.record: bytes(r.payload) for r in found if r.payload is not None}
    assert payloads == {name(i): t.encode() for i, t in texts if name(i) not in revisits}
    assert {r.url for r in found if r.record == "1"} == {"http://a/%C3%A9?x=%20"}


def test_records_are_found_by_the_index(pages, tmp_path):
    folder = f"file:{tmp_path}/archives"
    for row in warc.write_archives(pages, folder, DATE).collect():
        assert warc.read_record(folder, row.file, row.frame, row.offset)["record"] == row.record


def test_any_program_reads_a_bundle(pages, tmp_path):
    folder = f"{tmp_path}/archives"
    rows = warc.write_archives(pages, folder, DATE).collect()
    total = 0
    for name in {r.file for r in rows}:
        with open(f"{folder}/{name}", "rb") as file:
            total += len(zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read())
    assert total == sum(r.length for r in rows)


def test_no_pages(pages, tmp_path):
    index = warc.write_archives(pages.limit(0), f"{tmp_path}/none", DATE)
    assert index.collect() == warc.read_archives(index, f"{tmp_path}/none").collect() == []


def test_bundles_are_read_in_as_many_tasks(spark, tmp_path):
    index = spark.range(40).selectExpr("concat('bundle-', id % 20) AS file")
    assert warc.read_archives(index, str(tmp_path)).rdd.getNumPartitions() == 20


def test_reading_spreads_when_bundles_equal_shuffle_partitions(spark, tmp_path):
    folder, number = f"{tmp_path}/archives", int(spark.conf.get("spark.sql.shuffle.partitions"))
    page = lambda i: spark.createDataFrame([(i, "http://a/", "text")], "page_id long, url string, html string")
    index = reduce(DataFrame.union, [warc.write_archives(page(i), folder, DATE) for i in range(number)])
    tasks = warc.read_archives(index, folder).select(F.spark_partition_id().alias("task"), "record").collect()
    assert len(tasks) == number and len({r.task for r in tasks}) > 1
