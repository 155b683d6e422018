"""Web archives: round trips, plain files of other tools, filters that reach the reader, and records stored once."""

import gzip

import pytest

from vigil.llm.warc import WarcReader, packed, page_records, read_warc, register_warc
from vigil.streaming.scratch import fresh_dir

DATE = "2024-05-01T00:00:00Z"


@pytest.fixture(scope="module")
def pages(spark):
    register_warc(spark)
    rows = [(1, "http://a.example/1", "<p>same ½</p>"), (2, None, ""), (3, "http://a.example/\r\nx: y", "<p>same ½</p>"), (4, "u", None), (5, "u", "x" * 300_000), (5, "u", "x" * 300_000), (None, "u", "lost"), (6, "u", "WARC/1.1\r\n\r\n")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def test_round_trip_stores_equal_payloads_once(spark, pages):
    folder = fresh_dir(spark, "archive")
    page_records(pages, DATE).write.format("warc").mode("append").save(folder)
    rows = sorted((r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], None if r["payload"] is None else bytes(r["payload"]).decode()) for r in spark.read.format("warc").load(folder).collect())
    name = "<urn:page:{}>".format
    big = (name(5), "response", None, 300_000, "x" * 300_000)
    assert rows == [
        (name(1), "revisit", name(3), 14, None), (name(2), "revisit", name(4), 0, None), (name(3), "response", None, 14, "<p>same ½</p>"),
        (name(4), "response", None, 0, ""), big, big, (name(6), "response", None, 12, "WARC/1.1\r\n\r\n"),
    ]
    large = page_records(pages, DATE, least_bytes=1)
    assert {r["record_id"] for r in large.where("record_type = 'revisit'").collect()} == {name(1)}
    assert spark.read.format("warc").load(folder).where("target_uri like 'http://a.example/ x%'").count() == 1


def test_filters_are_tested_before_payloads_are_read(spark, pages):
    """A damaged payload goes unnoticed as long as the filter or the schema makes no use of it."""
    folder = fresh_dir(spark, "archive")
    page_records(pages.where("page_id in (1, 6)"), DATE).coalesce(1).write.format("warc").mode("append").save(folder)
    [path] = WarcReader(folder, [], 1 << 20, {}).partitions()[0].paths
    local = path.removeprefix("file:")
    with open(local, "rb") as file:
        data = gzip.decompress(file.read())
    with open(local.removesuffix(".gz"), "wb") as file:  # the same records unpacked, one of them damaged on purpose
        file.write(data.replace(b"same", b"sane"))
    wanted = read_warc(spark, local.removesuffix(".gz"), record_id="<urn:page:6>", record_type=["response", "resource"])
    assert [bytes(r["payload"]) for r in wanted.collect()] == [b"WARC/1.1\r\n\r\n"]
    assert wanted.where("payload_bytes = 0").count() == 0 and wanted.count() == 1
    records = spark.read.format("warc").load(local.removesuffix(".gz"))
    assert read_warc(spark, local.removesuffix(".gz"), "record_id string").count() == 2
    with pytest.raises(Exception, match="does not match its digest"):
        records.collect()


def test_reads_files_of_other_tools(spark, tmp_path):
    """Records packed without their length, headers over two lines, and a record that is no HTTP response."""
    register_warc(spark)
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: one\r\n two\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record) * 3 + packed(record))
    (tmp_path / "b.warc").write_bytes(record)
    (tmp_path / "notes.txt").write_text("no archive")
    rows = spark.read.format("warc").option("partitionBytes", 1).load(str(tmp_path)).collect()
    assert [(r["record_type"], r["headers"]["x-note"], bytes(r["payload"]), r["record_id"]) for r in rows] == [("warcinfo", "one two", b"hello", None)] * 5


def test_one_read_serves_queries_with_other_filters(spark, pages):
    folder = fresh_dir(spark, "archive")
    page_records(pages, DATE).write.format("warc").mode("append").save(folder)
    for records, rows in ((read_warc(spark, folder), 7), (read_warc(spark, folder, record_type="response"), 5)):
        assert records.where("record_id = '<urn:page:6>'").count() == 1
        assert records.where("record_id = '<urn:page:3>'").count() == 1
        assert records.count() == rows
    with pytest.raises(ValueError):
        read_warc(spark, folder, payload="x")


def test_no_pages_make_an_empty_archive(spark, pages):
    folder = fresh_dir(spark, "archive")
    page_records(pages.limit(0), DATE).write.format("warc").mode("append").save(folder)
    assert spark.read.format("warc").load(folder).count() == 0
