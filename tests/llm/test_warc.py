import gzip
import os

from reelrec.llm.warc import SEGMENT_BYTES, VERSION, archive_pages, chunked, read_archive, segments, unchunked, write_archive


def test_framing_round_trips():
    for payload in (b"", b"x", b"ab\r\n0\r\n\r\n" * 50, os.urandom(1000)):
        assert unchunked(chunked(payload, 7)) == payload
        assert b"".join(segments(payload, 9)) == payload
    assert unchunked(b"5\r\nabc") is None and unchunked(b"zz\r\n") is None
    marked = (VERSION * 3).encode()
    assert b"".join(segments(marked)) == marked and not any(VERSION.encode() in s for s in segments(marked))


def test_pages_come_back(spark, scratch):
    long = "é" * 1_500_000
    rows = [(1, "x" * 99), (2, "x" * 99), (3, "y" * 100), (4, "y" * 100), (5, None), (6, ""), (7, f"a{VERSION}b\r\n\r\n" * 20), (8, long), (9, long), (10, "y" * 100), (None, "y" * 100), (8, long)]
    spark.createDataFrame([(i, h, "clash") for i, h in rows], "page_id long, html string, payload string").write.parquet(f"{scratch}/pages.parquet")
    got = {(r.page_id, r.payload_bytes): (r.record_type, r.refers_to) for r in archive_pages(spark, scratch).collect()}
    assert got == {
        (1, 99): ("response", None), (2, 99): ("response", None), (3, 100): ("response", None), (4, 100): ("revisit", 3),
        (5, 0): ("response", None), (6, 0): ("response", None), (7, 20 * (len(VERSION) + 6)): ("response", None),
        (8, 3_000_000): ("response", None), (9, 3_000_000): ("revisit", 8), (10, 100): ("revisit", 3), (None, 100): ("revisit", 3),
    }
    assert archive_pages(spark, scratch).count() == len(rows)


def test_missing_segment_gives_no_payload(spark, scratch):
    write_archive(spark.createDataFrame([(1, "z" * (SEGMENT_BYTES * 5 // 2))], "id long, html string").coalesce(1), f"{scratch}/a", "id", "html")
    (name,) = [n for n in os.listdir(f"{scratch}/a") if n.endswith(".gz")]
    with gzip.open(f"{scratch}/a/{name}") as f:
        records = f.read().split(VERSION.encode())[1:]
    assert len(records) == 3
    os.mkdir(f"{scratch}/b")
    with open(f"{scratch}/b/cut.warc", "wb") as f:
        f.write(VERSION.encode() + VERSION.encode().join([records[0], records[2]]))
    assert [r.payload for r in read_archive(spark, f"{scratch}/b").collect()] == [None]


def test_ordinary_long_pages_are_segmented(spark, scratch):
    page = "<p>a long page</p>" * 3000
    write_archive(spark.createDataFrame([(1, page), (2, "short")], "id long, html string"), f"{scratch}/a", "id", "html")
    kinds = spark.read.text(f"{scratch}/a").where("value like 'WARC-Type: %'").groupBy("value").count().collect()
    assert {r.value.strip(): r["count"] for r in kinds} == {"WARC-Type: response": 2, "WARC-Type: continuation": 3}
    assert sorted(len(r.payload) for r in read_archive(spark, f"{scratch}/a").collect()) == [5, len(page)]


def test_text_that_completes_a_version_line(spark, scratch):
    """A line ending follows each segment: at any shift, none may end in the text before it."""
    rows = [(i, "x" * i + "WARC/1.1" * 5000) for i in range(8)]
    write_archive(spark.createDataFrame(rows, "id long, html string"), f"{scratch}/a", "id", "html")
    assert sorted(bytes(r.payload).decode() for r in read_archive(spark, f"{scratch}/a").collect()) == sorted(h for _, h in rows)


def test_no_pages(spark, scratch):
    write_archive(spark.createDataFrame([], "id long, html string"), f"{scratch}/a", "id", "html")
    assert read_archive(spark, f"{scratch}/a").isEmpty()
