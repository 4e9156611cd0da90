"""Web archives: write pages as WARC records and read such archives back.

Records are written by Spark's text writer and read by its text reader, split at
the version line that opens each record, so archives can lie in any store that
Spark reaches and a file is never held in memory.  Long payloads, and payloads
that contain the version line themselves, are cut into segment records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from reelrec.llm.stored import new_folder, stored

VERSION = "WARC/1.1\r\n"
#: Well below the length of ordinary long pages.
SEGMENT_BYTES = 1 << 14
CHUNK_BYTES = 1 << 16
#: Payloads of at least this many bytes are stored once and revisited afterwards.
REVISIT_BYTES = 100


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP's chunked transfer framing."""
    parts = []
    for at in range(0, len(payload), size):
        piece = payload[at : at + size]
        parts += [b"%x\r\n" % len(piece), piece, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            return None
        parts.append(body[end + 2 : at])
        at += 2
    return None


def segments(block: bytes, size: int = SEGMENT_BYTES) -> list[bytes]:
    """``block`` in pieces of at most ``size`` bytes, none of which contains the version line.

    A line ending follows each piece in the archive, so none may end in the rest of that line either.
    """
    mark, out, at = VERSION.encode(), [], 0
    while True:
        end = min(at + size, len(block))
        found = block.find(mark, at, end)
        if found >= 0:
            end = found + 1
        elif block.endswith(mark[:-2], at, end):
            end -= 1
        out.append(block[at:end])
        at = end
        if at >= len(block):
            return out


@F.pandas_udf(ArrayType(BinaryType()))
def _response_segments(payloads: Iterator[pd.Series]) -> Iterator[pd.Series]:
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    for batch in payloads:
        yield batch.map(lambda p: segments(head + chunked(bytes(p))))


@F.pandas_udf(BinaryType())
def _payload(blocks: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The decoded payload of HTTP response blocks; null if the framing is broken."""

    def decode(block: bytes | None) -> bytes | None:
        if block is None:
            return None
        head, _, body = bytes(block).partition(b"\r\n\r\n")
        return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body

    for batch in blocks:
        yield batch.map(decode)


@F.pandas_udf(BinaryType())
def _joined(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in parts:
        yield batch.map(lambda p: b"".join(bytes(x) for x in p))


def _record_id(page: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.substring(digest, 1, 16), F.lit(">"))


def write_archive(pages: DataFrame, path: str, id_col: str, html_col: str) -> None:
    """Write one record per row of ``pages`` to gzipped archives in the new folder ``path``.

    Of the rows with equal payloads of at least ``REVISIT_BYTES``, the one with
    the smallest id is a response and the others are revisits that name it (a
    null id sorts last; rows repeating the smallest id are responses too).  A
    null payload is empty.  Other columns are not read.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    originals = stored(
        rows.where(F.col("bytes") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and original is not null")
        .select(F.col("digest").alias("o_digest"), "original"),
        "originals",
    )
    rows = rows.join(originals, F.col("digest") == F.col("o_digest"), "left")
    revisits = ~F.col("page").eqNullSafe(F.col("original")) & F.col("original").isNotNull()
    block = F.when(
        revisits,
        F.array(F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n")).cast("binary")),
    ).otherwise(_response_segments(F.when(revisits, F.lit(b"")).otherwise(F.col("payload"))))
    cut = rows.select("page", "digest", F.when(revisits, F.col("original")).alias("original"), block.alias("blocks")).select(
        "page", "digest", "original", F.size("blocks").alias("n"), F.aggregate("blocks", F.lit(0).cast("long"), lambda a, b: a + F.octet_length(b)).alias("total"), F.posexplode("blocks").alias("at", "block")
    )
    own = _record_id(F.col("page"), F.col("digest"))
    first = F.col("at") == 0
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit(VERSION),
        line("WARC-Type", F.when(~first, F.lit("continuation")).when(F.col("original").isNotNull(), F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.when(first, own).otherwise(F.concat(F.expr("'<urn:segment:'"), F.col("at").cast("string"), F.lit(":"), F.substring(own, 2, 1 << 30)))),
        line("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        line("WARC-Target-URI", F.concat(F.lit("urn:page:"), F.coalesce(F.col("page").cast("string"), F.lit("")))),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        F.when(first, line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))).otherwise(F.lit("")),
        F.when(F.col("original").isNotNull(), line("WARC-Refers-To", _record_id(F.col("original"), F.col("digest")))).otherwise(F.lit("")),
        F.when(F.col("n") > 1, line("WARC-Segment-Number", (F.col("at") + 1).cast("string"))).otherwise(F.lit("")),
        F.when(~first, line("WARC-Segment-Origin-ID", own)).otherwise(F.lit("")),
        F.when((F.col("n") > 1) & (F.col("at") == F.col("n") - 1), line("WARC-Segment-Total-Length", F.col("total").cast("string"))).otherwise(F.lit("")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(header.cast("binary"), F.col("block")).cast("string")
    cut.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of the archives in ``path``.

    Columns: record_id, record_type, target_uri, refers_to, payload_digest,
    http_length (the length a revisit states) and payload (binary; null for
    revisits, and where segments are missing, lengths disagree or the chunked
    framing is broken).  Segments are put together by their origin's id.
    Records repeated as a whole are returned as often as they occur.
    """
    raw = spark.read.option("lineSep", VERSION).text(path).where(F.octet_length("value") > 0)
    head = F.concat(F.lit("\r\n"), F.substring_index("value", "\r\n\r\n", 1), F.lit("\r\n"))
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))
    length = F.try_to_number(field("Content-Length"), F.lit("9999999999999")).cast("int")
    records = (
        raw.withColumn("head", head)
        .select(
            field("WARC-Record-ID").alias("record_id"),
            F.lower(field("WARC-Type")).alias("record_type"),
            field("WARC-Target-URI").alias("target_uri"),
            field("WARC-Refers-To").alias("refers_to"),
            field("WARC-Payload-Digest").alias("payload_digest"),
            field("WARC-Segment-Origin-ID").alias("origin_id"),
            F.try_to_number(field("WARC-Segment-Number"), F.lit("999999999")).cast("int").alias("segment"),
            F.try_to_number(field("WARC-Segment-Total-Length"), F.lit("9999999999999")).cast("long").alias("total"),
            length.alias("length"),
            F.substring(F.col("value").cast("binary"), F.octet_length("head") + 1, length).alias("block"),
        )
        .where("record_type in ('response', 'revisit', 'continuation')")
        .withColumn("block", F.when(F.octet_length("block") == F.col("length"), F.col("block")))
    )
    names = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
    whole = records.where("segment is null").select(*names, "block")
    parts = (
        records.where("segment is not null")
        .groupBy(F.coalesce("origin_id", "record_id").alias("origin"), "segment")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("total").alias("total"),
            F.max("block").alias("block"),
            *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in names),
        )
        .groupBy("origin")
        .agg(
            F.min("copies").alias("copies"),
            F.max("total").alias("total"),
            F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
            *(F.max(c).alias(c) for c in names),
        )
        .where("record_id is not null")
    )
    complete = (F.element_at("parts.segment", -1) == F.size("parts")) & ~F.exists("parts.block", lambda b: b.isNull())
    joined = (
        parts.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .withColumn("block", _joined(F.when(complete, F.col("parts.block")).otherwise(F.array().cast("array<binary>"))))
        .select(*names, F.when(complete & (F.octet_length("block") == F.col("total")), F.col("block")).alias("block"))
    )
    response = F.col("record_type") == "response"
    stated = F.regexp_extract(F.when(~response, F.col("block")).cast("string"), r"(?i)\r\nContent-Length:[ \t]*([0-9]+)", 1)
    return whole.unionByName(joined).select(
        *names,
        F.try_to_number(F.nullif(stated, F.lit("")), F.lit("9999999999999")).cast("long").alias("http_length"),
        _payload(F.when(response, F.col("block"))).alias("payload"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every stored page, read the archives back and report each record's payload."""
    path = new_folder(spark, "archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path, "page_id", "html")
    page = lambda c: F.expr(f"try_cast(regexp_extract({c}, 'urn:page:(-?[0-9]+)', 1) as bigint)")
    return read_archive(spark, path).select(
        page("target_uri").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "http_length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
