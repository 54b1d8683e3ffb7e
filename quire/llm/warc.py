"""WARC archives of pages, in which each payload is stored once.

Records whose payload has been seen before become revisits: only headers, with a
reference to the record that holds the payload. To find them, small headers (id,
digest) are shuffled by digest; the pages then meet the first record of their
digest. Archives are written and read by Spark's text source, gzip-compressed, so
they can lie in any store that Spark reaches, and a record never has to share
memory with more than its own payload.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = "WARC/1.1\r\n"
_RECORD_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAME = "urn:page:"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a UTF-8 text in upper-case base 32, as WARC digests are written."""
    digest = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0")
                        for i in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest ``id`` with the same payload, where that is another row.

    ``pages`` has ``id``, ``payload`` and ``digest``. Payloads under
    ``least_bytes`` are never resolved. Rows that repeat an id are all originals.
    """
    size = F.octet_length("payload")
    first = pages.where(size >= least_bytes).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("count")).where("count > 1")
    other = (size >= least_bytes) & (F.col("first") != F.coalesce("id", F.col("first") - 1))
    return (pages.join(first.select("digest", "first"), "digest", "left")
            .withColumn("refers_to", F.when(other, F.col("first"))).drop("first"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0,
                   written_at: datetime | None = None) -> None:
    """Write one record per page to new archives in ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id becomes a response, the others revisits. A null payload counts as
    empty, a null URL leaves out its header, and white space or control characters
    in a URL are written as ``%20``. Ids are whole numbers; rows without one refer
    to others but are not referred to. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = with_revisits(rows.withColumn("digest", payload_digest(F.col("payload"))), least_bytes)
    date = (written_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, "").otherwise(F.concat(F.lit(_HTTP), "payload"))

    def header(name: str, *value: Column) -> Column:
        """The header line, or nothing if a part of its value is null."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n")), F.lit(""))

    def name(key: str) -> Column:
        return F.concat(F.lit(f"<{_NAME}"), F.col(key).cast("string"), F.lit(">"))

    record = F.concat(
        F.lit(_VERSION),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.coalesce(name("id"), F.lit(f"<{_NAME}>"))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        header("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        header("WARC-Refers-To", name("refers_to")),
        header("WARC-Profile", F.when(revisit, _PROFILE)),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)
    (rows.select(record).write.option("lineSep", _RECORD_END).option("compression", "gzip")
     .text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``.

    Returns ``id``, ``record_type``, ``url``, ``digest``, ``refers_to`` and
    ``payload``, which is null for revisits.
    """
    # Compressed files are not split, so a record's parts reach one task in order.
    parts = spark.read.option("lineSep", _VERSION).text(path)
    end = _RECORD_END.encode()

    def number(value: str | None) -> int | None:
        digits = (value or "").strip("<>").removeprefix(_NAME)
        return int(digits) if digits else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for part in batch.column(0).cast(pa.binary()).to_pylist():
                # A payload may hold the words that begin a record; its length tells.
                held.append(part)
                head, _, _ = held[0].partition(end)
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if line)
                if not fields:
                    held.clear()
                    continue
                start, size = len(head) + len(end), int(fields["Content-Length"])
                if sum(map(len, held)) + len(_VERSION) * (len(held) - 1) < start + size:
                    continue
                block = _VERSION.encode().join(held)[start:start + size]
                held.clear()
                answer = fields["WARC-Type"] == "response"
                values = (number(fields["WARC-Record-ID"]), fields["WARC-Type"],
                          fields.get("WARC-Target-URI"),
                          fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                          number(fields.get("WARC-Refers-To")),
                          block.partition(end)[2].decode() if answer else None)
                for column, value in zip(columns, values):
                    column.append(value)
            types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["id", "record_type", "url", "digest", "refers_to", "payload"])

    return parts.mapInArrow(parse, "id long, record_type string, url string, digest string, "
                                   "refers_to long, payload string")
