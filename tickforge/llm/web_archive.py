"""WARC archives in which a payload is stored once.

Pages become WARC records.  Only the headers (id, digest, length) are shuffled by
payload digest; there the page with the largest id is found for every digest.
That page is written as a ``response`` with its payload, all others with the same
payload as ``revisit`` records that refer to it and carry no payload.

Archives are written by Spark's text writer, whose line separator is the end of a
WARC record, so a retried task never leaves half a file in place, and compressed.  They
are read back file by file, record by record, by the lengths in their headers.  The number
of records in a file follows from the longest page, so that no file is too large for that.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.session import new_work_dir
from tickforge.sources.tables import read_table

CRLF = "\r\n"
RECORD_END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
URN = "urn:page:"
#: Records in one archive file at most, and bytes of their payloads, unless a single page has more.
FILE_RECORDS, FILE_BYTES = 2000, 256 << 20
READ_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
               "refers_to long")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base32: every 5 hex digits (20 bits) are 4 letters."""
    digest = F.sha1(data)
    groups = F.transform(F.sequence(F.lit(1), F.lit(36), F.lit(5)),
                         lambda i: F.conv(F.substr(digest, i, F.lit(5)), 16, 10).cast("int"))
    letters = F.transform(groups, lambda n: F.concat(*(
        F.substr(F.lit(BASE32), F.shiftright(n, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0))))
    return F.array_join(letters, "")


def _fields(*pairs: tuple[str, Column]) -> Column:
    """Header lines; one whose value is null is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit("")) for name, value in pairs))


def archive_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """WARC records (column ``value``) of rows with ``page_id``, ``url`` and ``html``.

    A null html is an empty payload, a null url leaves out the target header.
    Payloads below ``min_bytes`` are always responses.  Rows that share the largest
    page id of a payload are all responses.  Rows with one page id and different
    payloads or urls are records of their own.  A row without a page id is a response
    without a record id.  Further columns are ignored.
    """
    body = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), body.alias("html"),
                       base32_sha1(body).alias("digest"))
    headers = own.select("page_id", "url", "digest", F.octet_length("html").alias("size"))
    firsts = headers.groupBy("digest").agg(F.max("page_id").alias("original"))
    resolved = headers.join(firsts, "digest").withColumn(
        "revisit", F.coalesce(F.col("page_id") != F.col("original"), F.lit(False)) & (F.col("size") >= min_bytes))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("size").cast("string"), F.lit(RECORD_END))
    kind = F.when(F.col("revisit"), "revisit").otherwise("response")
    block = F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("size"))
    urn = lambda c: F.concat(F.lit(f"<{URN}"), F.col(c).cast("string"), F.lit(">"))
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat(F.lit(f"WARC/1.1{CRLF}"), _fields(
        ("WARC-Type", kind), ("WARC-Record-ID", urn("page_id")), ("WARC-Date", now),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(F.col("revisit"), urn("original"))),
        ("WARC-Profile", F.when(F.col("revisit"), F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", block.cast("string"))), F.lit(CRLF), http)
    ready = resolved.select("page_id", "url", "digest", "revisit", head.alias("head"))
    revisits = ready.where("revisit").select(F.col("head").alias("value"))
    heads = ready.where("not revisit").drop("revisit").dropDuplicates(["page_id", "url", "digest"])
    same = F.expr("o.digest = h.digest and o.page_id <=> h.page_id and o.url <=> h.url")
    responses = own.alias("o").join(heads.alias("h"), same).select(F.concat("head", "html").alias("value"))
    return responses.unionByName(revisits)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write the records of ``pages`` as compressed WARC files below ``path``, which must not exist yet."""
    longest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 0
    records = max(1, min(FILE_RECORDS, FILE_BYTES // (longest + 1)))
    (archive_records(pages, min_bytes).write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", records).text(path))


def parse_archive(data: bytes) -> Iterator[tuple]:
    """Rows of ``READ_SCHEMA`` from one archive, payloads measured and hashed anew."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split(CRLF)[1:] if line)
        at = end + int(fields["Content-Length"])
        block = data[end:at]
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["WARC-Type"] == "revisit"
        page = lambda name: int(fields[name].strip("<>").removeprefix(URN)) if name in fields else None
        size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
        digest = (fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                  else base64.b32encode(hashlib.sha1(payload).digest()).decode())
        yield (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"],
               page("WARC-Refers-To"))
        at += len(RECORD_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in READ_SCHEMA.split(", ")]
        for batch in batches:
            for data in batch["content"]:
                out = pd.DataFrame(parse_archive(gzip.decompress(data)), columns=names)
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(rows, READ_SCHEMA)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all stored pages and list the records as read back from the archives."""
    path = new_work_dir(spark, "warc")
    write_archives(read_table(spark, base, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
