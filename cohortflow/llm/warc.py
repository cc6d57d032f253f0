"""Deduplicated WARC archives: pages that repeat a payload become revisit records.

Headers alone are shuffled by payload digest to choose one original for each
payload; the others revisit it. Records are then written with fresh headers.

Spark's text writer writes the archives: every WARC record ends in the same
four bytes, which are its line separator. So archives can lie in any store that
Spark writes to. They are read back by the length in each record's header.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1000
FILE_BYTES = 24 << 20
MOST_FILES = 80_000  # beyond this, archives grow: to about 1.25 GB before compression for 100 TB of pages
RECORDS_AT_ONCE = 256  # records held in memory while reading


def resolve_revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``headers`` (``page_id``, ``payload_digest``, ``payload_bytes``) with ``refers_to``.

    Of records with equal payloads of ``min_bytes`` or more, the largest page id
    is the original and has NULL there; the others refer to it.
    """
    originals = (
        headers.filter(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
    )
    refers = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    return headers.join(originals, "payload_digest", "left").select("page_id", refers.alias("refers_to"))


def format_record(url: Column, payload: Column, page_id: Column, refers_to: Column, written: str) -> Column:
    """A WARC record without its closing line ends; a revisit has no payload."""
    revisit = refers_to.isNotNull()
    digest = F.sha1(payload.cast("binary"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(payload).cast("string"),
        F.lit(END),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(payload))
    record_id = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    # White space and control characters cannot stand in a header.
    target = F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), record_id(page_id)),
        F.lit(f"WARC-Date: {written}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.concat(F.lit("WARC-Refers-To: "), record_id(refers_to)),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)  # NULL lines are left out


def write_archives(
    pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES, file_bytes: int = FILE_BYTES, written: str | None = None
) -> None:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``) to gzipped archives under ``path``.

    NULL html is an empty payload, a NULL url leaves out its header. Page ids
    should be unique and not NULL. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    headers = pages.select(
        "page_id", F.sha1(payload.cast("binary")).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes")
    )
    size = headers.agg(F.sum(F.col("payload_bytes") + 600)).first()[0] or 0
    files = max(1, min(-(-size // file_bytes), MOST_FILES))
    written = written or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    # Dealt out like the pages, so that the join below moves no payload again.
    refers = resolve_revisits(headers, min_bytes).filter("refers_to IS NOT NULL").repartition(files, "page_id").distinct()
    (
        pages.select("page_id", "url", payload.alias("html"))
        .repartition(files, "page_id")
        .join(refers, "page_id", "left")
        .select(format_record(F.col("url"), F.col("html"), F.col("page_id"), F.col("refers_to"), written))
        .write.option("lineSep", END)
        .option("compression", "gzip")
        .text(path)
    )


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record, read one after the other."""
    while archive.readline():  # the version
        lines = iter(lambda: archive.readline().removesuffix(b"\r\n").decode(), "")
        header = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}
        yield header, archive.read(int(header["content-length"]))
        archive.read(len(END))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row a record: ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``refers_to``, ``html``.

    The digest is the header's, and checked against the payload where there is
    one. ``html`` is NULL for revisits; their originals have it.
    """
    page = lambda uri: int(re.fullmatch(r"<urn:page:(-?\d+)>", uri)[1]) if uri else None

    def frame(records: tuple[tuple[dict[str, str], bytes], ...]) -> pd.DataFrame:
        rows = []
        for header, block in records:
            kind, digest = header["warc-type"], header["warc-payload-digest"].removeprefix("sha1:")
            payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
            if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"damaged payload in {header['warc-record-id']}")
            html = None if payload is None else payload.decode()
            ids = page(header["warc-record-id"]), page(header.get("warc-refers-to"))
            rows.append((ids[0], header.get("warc-target-uri"), kind, digest, ids[1], html))
        columns = ["page_id", "url", "record_type", "payload_digest", "refers_to", "html"]
        return pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                for records in batched(parse_records(gzip.open(io.BytesIO(content))), RECORDS_AT_ONCE):
                    yield frame(records)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    schema = "page_id long, url string, record_type string, payload_digest string, refers_to long, html string"
    return files.mapInPandas(read, schema)
