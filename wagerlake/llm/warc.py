"""Web pages as WARC archives: write, index, and read back any selection of records.

Each task writes one archive in the shared folder, every record a gzip member
of its own, and returns an index row per record: file, offset, length, URL and
payload digest. Readers start from the index: they sort the rows they want by
file and offset, and fetch neighbouring records with one read.

Pages with equal payloads of some length are stored once: the one with the
largest id is a ``response``, the others are ``revisit`` records that refer to
it and hold the HTTP headers only.

Defined results: a null payload counts as empty; a null URL leaves out the
WARC-Target-URI header; rows that repeat the id of a response are responses too;
a null id revisits like any other, unless all ids of the payload are null.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.llm import files

#: Rows of one payload are spread over this many join keys, since one page may be copied very often.
SALTS = 32

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "file string, offset long, length long, url string, digest string"
RECORD = "page_id long, record_type string, url string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def record(page_id: str | None, url: str | None, payload: bytes, digest: str, original: str | None, date: str) -> bytes:
    """One WARC record, uncompressed. ``original`` is the id of the response that a revisit refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = original is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {date}", *([f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}"] if url is not None else []),
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        *([f"WARC-Refers-To: {_name(original)}", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _name(page_id: str | None) -> str:
    return f"<urn:x-page:{page_id or ''}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:x-page:").rstrip(">")
    return int(number) if number else None


def parse(data: bytes) -> tuple:
    """The columns of ``RECORD`` from a record's bytes; an error if the payload doesn't match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return (_page(fields["WARC-Record-ID"]), kind, fields.get("WARC-Target-URI"), size, digest,
            _page(fields.get("WARC-Refers-To")), payload if kind == "response" else None)


def with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``id``, ``url``, ``payload`` and ``digest`` with ``original``: the largest id among the pages with the
    same payload of at least ``least_bytes``, where that is another page."""
    pages = pages.withColumn("digest", F.sha1("payload"))
    repeated = (pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
                .select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = pages.withColumn("salt", F.pmod(F.xxhash64("id", "url"), F.lit(SALTS)).cast("int"))
    return (salted.join(repeated, ["digest", "salt"], "left").drop("salt")
            .withColumn("original", F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original"))))


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for every row; returns the stored index."""
    files.hold_batches(pages.sparkSession)
    folder = files.new_folder(pages.sparkSession, "warc")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        address = out = None
        offset = 0
        for batch in batches:
            if out is None:
                address, out = files.create(folder, ".warc.gz")
            found = []
            for row in batch.itertuples(index=False):
                data = gzip.compress(record(row.id, row.url, bytes(row.payload), row.digest, row.original, date), 4, mtime=0)
                out.write(data)
                found.append((address, offset, len(data), row.url, row.digest))
                offset += len(data)
            yield pd.DataFrame(found, columns=["file", "offset", "length", "url", "digest"])
        if out is not None:
            out.close()

    # ids as text, since pandas would turn whole numbers beside a null into floats
    decided = with_originals(rows, least_bytes).select(
        F.col("id").cast("string"), "url", "payload", "digest", F.col("original").cast("string"))
    return files.staged(decided.mapInPandas(write, INDEX), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index``, or any selection of its rows, names."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for address, rows in batch.groupby("file", sort=False):
                ranges = [(int(at), int(n)) for at, n in zip(rows["offset"], rows["length"])]
                yield pd.DataFrame([parse(gzip.decompress(x)) for x in files.read_ranges(address, ranges)],
                                   columns=[c.split()[0] for c in RECORD.split(", ")], dtype=object)

    return files.by_place(index.select("file", "offset", "length")).mapInPandas(read, RECORD)


files.ship(__name__)
