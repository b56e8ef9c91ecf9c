"""WARC archives: writing pages as records and reading them back whole.

A payload longer than a segment is split into a first record and
continuation records, possibly in different archives. Reading groups the
segments by the id of the record they continue, orders them by segment number,
verifies the total length and takes off the chunked transfer framing.

Archives are written through Spark's text writer: a record ends with two
line breaks, which is the writer's line separator. So they get Spark's commit
protocol and any file system it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.operators.skew import join_one_per_key

#: Bytes of block per record; longer ones continue in further records.
SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 13
RECORDS_PER_FILE = 10_000
CRLF = b"\r\n"
_BATCH_ROWS = 128
#: Pages carry no time of capture; records need one.
NO_DATE = "1970-01-01T00:00:00Z"


def _base32(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def _record_id(name: str, segment: int = 1) -> str:
    return f"<urn:page:{name}>" if segment == 1 else f"<urn:page:{name}:{segment}>"


def _headed(fields: list[tuple[str, object]], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block


def _chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Take off chunked transfer framing; raises ``ValueError`` if it is broken."""
    parts, at = [], 0
    while True:
        line = body.index(CRLF, at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size
        if len(parts[-1]) != size or body[at : at + 2] != CRLF:
            raise ValueError("a chunk is cut off")
        at += 2


def _records(name: str, url: str, size: int, digest: str, refers_to: str | None, payload: bytes | None) -> Iterator[bytes]:
    """One page's records: a response in segments, or a revisit without its payload."""
    target = (url or "").encode("unicode_escape").decode("ascii").replace(" ", "%20")
    named = [
        ("WARC-Target-URI", target),
        ("WARC-Date", NO_DATE),
        ("WARC-Payload-Digest", f"sha1:{_base32(digest)}"),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    if refers_to is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % size
        yield _headed([("WARC-Type", "revisit"), ("WARC-Record-ID", _record_id(name)), ("WARC-Refers-To", _record_id(refers_to)), *named], block)
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + _chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    for n, part in enumerate(parts, 1):
        fields = [("WARC-Type", "response" if n == 1 else "continuation"), ("WARC-Record-ID", _record_id(name, n)), *named]
        if len(parts) > 1:
            fields.append(("WARC-Segment-Number", n))
        if n > 1:
            fields.append(("WARC-Segment-Origin-ID", _record_id(name)))
        if 1 < n == len(parts):
            fields.append(("WARC-Segment-Total-Length", len(block)))
        yield _headed(fields, part)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write every page to gzipped archives in the folder ``path``.

    Of pages with equal payloads, that with the largest id is a response and the others
    revisit it. A NULL payload is empty. Ids are whole numbers. Every row gets a record: where an
    id is repeated or missing, the record's id also names the payload, the address and the copy.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn(
        "digest", F.sha1("payload")
    )
    # Names and groups are settled on narrow rows; each distinct payload moves once, to its response.
    narrow = rows.select("id", "url", "digest", F.octet_length("payload").alias("size"))
    entries = narrow.groupBy("id", "url", "digest", "size").agg(F.count(F.lit(1)).alias("copies"))
    content = F.struct("digest", "url")
    plain = entries.where("id IS NOT NULL").groupBy("id").agg(F.max(content).alias("plain"))
    each = join_one_per_key(entries, plain, "id", how="left").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    is_plain = F.coalesce((F.col("copy") == 1) & content.eqNullSafe(F.col("plain")), F.lit(False))
    own = F.concat_ws(":", F.coalesce(F.col("id").cast("string"), F.lit("none")), F.lit("copy"), "digest", F.sha1(F.coalesce("url", F.lit(""))), F.col("url").isNull().cast("int"), "copy")
    named = each.select("id", "url", "digest", "size", F.when(is_plain, F.col("id").cast("string")).otherwise(own).alias("name"))
    kept = named.groupBy("digest").agg(F.max(F.struct("id", "name", "url", "size")).alias("kept"))
    revisits = join_one_per_key(named, kept.select("digest", F.col("kept.name").alias("refers_to")), "digest").where("name <> refers_to")
    payloads = rows.groupBy("digest").agg(F.first("payload").alias("payload"))
    responses = payloads.join(kept, "digest").select("kept.name", "kept.url", "kept.size", "digest", F.lit(None).cast("string").alias("refers_to"), "payload")
    records = responses.unionByName(revisits.select("name", "url", "size", "digest", "refers_to", F.lit(None).cast("binary").alias("payload")))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = ([value.as_py() for value in row] for batch in batches for row in zip(*batch.columns))
        return _batches(((record,) for page in pages for record in _records(*page)), pa.schema([("value", pa.binary())]))

    (
        records.mapInArrow(written, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def _parse(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of one archive in turn: named fields (lower case) and block."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:60]!r}")
        fields = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches small enough for long payloads."""
    while part := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


_FIELDS = {
    "record_id": "warc-record-id",
    "type": "warc-type",
    "uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "digest": "warc-payload-digest",
    "origin": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total": "warc-segment-total-length",
}


def read_records(spark: SparkSession, path: str, segmented: bool | None = None) -> DataFrame:
    """Every record of the archives in a folder, gzipped or not: named fields as text, and ``block``.

    ``segmented`` picks the records that are part of a longer one, or those that are whole.
    """
    schema = pa.schema([*((name, pa.string()) for name in _FIELDS), ("block", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for content in (content for batch in batches for content in batch.column(0)):
            raw = io.BytesIO(content.as_py())
            zipped = raw.getbuffer()[:2] == b"\x1f\x8b"
            for fields, block in _parse(gzip.GzipFile(fileobj=raw) if zipped else raw):
                if segmented in (None, _FIELDS["segment"] in fields):
                    yield (*map(fields.get, _FIELDS.values()), block)

    files = spark.read.format("binaryFile").load(path).select("content")
    columns = ", ".join(f"{name} string" for name in _FIELDS) + ", block binary"
    return files.mapInArrow(lambda batches: _batches(rows(batches), schema), columns)


def _payload(blocks: list[bytes], total: str | None) -> tuple[int | None, str | None, bytes | None]:
    """Length, digest and content of a response's payload; all None if a segment is missing or the framing broken."""
    block = b"".join(blocks)
    head, _, body = block.partition(CRLF * 2)
    fields = dict(line.lower().split(b": ", 1) for line in head.split(CRLF)[1:] if b": " in line)
    try:
        if total is not None and int(total) != len(block):
            raise ValueError("segments are missing")
        payload = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
    except ValueError:
        return None, None, None
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), payload


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits of the archives in a folder, reassembled from their segments.

    Returns ``record_id``, ``type``, ``uri``, ``refers_to``, ``payload_bytes``, ``payload_digest``
    (upper-case base32 SHA-1) and ``payload``. A revisit has the length and digest of the payload it
    refers to, and no payload. Where a segment is missing, the length of the parts is not the stated total,
    or the chunked framing is broken, all three are NULL.
    """
    whole = read_records(spark, path, segmented=False).withColumn("blocks", F.array("block"))
    parts = read_records(spark, path, segmented=True).withColumn("part", F.struct(F.col("segment").cast("int").alias("n"), "block"))
    first = lambda name: F.max(F.when(F.col("type") != "continuation", F.col(name))).alias(name)
    joined = parts.groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *map(first, ("type", "uri", "refers_to", "digest")),
        F.coalesce(F.max("total"), F.lit("-1")).alias("total"),  # only the last segment states it
        F.sort_array(F.collect_list("part"))["block"].alias("blocks"),
    )
    columns = ["record_id", "type", "uri", "refers_to", "digest", "total", "blocks"]

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for record_id, type_, uri, refers_to, digest, total, blocks in (
            [value.as_py() for value in row] for batch in batches for row in zip(*batch.columns)
        ):
            if type_ == "revisit":
                size = b"".join(blocks).lower().partition(b"content-length: ")[2].split(CRLF)[0]
                found = (int(size or 0), (digest or "").removeprefix("sha1:"), None)
            else:
                found = _payload(blocks, total)
            yield (record_id, type_, uri, refers_to, *found)

    schema = pa.schema(
        [*((name, pa.string()) for name in columns[:4]), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    rows = whole.select(columns).unionByName(joined.select(columns)).where("type IN ('response', 'revisit')")
    return rows.mapInArrow(
        lambda batches: _batches(opened(batches), schema),
        "record_id string, type string, uri string, refers_to string, payload_bytes long, payload_digest string, payload binary",
    )
