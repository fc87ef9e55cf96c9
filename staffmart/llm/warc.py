"""WARC archives: writing pages as records and assembling records to captures.

Every page becomes three records: the request, the response and metadata with
the page's id.  Request and metadata name the response in ``WARC-Concurrent-To``,
and assembly brings the records of a capture together by it, as one nested row.
Of pages with equal payloads only the one with the largest id is stored; the
others become revisit records that refer to it.

The archives are gzip files written by Spark's text writer: the blank lines that end
a record are its line separator.  A null payload counts as empty and a null
address is left out.  Rows that repeat a page id and a payload are one capture.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
RECORDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()),
    ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload", pa.binary()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
_SCHEMA = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
           "payload binary, payload_bytes bigint, payload_digest string")


def base32(digits: Column) -> Column:
    """A hexadecimal SHA-1 in base 32: five digits make four."""
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _record_id(kind: str, page_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws(" ", F.lit(kind), page_id.cast("string"), digest).cast("binary"))
    return F.concat(F.lit("urn:uuid:"), *(x for i, (at, n) in enumerate(((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))
                                          for x in ([F.lit("-")] if i else []) + [F.substring(h, at, n)]))


def _record(kind: Column | str, record_id: Column, block: Column, **headers: Column) -> Column:
    """A record with its header lines; headers that are null are left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
             F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">"))]
    lines += [F.concat(F.lit(name.replace("_", "-") + ": "), value) for name, value in headers.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, captured_at: str = "2000-01-01T00:00:00Z", min_bytes: int = 0,
                   records_per_file: int = 30_000) -> None:
    """Write the records of all pages below ``path``, which must not exist yet.

    Payloads shorter than ``min_bytes`` are stored every time.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20").alias("url"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("digest"))
    stored = (pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
              .where(F.col("size") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(stored, "digest", "left")
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    rows = rows.select("*", _record_id("response", F.col("page_id"), F.col("digest")).alias("own"), revisit.alias("revisit"))
    own, uri, date, revisit = F.col("own"), F.col("url"), F.lit(captured_at), F.col("revisit")
    response = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit(END), F.when(revisit, F.lit("")).otherwise(F.col("html")))
    link = F.concat(F.lit("<"), own, F.lit(">"))
    found = F.array(
        _record("request", _record_id("request", F.col("page_id"), F.col("digest")),
                F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1" + END)), WARC_Date=date,
                WARC_Target_URI=uri, WARC_Concurrent_To=link, Content_Type=F.lit("application/http; msgtype=request")),
        _record(F.when(revisit, "revisit").otherwise("response"), own, response, WARC_Date=date, WARC_Target_URI=uri,
                WARC_Payload_Digest=F.concat(F.lit("sha1:"), base32(F.col("digest"))),
                WARC_Refers_To=F.when(revisit, F.concat(F.lit("<"), _record_id("response", F.col("stored"),
                                                                              F.col("digest")), F.lit(">"))),
                WARC_Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                Content_Type=F.lit("application/http; msgtype=response")),
        _record("metadata", _record_id("metadata", F.col("page_id"), F.col("digest")),
                F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
                            F.when(revisit, F.concat(F.lit("same-as-page-id: "), F.col("stored").cast("string")))),
                WARC_Date=date, WARC_Target_URI=uri, WARC_Concurrent_To=link,
                Content_Type=F.lit("application/warc-fields")))
    (rows.select(F.explode(found).alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with names in lower case, and block of each record."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        fields = {}
        for line in data[start:end].decode(errors="replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4:at]


def gunzip(data: bytes) -> bytes:
    """All members of a gzip file."""
    out = []
    while data:
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out)


def _row(fields: dict[str, str], block: bytes) -> tuple:
    kind = fields.get("warc-type")
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") \
        else (b"", b"", block)
    size, digest = len(payload), None
    if kind == "revisit":  # the payload is elsewhere; its size and digest are given
        size = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), 0)
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    elif kind == "response":
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
    ids = [fields[name].strip("<>") if name in fields else None
           for name in ("warc-record-id", "warc-concurrent-to", "warc-refers-to")]
    return ids[0], kind, ids[1], ids[2], fields.get("warc-target-uri"), payload, size, digest


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip archives below ``path``; a task reads one archive at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for fields, block in parse_records(gunzip(content.as_py())):
                    rows.append(_row(fields, block))
                    size += len(block) + 500
                    if size > 4_000_000:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, _SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), RECORDS, strict=True)],
                                      schema=RECORDS)


def assemble(records: DataFrame) -> DataFrame:
    """One row for each capture, with its ``request``, ``response`` and ``metadata`` records.

    ``response`` holds response and revisit records.  A record that is missing
    is null; of repeated ones, one stays.
    """
    answer = F.col("record_type").isin("response", "revisit")
    whole = F.struct(*records.columns)
    return (records.where(answer | F.col("concurrent_to").isNotNull())
            .groupBy(F.when(answer, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture_id"))
            .agg(F.max(F.when(F.col("record_type") == "request", whole)).alias("request"),
                 F.max(F.when(answer, whole)).alias("response"),
                 F.max(F.when(F.col("record_type") == "metadata", whole)).alias("metadata")))


def metadata_field(name: str) -> Column:
    """A field of the metadata record of a capture, or null."""
    value = F.regexp_extract(F.col("metadata.payload").cast("string"), rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)
