"""Web archives: writing captures as WARC records and assembling them again.

A capture is a transaction of three records: the request, the response (or a revisit
record if its payload is stored elsewhere) and metadata. The request and the metadata name
the response in WARC-Concurrent-To. Reading parses all records of all files once and
brings the three together by that field as one nested row.

A WARC record is text here, as payloads are HTML in UTF-8, and each ends in two line
breaks. So Spark's text writer, with those as its line separator, writes valid archives on
any file system. Readers follow each record's Content-Length, whatever a payload holds.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.tables import read_table
from reelrank.session import job_dir

LEAST_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 30_000  # at most, and fewer of large pages
FILE_BYTES = 64 << 20  # of records in a file before compression, on average
PIECE_BYTES = 64 << 10  # of a compressed file unpacked at a time
BATCH_BYTES = 8 << 20
_LINE = "\r\n"
RECORDS = ("record_id string, type string, concurrent_to string, refers_to string, url string, date string, "
           "payload binary, payload_bytes bigint, payload_digest string, fields string")


def _record(block: Column, **headers: Column | str) -> Column:
    """A whole record; headers whose value is null are left out."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), value if isinstance(value, Column) else F.lit(value))
             for name, value in headers.items()]
    return F.concat(F.concat_ws(_LINE, F.lit("WARC/1.1"), *lines,
                                F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))),
                    F.lit(_LINE * 2), block)


def write_captures(pages: DataFrame, path: str) -> None:
    """Write a request, a response or revisit, and a metadata record for every page.

    ``pages``: page_id, url and html; other columns are not read. A null html is an empty
    payload, a null url is left out of the headers. Of pages with equal payloads of at least
    ``LEAST_REVISIT_BYTES``, that with the largest page_id is stored; the others refer to it.
    Files hold about ``FILE_BYTES`` of records, as many as fit by the mean size of a page.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), html.alias("html"),
                         F.regexp_replace("url", r"[\x00-\x20]+", "%20").alias("url")).withColumns({
                             "size": F.octet_length("html"), "sha1": F.sha1(F.col("html").cast("binary"))})
    mean = pages.agg(F.avg("size")).first()[0] or 0
    per_file = max(3, min(RECORDS_PER_FILE, int(3 * FILE_BYTES / (mean + 1000))))
    stored_as = (pages.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy(F.col("sha1").alias("key"))
                 .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    # small payloads are never looked up; a key of their own keeps them from meeting in one task
    key = F.when(F.col("size") >= LEAST_REVISIT_BYTES, F.col("sha1")).otherwise(
        F.concat(F.lit("-"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.col("url")))
    pages = pages.withColumn("key", F.coalesce(key, F.lit("-"))).join(stored_as, "key", "left").withColumns({
        "revisit": F.coalesce(F.col("first") != F.col("page_id"), F.lit(False)),
        "copy": F.monotonically_increasing_id()})
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))

    def record_id(kind: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), page, F.lit(":"), F.col("copy").cast("string"), F.lit(f":{kind}>"))

    digest = F.concat(F.lit("sha1:"), F.col("sha1"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
                    F.col("size").cast("string"), F.lit(_LINE * 2))
    common = {"WARC_Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC_Target_URI": F.col("url")}
    response = _record(
        F.when(F.col("revisit"), http).otherwise(F.concat(http, F.col("html"))),
        WARC_Type=F.when(F.col("revisit"), "revisit").otherwise("response"), WARC_Record_ID=record_id("response"),
        WARC_Payload_Digest=digest,
        WARC_Refers_To=F.when(F.col("revisit"), F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        WARC_Profile=F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        Content_Type="application/http; msgtype=response", **common)
    request = _record(
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{_LINE * 2}")), WARC_Type="request",
        WARC_Record_ID=record_id("request"), WARC_Concurrent_To=record_id("response"),
        Content_Type="application/http; msgtype=request", **common)
    metadata = _record(
        F.concat(F.lit("page-id: "), page, F.lit(_LINE)), WARC_Type="metadata", WARC_Record_ID=record_id("metadata"),
        WARC_Concurrent_To=record_id("response"), Content_Type="application/warc-fields", **common)
    (pages.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", _LINE * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", per_file).text(path))


def _unpacked(data: bytes) -> Iterator[bytes]:
    """A file's content in pieces, whether it is plain, one gzip member or many."""
    if data[:2] != b"\x1f\x8b":
        yield data
        return
    member, whole = zlib.decompressobj(31), memoryview(data)
    for at in range(0, len(data), PIECE_BYTES):
        piece = whole[at:at + PIECE_BYTES]
        while piece:
            yield member.decompress(piece)
            piece = member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one archive file, compressed or not, in the order of ``RECORDS``.

    Only the record being read is held unpacked. A file that ends within a record is an error.
    """
    pieces, held, at = _unpacked(data), bytearray(), 0

    def read_on(inside: bool) -> bool:
        piece = next(pieces, None)
        if piece is None and inside:
            raise ValueError("the archive ends within a record")
        held.extend(piece or b"")
        return piece is not None

    while True:
        if at > PIECE_BYTES:
            del held[:at]
            at = 0
        while (start := held.find(b"WARC/", at)) < 0:
            if not read_on(False):
                return
        while (end := held.find(b"\r\n\r\n", start)) < 0:
            read_on(True)
        lines = held[start:end].decode("utf-8", "replace").split(_LINE)[1:]
        head = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(head["content-length"])
        while len(held) < at:
            read_on(True)
        block, kind = bytes(held[end + 4:at]), head.get("warc-type")
        payload = size = digest = fields = None
        if kind in ("response", "revisit"):
            http, _, body = block.partition(b"\r\n\r\n")
            if kind == "response":
                payload, size, digest = body, len(body), hashlib.sha1(body).hexdigest()
            else:
                sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
                size, digest = int(sizes[0]) if sizes else None, head.get("warc-payload-digest", "").partition(":")[2]
        elif kind in ("metadata", "request"):
            fields = block.decode("utf-8", "replace").strip()
        yield (head.get("warc-record-id"), kind, head.get("warc-concurrent-to"), head.get("warc-refers-to"),
               head.get("warc-target-uri"), head.get("warc-date"), payload, size, digest, fields)


def _read_task(with_payload: bool):
    types = [pa.string()] * 6 + [pa.binary(), pa.int64(), pa.string(), pa.string()]
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for file in files.column("content"):
                rows, held = [], 0
                for row in parse_records(file.as_py()):
                    if not with_payload:
                        row = (*row[:6], None, *row[7:])
                    rows.append(row)
                    held += len(row[6] or b"") + 500
                    if held >= BATCH_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    return run


def read_captures(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One nested row for each capture in the archives below ``path``.

    Columns: url, date, response (record_id, type, payload, payload_bytes, payload_digest, refers_to),
    request and metadata (record_id, fields). A response without a request or metadata has null
    there. Without ``with_payload`` payloads are checked and measured but not returned.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read_task(with_payload), RECORDS)

    # a record belongs to the response that it names, a response to itself; at most one of each kind meets
    def one(kind: Column, *fields: str) -> Column:
        return F.first(F.when(kind, F.struct(*fields)), ignorenulls=True)

    answer = F.col("type").isin("response", "revisit")
    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture"))
            .agg(one(answer, "record_id", "type", "url", "date", "payload", "payload_bytes", "payload_digest", "refers_to")
                 .alias("response"),
                 one(F.col("type") == "request", "record_id", "fields").alias("request"),
                 one(F.col("type") == "metadata", "record_id", "fields").alias("metadata"))
            .where(F.col("response").isNotNull())
            .select("response.url", "response.date", F.col("response").dropFields("url", "date").alias("response"),
                    "request", "metadata"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each page's record."""
    path = job_dir(spark, "archives")
    write_captures(read_table(spark, base_dir, "pages"), path)
    page = F.regexp_extract("metadata.fields", r"page-id: (-?\d+)", 1).try_cast("bigint")
    refers_to = F.regexp_extract("response.refers_to", r"page:(-?\d+)", 1).try_cast("bigint")
    return read_captures(spark, path, with_payload=False).select(
        page.alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), refers_to.alias("refers_to"))
