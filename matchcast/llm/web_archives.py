"""Web archives (WARC): writing, normalising and reading with Spark.

Archives compressed as one gzip stream cannot be entered in the middle. The
normaliser inflates such a stream once, from front to back, and writes every
record as a gzip member of its own, with a table of where each record lies.

Files are written and read by Spark's text format with a separator of bytes, so
that they can be on any file system that Spark knows. Between records, that
separator is an empty gzip member: gzip readers skip it, and Spark can split a
large archive there.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm.rows import store_rows

END_OF_RECORD = "\r\n\r\n"
EMPTY_MEMBER = gzip.compress(b"", mtime=0).decode("latin-1")
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Payloads under this many bytes are never replaced by a reference.
LEAST_SHARED_BYTES = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), "[\r\n]+", " "),
                               F.lit("\r\n")), F.lit(""))


def archive_records(pages: DataFrame, captured: str = "1970-01-01T00:00:00Z", made: list[str] | None = None) -> DataFrame:
    """One WARC record per page as text, in column `value`.

    pages: page_id, url and html; null html is empty. Of pages
    with equal payloads of LEAST_SHARED_BYTES or more, the one with the smallest
    page_id (null first) becomes a response and the others revisits that name
    it; rows that repeat a page_id are told apart by their place in the table.
    made takes note of the stored pages that the result reads, for rows.discard.
    """
    # The rows are read twice, so their numbers are stored with them.
    rows = store_rows(pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("_html")), made).withColumns({
        "_bytes": F.octet_length("_html"), "_digest": F.sha2(F.col("_html").cast("binary"), 256)})
    first = (rows.where(F.col("_bytes") >= LEAST_SHARED_BYTES).groupBy("_digest")
             .agg(F.min(F.struct("page_id", "_row")).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    joined = rows.join(first, "_digest", "left")
    again = F.col("_first").isNotNull() & (F.col("_first._row") != F.col("_row"))
    block = F.concat(F.lit(HTTP_HEADER), F.when(again, F.lit("")).otherwise(F.col("_html")))
    text = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.format_string("<urn:page:%s:%d>", F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.col("_row"))),
        _header("WARC-Date", F.lit(captured)), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("_digest"))),
        _header("X-Payload-Length", F.col("_bytes")),
        _header("WARC-Profile", F.when(again, F.lit(SAME_PAYLOAD))),
        _header("WARC-Refers-To", F.when(again, F.format_string(
            "<urn:page:%s:%d>", F.coalesce(F.col("_first.page_id").cast("string"), F.lit("")), F.col("_first._row")))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"), block)
    return joined.select(text.alias("value"))


def write_streams(records: DataFrame, path: str) -> None:
    """Write records as archives that are one gzip stream each."""
    records.write.option("compression", "gzip").option("lineSep", END_OF_RECORD).text(path)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers by lower-case name, and the block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    headers = {name.strip().lower(): value.strip() for name, _, value in lines}
    return headers, rest[:int(headers["content-length"])]


def _members(batches: Iterator) -> Iterator:
    """Cut inflated streams into records, by their stated lengths, and compress each."""
    import pyarrow as pa
    end = END_OF_RECORD.encode()
    archive, held, need, number, offset = None, bytearray(), None, 0, 0
    for batch in batches:
        out = []
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(1)):
            if name != archive:
                if held.strip():
                    raise ValueError(f"{archive} ends within a record")
                archive, held, need, number, offset = name, bytearray(), None, 0, 0
            held += piece.as_py()
            held += end
            while held:
                if need is None:
                    # Blank lines before a record belong to none.
                    while held[:2] == b"\r\n":
                        del held[:2]
                    at = held.find(end)
                    if at < 0:
                        break
                    lengths = [line.partition(b":")[2] for line in bytes(held[:at]).split(b"\r\n")
                               if line.lower().startswith(b"content-length:")]
                    need = at + len(end) + int(lengths[0])
                if len(held) < need + len(end):
                    break
                record = bytes(held[:need + len(end)])
                del held[:need + len(end)]
                member, need = gzip.compress(record, mtime=0), None
                headers = parse_record(record)[0]
                out.append((archive, number, headers.get("warc-record-id"), headers.get("warc-type"), offset,
                            len(member), member))
                number, offset = number + 1, offset + len(member) + len(EMPTY_MEMBER)
        if out:
            types = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=[
                "archive", "number", "record_id", "record_type", "offset", "length", "member"])
    if held.strip():
        raise ValueError(f"{archive} ends within a record")


def normalise(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite single-stream archives so that every record can be read by itself.

    Writes target/archives (one folder per source file, holding one file) and
    target/index: archive, number, record_id, record_type, offset and length of
    every record's gzip member. An archive that ends within a record is an error.
    """
    pieces = spark.read.option("lineSep", END_OF_RECORD).text(source).select(
        F.element_at(F.split("_metadata.file_path", "/"), -1).alias("archive"), F.col("value").cast("binary"))
    members = pieces.mapInArrow(_members, "archive string, number long, record_id string, record_type string, "
                                          "offset long, length long, member binary").checkpoint()
    (members.sortWithinPartitions("archive", "number").select("archive", F.col("member").cast("string"))
     .write.partitionBy("archive").option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER)
     .text(f"{target}/archives"))
    members.drop("member").write.parquet(f"{target}/index")


def read_pages(spark: SparkSession, target: str) -> DataFrame:
    """Pages of normalised archives, record by record.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to (the
    page whose record holds the payload of a revisit) and payload (null for
    revisits). A payload that does not fit its digest is an error.
    """
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def page(record_id: str | None) -> int | None:
            number = (record_id or "::").split(":")[2]
            return int(number) if number else None

        for batch in batches:
            out = []
            for member in batch.column(0):
                headers, block = parse_record(gzip.decompress(member.as_py()))
                size, digest = int(headers["x-payload-length"]), headers["warc-payload-digest"].removeprefix("sha256:")
                payload = None
                if headers["warc-type"] == "response":
                    payload = block.partition(b"\r\n\r\n")[2]
                    if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{headers['warc-record-id']} is damaged")
                refers = headers.get("warc-refers-to")
                out.append((page(headers["warc-record-id"]), size, digest, headers["warc-type"],
                            page(refers) if refers else None, payload))
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 6, types)], names=[
                "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    members = spark.read.schema("value string").option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER).text(
        f"{target}/archives").select(F.col("value").cast("binary"))
    return members.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                   "refers_to long, payload binary")
