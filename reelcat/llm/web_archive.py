"""Web archives without repeated payloads.

Every page becomes a WARC record.  Headers are shuffled by payload digest, together with one
payload for each digest that a task holds; of the pages with one payload, that with the largest
id keeps it as a response and the others become revisit records that refer to it.  All records get fresh headers.  Reading
an archive back checks each payload against its digest and resolves revisits through the
record they refer to.

Archives are gzip files, which Spark writes and reads on any file system it knows.

Results for unusual rows: a missing payload is empty, and empty payloads are equal like any
others; a missing URL leaves its header out; of repeated rows one is the response and the
rest revisit it; an empty table gives an archive without records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.session import new_run_folder

RECORDS_PER_FILE = 20_000
BREAK = "\r\n"
HTTP = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}{BREAK}"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER_FIELDS = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
                 "WARC-Payload-Digest": "digest", "Page-ID": "page_id"}
HEADERS = "record_type string, record_id string, refers_to string, digest string, page_id string, payload_bytes long"


def _record_id(page_id: str, copy: Column) -> Column:
    """A UUID made from the page's id and the number of its copy."""
    h = F.md5(F.concat_ws("|", F.coalesce(F.col(page_id).cast("string"), F.lit("")), copy.cast("string")).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files under ``path``.

    Payloads smaller than ``min_bytes`` are always stored.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("sha"),
                        F.octet_length(payload).alias("size"))
    rows = rows.withColumn("own", F.when(F.col("size") < min_bytes, F.xxhash64("page_id", "url")))
    copies = rows.groupBy("sha", "own", "page_id", "url").agg(F.count("*").alias("copies"))
    kept = rows.groupBy("sha", "own").agg(F.max(F.struct("page_id", "url", "payload", "size")).alias("r")).select(
        "sha", "r.*")
    newest = copies.groupBy("sha", "own").agg(F.max(F.struct("page_id", "url")).alias("r")).select(
        F.col("sha").alias("kept_sha"), F.col("own").alias("kept_own"), F.col("r.page_id").alias("kept_id"),
        F.col("r.url").alias("kept_url"))
    same = (F.col("sha") == F.col("kept_sha")) & F.col("own").eqNullSafe(F.col("kept_own"))
    is_kept = F.col("page_id").eqNullSafe(F.col("kept_id")) & F.col("url").eqNullSafe(F.col("kept_url"))
    revisits = copies.join(newest, same).withColumn("first", is_kept.cast("long")).where("copies > first").select(
        "sha", "page_id", "url", "kept_id", F.explode(F.sequence("first", F.col("copies") - 1)).alias("copy"))
    digest = F.concat(F.lit("sha1:"), _base32("sha"))
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def header(kind: str, copy: Column, length: Column, more: list[tuple[str, Column]]) -> Column:
        url = F.regexp_replace("url", r"[\x00-\x20]", "%20")
        lines = [("WARC-Type", F.lit(kind)), ("WARC-Record-ID", _record_id("page_id", copy)), ("WARC-Date", date),
                 ("WARC-Target-URI", url), ("Page-ID", F.col("page_id").cast("string")), ("WARC-Payload-Digest", digest),
                 *more, ("Content-Length", length.cast("string"))]
        return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in lines]),
                        F.lit(BREAK + BREAK))

    response = header("response", F.lit(0), F.col("size") + len(HTTP),
                      [("Content-Type", F.lit("application/http; msgtype=response"))])
    revisit = header("revisit", F.col("copy"), F.lit(0), [("WARC-Profile", F.lit(PROFILE)),
                                                          ("WARC-Refers-To", _record_id("kept_id", F.lit(0)))])
    records = kept.select(F.concat(response, F.lit(HTTP), "payload").alias("value")).unionByName(
        revisits.select(revisit.alias("value")))
    (records.write.option("lineSep", BREAK + BREAK).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _base32(sha: str) -> Column:
    """Base 32 of a hexadecimal SHA-1: five digits make four letters."""
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    out = []
    for at in range(1, 41, 5):
        value = F.conv(F.substring(sha, at, 5), 16, 10).cast("int")
        out += [F.substring(letters, F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*out)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content block of each record, read by the length that its header states."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))


def read_headers(spark, path: str) -> DataFrame:
    """The headers of all records under ``path``; a payload that doesn't match its digest is an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))):
                    row = {to: fields.get(name) for name, to in HEADER_FIELDS.items()}
                    if row["record_type"] == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        if f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}" != row["digest"]:
                            raise ValueError(f"payload of record {row['record_id']} is damaged")
                        row["payload_bytes"] = len(payload)
                    rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [*[(c, pa.string()) for c in HEADER_FIELDS.values()], ("payload_bytes", pa.int64())]))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, HEADERS)


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Each record with the size of its payload, revisits through the response that they refer to."""
    stored = headers.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("original_page_id"),
        F.col("payload_bytes").alias("original_bytes"))
    return headers.join(stored, "refers_to", "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes")


def archived_pages(spark, folder: str) -> DataFrame:
    """Write all pages as an archive in a fresh folder of the warehouse and report the records read back."""
    path = new_run_folder(spark, "web-archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return resolve_revisits(read_headers(spark, path)).select(
        F.col("page_id").cast("long"), "payload_bytes", F.substring_index("digest", ":", -1).alias("payload_digest"),
        "record_type", F.col("original_page_id").cast("long").alias("refers_to"))
