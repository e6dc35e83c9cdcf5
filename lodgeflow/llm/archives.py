"""Converter from legacy ARC web archives to WARC, with writer and reader.

An ARC file opens with a record that names its version and the fields of the header lines that follow;
each record is such a line and as many bytes as it declares. The converter derives what WARC wants
besides: record identifiers, ISO timestamps, record types and digests.
Each WARC record is a gzip member of its own, so that readers can start at any record. Spark's text writer
puts the members into files: each is one "line" whose separator is the zero byte that ends a member.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import run_folder, store_reliably

#: Header fields by ARC version, for archives whose first record does not list them.
FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
RECORD = (
    "record_id string, warc_type string, uri string, date string, ip string, content_type string, head binary, payload binary, "
    "payload_bytes long, payload_digest string"
)
WARC = "record_id string, warc_type string, uri string, date string, refers_to string, payload_digest string, head binary, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_date(stamp: str) -> str:
    """An ARC timestamp (8, 12 or 14 digits) as WARC writes it; the epoch where it is no date."""
    s = (stamp + "000000")[:14] if re.fullmatch(r"\d{8}(\d{4}(\d{2})?)?", stamp) else "19700101000000"
    return f"{s[:4]}-{s[4:6]}-{s[6:8]}T{s[8:10]}:{s[10:12]}:{s[12:14]}Z"


def unpacked(data: bytes, chunk: int = 16_384) -> bytes:
    """The content of a gzip file of any number of members. Each is read in chunks, as a reader copies what follows a
    member in its last chunk; given the whole rest of the file at once, it would copy that for every record."""
    parts, at = [], 0
    while at < len(data):
        reader = zlib.decompressobj(31)
        while not reader.eof and at < len(data):
            parts.append(reader.decompress(data[at : at + chunk]))
            at += chunk
        at = min(at, len(data)) - len(reader.unused_data)
    return b"".join(parts)


def arc_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and content of each record after the first. A line that is no header is
    skipped; a record cut off by the end of the archive holds what is left."""
    fields, at = FIELDS["1"].split(), 0
    while at < len(archive):
        end = archive.find(b"\n", at)
        end = len(archive) if end < 0 else end
        line = archive[at:end].decode("utf-8", "replace").rstrip("\r")
        opening = line.startswith("filedesc://")
        parts = line.rsplit(" ", 4 if opening else len(fields) - 1)  # an address may hold spaces, other fields do not
        if not parts[-1].isdecimal() or (len(parts) < len(fields) and not opening):
            at = end + 1
            continue
        content = archive[end + 1 : end + 1 + int(parts[-1])]
        if opening:
            about = content.decode("utf-8", "replace").split("\n")
            named = about[1].split() if len(about) > 1 else []
            fields = named if named[-1:] == ["Archive-length"] else FIELDS.get(about[0][:1], FIELDS["1"]).split()
        else:
            yield at, dict(zip(fields, parts, strict=True)), content
        at = end + 1 + len(content) + 1  # a line feed follows each record


def convert_arcs(archives: DataFrame) -> DataFrame:
    """WARC records (see `RECORD`) of ARC archives given as rows of `path` and `content`, as Spark's
    `binaryFile` source reads them. Gzipped archives are unpacked.

    Identifiers are derived from path, place and address, so a repeated run names records alike.
    Null and empty archives have no records.
    """

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                data = bytes(content or b"")
                rows = []
                for at, head, block in arc_records(unpacked(data) if data[:2] == b"\x1f\x8b" else data):
                    uri = head["URL"]
                    cut = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
                    payload = block[cut.end() :] if cut else block
                    rows.append((
                        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path} {at} {uri}')}>", "response" if cut else "resource", uri,
                        iso_date(head["Archive-date"]), head["IP-address"], head["Content-type"], block[: cut.end()] if cut else b"",
                        payload, len(payload), digest(payload),
                    ))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])

    return archives.select("path", "content").mapInPandas(convert, RECORD)


def mark_revisits(records: DataFrame, order: Column) -> DataFrame:
    """Of records with equal payloads the one with the highest `order` stays a response; the others become
    revisits that name it in `refers_to`."""
    ranked = records.withColumn("order", F.struct(order, "record_id"))
    first = ranked.groupBy("payload_digest").agg(F.max("order").alias("kept"))
    kept = F.col("kept.record_id")
    return (
        ranked.join(first, "payload_digest")
        .withColumn("refers_to", F.when(F.col("record_id") != kept, kept))
        .withColumn("warc_type", F.when(F.col("refers_to").isNotNull(), "revisit").otherwise(F.col("warc_type")))
        .drop("order", "kept")
    )


def gzip_member(record: bytes) -> bytes:
    """A compressed record without its last byte, which is always zero: the highest of the record's size. A record of
    16 MiB or more, where it would not be, is followed by an empty member."""
    member = gzip.compress(record, 6, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def write_warcs(records: DataFrame, path: str, records_per_file: int = 2_000) -> None:
    """WARC files in a new folder, gzipped record by record. Revisits keep their own headers, not the payload."""
    revisit = F.col("warc_type") == "revisit"
    block = F.concat("head", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", F.col("warc_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Target-URI", F.col("uri")), line("WARC-Date", F.col("date")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("Content-Type", F.when(F.length("head") > 0, F.lit("application/http; msgtype=response")).otherwise(F.col("content_type"))),
        line("Content-Length", F.length(block).cast("string")),
    )
    whole = F.concat(head.cast("binary"), F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r\n"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.column("record").slice(at, 100)
                yield pa.RecordBatch.from_arrays([pa.array([gzip_member(r.as_py()) for r in part], pa.binary())], ["record"])

    members = records.select(whole.alias("record")).mapInArrow(compress, "record binary")
    members.select(F.col("record").cast("string")).write.options(lineSep="\0", maxRecordsPerFile=records_per_file).text(path)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        head = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines[1:])}
        stop = end + 4 + int(head["content-length"])
        yield head, data[end + 4 : stop]
        at = stop + 4


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """The records (see `WARC`) of all gzipped WARC files in a folder, whatever the names of the files."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for head, block in warc_records(unpacked(content)):
                    cut = re.search(rb"\r?\n\r?\n", block) if head["content-type"].startswith("application/http") else None
                    named = [head.get(k) for k in ("warc-record-id", "warc-type", "warc-target-uri", "warc-date", "warc-refers-to")]
                    rows.append((*named, head["warc-payload-digest"].removeprefix("sha1:"), block[: cut.end()] if cut else b"", block[cut.end() :] if cut else block))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in WARC.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path)
    return files.select("content").mapInPandas(parse, WARC)


def http_field(head: str, name: str) -> Column:
    """A field of stored HTTP headers, null where it is missing."""
    found = F.regexp_extract(F.col(head).cast("string"), rf"(?im)^{name}: *(.*?)\r?$", 1)
    return F.when(found != "", found)


def converted_pages(archives: DataFrame, page_field: str = "X-Page-Id") -> DataFrame:
    """Converts ARC archives to WARC files in the shared folder, reads them back and reports each page.

    `page_id` comes from a header field that the crawler stored with each page. Of pages with equal
    payloads, empty ones included, the one with the largest id is the response. A revisit's size is that of
    its response's payload; what a server declared may be another, as for compressed transfer.
    """
    page = http_field("head", page_field).cast("long")
    records = store_reliably(convert_arcs(archives), "arc_records")
    path = run_folder(archives.sparkSession, "warc")
    write_warcs(mark_revisits(records, page), path)
    back = read_warcs(archives.sparkSession, path).select(
        "record_id", "warc_type", "refers_to", "payload_digest", page.alias("page_id"), F.length("payload").cast("long").alias("payload_bytes")
    )
    back = store_reliably(back, "warc_pages")
    whole = back.where("refers_to IS NULL")
    target = whole.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("target"), "payload_bytes")
    revisits = back.where("refers_to IS NOT NULL").drop("payload_bytes").join(target, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type"), F.col("target").alias("refers_to")]
    return whole.withColumn("target", F.lit(None).cast("long")).select(*columns).unionByName(revisits.select(*columns))
