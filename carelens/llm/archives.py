"""Converts ARC web archives to WARC.

An ARC file opens with a version block whose last line names the fields of the
record lines that follow: five in version 1, ten in version 2. Each record is
such a line and as many bytes as it declares. A WARC record is made from each,
with an identifier derived from the record's file and place, the timestamp, the
type, and SHA-256 digests of block and payload. A payload that another record has
already becomes a revisit of it.

Archives are read a file at a time, so a worker must hold one unpacked file;
they are written one per task. Both may be gzip-compressed.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import fresh_path
from carelens.sources.sinks import write_and_reload

#: Shorter payloads are stored each time: a revisit would save nothing.
LEAST_REVISIT_BYTES = 100

RECORD_TYPE = (
    "record_id string, url string, ip string, archived_at string, content_type string, "
    "http_header string, payload binary, payload_digest string"
)
WARC_TYPE = (
    "record_id string, warc_type string, target_uri string, warc_date string, refers_to string, "
    "payload_digest string, http_header string, payload binary"
)
_ROWS = 200


def _unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Header and payload of an HTTP block, set apart by its first empty line; lines end with CRLF or LF."""
    header, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return header, payload[0] if payload else b""


def arc_records(path: str, content: bytes) -> Iterator[tuple]:
    """The records of one unpacked ARC file, as ``RECORD_TYPE``; the version block is left out.

    A record line with other than the declared number of fields, or a length that
    passes the file's end, raises ValueError.
    """
    at, fields = 0, None
    while at < len(content):
        if content[at : at + 1] in b"\r\n":  # records are set apart by a line end
            at += 1
            continue
        end = content.index(b"\n", at)
        values = content[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        length = int(values[-1])
        block = content[end + 1 : end + 1 + length]
        if len(block) < length or (fields and len(values) != len(fields)):
            raise ValueError(f"{path}: broken record at byte {at}")
        if fields is None:  # the version block: "version reserved origin", then the field names
            fields = [name.lower() for name in block.decode("utf-8", "replace").splitlines()[1].split(" ")]
        else:
            line = dict(zip(fields, values))
            header, payload = _http_parts(block) if block.startswith(b"HTTP/") else (b"", block)
            yield (
                f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}",
                line["url"],
                line["ip-address"],
                line["archive-date"],
                line["content-type"],
                header.decode("latin-1"),
                payload,
                hashlib.sha256(payload).hexdigest(),
            )
        at = end + 1 + length


def warc_record(row) -> bytes:
    """One WARC record without the blank lines that close it; ``refers_to`` makes it a revisit."""
    header = row.http_header.encode("latin-1") + b"\r\n\r\n" if row.http_header else b""
    block = header if row.refers_to else header + bytes(row.payload)
    date = row.archived_at.ljust(14, "0")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if row.refers_to else 'response' if header else 'resource'}",
        f"WARC-Record-ID: <{row.record_id}>",
        f"WARC-Date: {date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        f"WARC-Target-URI: {row.url}",
        f"WARC-IP-Address: {row.ip}",
        f"WARC-Payload-Digest: sha256:{row.payload_digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"Content-Type: {'application/http; msgtype=response' if header else row.content_type}",
        f"Content-Length: {len(block)}",
    ]
    if row.refers_to:
        lines[2:2] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{row.refers_to}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def warc_records(content: bytes) -> Iterator[tuple]:
    """The records of one unpacked WARC file, as ``WARC_TYPE``."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")[1:]
        named = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}
        block = content[end + 4 : end + 4 + int(named["content-length"])]
        is_http = named["content-type"].startswith("application/http")
        header, payload = _http_parts(block) if is_http else (b"", block)
        yield (
            named["warc-record-id"].strip("<>"),
            named["warc-type"],
            named.get("warc-target-uri"),
            named["warc-date"],
            named["warc-refers-to"].strip("<>") if "warc-refers-to" in named else None,
            named.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            header.decode("latin-1"),
            payload,
        )
        at = end + 4 + len(block)


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows = []
                for record in parse(file, _unpacked(content)):
                    rows.append(record)
                    if len(rows) == _ROWS:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(parsed, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files in a folder; see ``RECORD_TYPE``."""
    return _read(spark, path, arc_records, RECORD_TYPE)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder; see ``WARC_TYPE``. A revisit's payload is empty."""
    return _read(spark, path, lambda _, content: warc_records(content), WARC_TYPE)


def convert_arc_to_warc(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None) -> None:
    """Writes a WARC record for each record of the ARC files in a folder.

    Of records with equal payloads of ``LEAST_REVISIT_BYTES`` or more, the first by
    ``order`` (by default the archiving date) keeps the payload and the others
    revisit it. ``order`` is an expression on the columns of ``RECORD_TYPE``.
    """
    records = read_arc(spark, arc_path)
    rank = F.struct((F.col("archived_at") if order is None else order).alias("rank"), "record_id")
    # Written first: its size then tells Spark whether to broadcast it or to shuffle the payloads.
    first = write_and_reload(
        records.where(F.length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min(rank)["record_id"].alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        fresh_path(spark, "first_payloads"),
    )
    refers_to = F.when(F.col("first_id") != F.col("record_id"), F.col("first_id"))
    # Short payloads never match: their digests aren't in the table.
    decided = records.join(first, "payload_digest", "left").withColumn("refers_to", refers_to).drop("first_id")

    def built(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["refers_to"] = batch["refers_to"].where(batch["refers_to"].notna(), None)
            yield pd.DataFrame({"record": [warc_record(row) for row in batch.itertuples(index=False)]})

    # The text writer puts the record separator after each value and leaves the bytes alone.
    decided.mapInPandas(built, "record binary").select(F.col("record").cast("string")).write.option(
        "lineSep", "\r\n\r\n"
    ).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(warc_path)


def payload_summary(records: DataFrame) -> DataFrame:
    """(record_id, http_header, warc_type, payload_bytes, payload_digest, refers_to) of WARC records.

    Size and digest are those of the whole payload, for revisits that of the record they refer to.
    """
    own = records.select(
        "record_id", "http_header", "warc_type", "refers_to",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    stored = own.where("warc_type <> 'revisit'")
    held = stored.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = own.where("warc_type = 'revisit'").drop("payload_bytes", "payload_digest").join(held, "refers_to", "left")
    return stored.unionByName(revisits)
