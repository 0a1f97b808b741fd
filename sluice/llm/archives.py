"""Converts legacy ARC web archives to WARC, storing equal payloads once, and reads WARC archives.

ARC files list captures one after another: a header line whose fields depend on
the version of the file, then as many bytes as the line declares.  WARC asks for
more than that: an identifier, a type and digests for each record, and a time in
another notation.  All are derived from the capture and its place in the file, so
a repeated conversion gives the same records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import written

#: Header fields after the address, by the version in the file's first record; the last one is the length.
ARC_FIELDS = {
    1: ("ip", "date", "mime", "length"),
    2: ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Equal payloads of at least so many bytes are stored once.
LEAST_SHARED = 100
#: Records are handed on in batches of about this many bytes.
BATCH_BYTES = 8 << 20

_ARC = {
    **dict.fromkeys(("record_id", "kind", "url", "ip", "date", "mime"), pa.string()), "head": pa.binary(), "payload": pa.binary(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "block_digest": pa.string(), "truncated": pa.bool_(),
}
_WARC = {
    **dict.fromkeys(("record_id", "type", "url", "date", "refers_to"), pa.string()), "head": pa.binary(), "payload": pa.binary(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "intact": pa.bool_(),
}


def _opened(content: pa.Scalar) -> io.BufferedIOBase:
    """A stream over an archive, compressed or not; it is never unpacked as a whole."""
    raw = io.BytesIO(memoryview(content.as_buffer()))
    packed = raw.read(2) == b"\x1f\x8b"
    raw.seek(0)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if packed else raw


def _split(body: bytes) -> tuple[bytes, bytes]:
    """HTTP head and payload; a body without a head is all payload."""
    end = re.search(rb"\r?\n\r?\n", body) if body.startswith(b"HTTP/") else None
    return (body[: end.end()], body[end.end() :]) if end else (b"", body)


def _time(date: str) -> str | None:
    """``20010203040506`` as ``2001-02-03T04:05:06Z``; seconds or the time of day may be missing."""
    try:
        return datetime.strptime(date.ljust(14, "0"), "%Y%m%d%H%M%S").isoformat() + "Z" if re.fullmatch(r"\d{8,14}", date) else None
    except ValueError:
        return None


def arc_records(name: str, stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one ARC file.  Lines that are no header of the file's version are skipped until one is."""
    version, started, place = 1, None, 0
    while line := stream.readline():
        place += 1
        fields = line.decode("utf-8", "replace").strip("\r\n").split(" ")
        first = fields[0].startswith("filedesc:")
        known = ARC_FIELDS[1 if first else version]
        # The address is the only field that may hold blanks, so the others are counted from the end.
        if len(fields) <= len(known) or not re.fullmatch(r"\d{1,18}", fields[-1]):
            continue
        own = dict(zip(known, fields[-len(known) :]))
        body = stream.read(int(own["length"]))
        if first:
            number = body.split(b" ", 1)[0]
            version = int(number) if number in (b"1", b"2") else 1
            started = _time(own["date"]) or started
        url = " ".join(fields[: -len(known)])
        head, payload = _split(body) if not first else (b"", body)
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{place}')}",
            "kind": "warcinfo" if first else "response" if head else "resource",
            "url": url, "ip": own["ip"], "date": _time(own["date"]) or started or "1970-01-01T00:00:00Z", "mime": own["mime"],
            "head": head, "payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(),
            "block_digest": hashlib.sha256(body).hexdigest(), "truncated": len(body) < int(own["length"]),
        }


def warc_records(name: str, stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one WARC file, with their payloads checked against the digests that they name."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().strip(b"\r\n")):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        body = stream.read(int(fields.get("content-length", 0)))
        head, payload = _split(body)
        revisit, digest = fields.get("warc-type") == "revisit", fields.get("warc-payload-digest", "").removeprefix("sha256:")
        own = None if revisit else hashlib.sha256(payload).hexdigest()
        yield {
            "record_id": fields.get("warc-record-id", "").strip("<>"), "type": fields.get("warc-type"), "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "head": head, "payload": None if revisit else payload,
            "payload_bytes": None if revisit else len(payload), "payload_digest": own or digest, "intact": revisit or digest in ("", own),
        }


def _parsed(parse: Callable[[str, io.BufferedIOBase], Iterator[dict]], schema: pa.Schema):
    """Mapper from whole files to the wanted columns of their records."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for record in parse(name, _opened(content)):
                    rows.append({c: record[c] for c in schema.names})
                    size += 500 + len(rows[-1].get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return parsed


def _read(spark: SparkSession, path: str, parse: Callable, columns: dict[str, pa.DataType], wanted: list[str] | None) -> DataFrame:
    columns = {c: columns[c] for c in wanted or columns}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    kinds = {pa.string(): "string", pa.binary(): "binary", pa.int64(): "long", pa.bool_(): "boolean"}
    return files.mapInArrow(_parsed(parse, pa.schema(columns)), ", ".join(f"{c} {kinds[kind]}" for c, kind in columns.items()))


def read_arc(spark: SparkSession, path: str, wanted: list[str] | None = None) -> DataFrame:
    """Records of all ARC files below ``path``, compressed or not, or only the ``wanted`` columns.

    ``kind`` is the WARC type that fits: ``warcinfo`` for a file's first record,
    ``response`` for an answer with an HTTP head, ``resource`` for all else.
    ``truncated`` marks records that end before their declared length.
    """
    return _read(spark, path, arc_records, _ARC, wanted)


def read_warc(spark: SparkSession, path: str, wanted: list[str] | None = None) -> DataFrame:
    """Records of all WARC files below ``path``; ``intact`` tells whether a payload has the digest that its record names."""
    return _read(spark, path, warc_records, _WARC, wanted)


def header_field(head: Column, name: str) -> Column:
    """A field of an HTTP head, null if it is missing."""
    found = F.regexp_extract(head.cast("string"), rf"(?im)^{re.escape(name)}:[ \t]*(.*?)\r?$", 1)
    return F.when(found != "", found)


def _revisits(records: DataFrame, least: int) -> DataFrame:
    """(revisit, refers_to, first_url, first_date) for records whose payload an earlier one has, by ``first``."""
    records = records.where((F.col("kind") == "response") & (F.col("payload_bytes") >= least))
    of = F.struct("first", "record_id", "url", "date")
    shared = records.groupBy("payload_digest").agg(F.min(of).alias("of"), F.count("*").alias("n")).where("n > 1")
    later = records.join(shared, "payload_digest").where("record_id != of.record_id")
    return later.select(F.col("record_id").alias("revisit"), F.col("of.record_id").alias("refers_to"), F.col("of.url").alias("first_url"), F.col("of.date").alias("first_date"))


def _warc_bytes() -> Column:
    """A record in WARC notation, without the blank lines that follow it."""
    again = F.col("refers_to").isNotNull()
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    named = lambda value: F.concat(F.lit("<"), value, F.lit(">"))
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    info, http = F.col("kind") == "warcinfo", F.col("kind") == "response"
    content = F.when(info, "text/plain").when(http, "application/http; msgtype=response").otherwise(F.col("mime"))
    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise(F.col("kind"))),
        line("WARC-Record-ID", named(F.col("record_id"))),
        line("WARC-Date", F.col("date")),
        line("WARC-Filename", F.when(info, F.col("url"))),
        line("WARC-Target-URI", F.when(~info, F.col("url"))),
        line("WARC-IP-Address", F.when(~info & F.col("ip").rlike(r"^[0-9a-fA-F.:]{3,}$"), F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.when(again, F.sha2("head", 256)).otherwise(F.col("block_digest")))),
        line("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        line("WARC-Refers-To", named(F.col("refers_to"))),
        line("WARC-Refers-To-Target-URI", F.col("first_url")),
        line("WARC-Refers-To-Date", F.col("first_date")),
        line("WARC-Truncated", F.when(F.col("truncated"), "length")),
        line("Content-Type", content),
        F.lit("Content-Length: "), F.length(block).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), block)


def convert_archives(spark: SparkSession, source: str, target: str, first: Column | None = None, least: int = LEAST_SHARED) -> None:
    """Write all ARC files below ``source`` as compressed WARC files into the new folder ``target``.

    Of responses with equal payloads of at least ``least`` bytes, the one with the
    least ``first`` (an expression over the columns of ``read_arc``; the date by
    default) keeps the payload, the others become revisits of it.  Ties go to the
    lesser identifier.  Empty payloads and records cut short are kept as they are.
    """
    order = (F.col("date") if first is None else first).alias("first")
    slim = read_arc(spark, source, ["record_id", "kind", "url", "date", "head", "payload_bytes", "payload_digest"]).withColumn("first", order).drop("head")
    revisits = written(_revisits(written(slim, "captures"), least), "revisits")
    records = read_arc(spark, source).join(revisits, F.col("record_id") == F.col("revisit"), "left")
    # Text files take any bytes; two line breaks end a record.
    records.select(_warc_bytes().cast("string")).write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(target)


def captures(spark: SparkSession, path: str, name: Column) -> DataFrame:
    """(name, payload_bytes, payload_digest, record_type, refers_to) for every response and revisit of the WARC files below ``path``.

    ``name`` is an expression over the columns of ``read_warc`` without the
    payload.  ``refers_to`` is the name of the record that holds a revisit's
    payload.  Equal captures stay apart.
    """
    records = read_warc(spark, path, [c for c in _WARC if c != "payload"]).where("type IN ('response', 'revisit')")
    records = written(records.withColumn("_name", name).select("_name", "record_id", "refers_to", "type", "payload_bytes", "payload_digest"), "records")
    wanted = records.select(F.col("refers_to").alias("record_id")).distinct()
    whole = records.join(wanted, "record_id").select(F.col("record_id").alias("refers_to"), F.col("_name").alias("_first"), F.col("payload_bytes").alias("_bytes"))
    return records.join(whole, "refers_to", "left").select(
        F.col("_name").alias("name"), F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"), "payload_digest", F.col("type").alias("record_type"), F.col("_first").alias("refers_to")
    )
