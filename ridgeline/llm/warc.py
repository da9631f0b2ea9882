"""Web archives: write pages as WARC records and read archives, damaged ones too.

Pages with equal payloads are stored once: the first is a response record and
the others revisit it. The reader checks every record. Where a check fails it
looks for the next valid gzip member or version line, goes on from there, and
reports the bytes in between as a gap instead of failing or losing the rest. Inside
a gzip member it does the same with whatever can be unpacked.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.shared import broadcast_if_small, join_groups, read_table, stored
from ridgeline.session import warehouse_root

_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(_VERSION.pattern + rb"|\x1f\x8b\x08")
#: Gzip members are read in blocks of so many bytes, damaged ones again in small ones.
_BLOCK, _SMALL_BLOCK = 65_536, 64

RECORD = (
    "file string, offset long, length long, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"
)


def write_archive(pages: DataFrame, path: str, least_bytes: int = 100, records_per_file: int = 5000) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files under ``path``.

    The payload is the html in UTF-8, empty when null. Of equal payloads of at
    least ``least_bytes`` the one with the smallest page_id is a response, the
    others are revisits of it; a null page_id comes last. Rows that repeat this
    smallest page_id are responses too. A null url becomes an empty one.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
        F.octet_length(html).cast("long").alias("bytes"), F.sha2(html.cast("binary"), 256).alias("digest"),
    )
    facts = stored(pages.filter(F.col("bytes") >= least_bytes).select("page_id", "digest"))
    shared = stored(
        facts.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    )
    revisits = stored(
        join_groups(facts, shared, "digest", "members", "page_id").filter(~F.col("page_id").eqNullSafe(F.col("first")))
        .select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "first").distinct()
    )
    same = F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    end, is_revisit = "\r\n", F.col("first").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{end}Content-Type: text/html; charset=utf-8{end}Content-Length: "), F.col("bytes"), F.lit(end * 2)
    )
    block = F.concat(http, F.when(is_revisit, F.lit("")).otherwise(F.col("html")))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    record = F.concat(
        F.lit(f"WARC/1.1{end}WARC-Type: "), F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"{end}WARC-Record-ID: <{_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{end}WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{end}WARC-Target-URI: "), uri,
        F.when(is_revisit, F.concat(F.lit(f"{end}WARC-Profile: {_PROFILE}{end}WARC-Refers-To: <{_ID}"), F.col("first"), F.lit(">")))
        .otherwise(F.lit("")),
        F.lit(f"{end}WARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit(f"{end}Content-Type: application/http; msgtype=response{end}Content-Length: "), F.octet_length(block),
        F.lit(end * 2), block,
    )
    # Two line ends close a record, so a text file with that separator is a valid archive.
    (
        pages.join(broadcast_if_small(revisits), same, "left").select(record.alias("value"))
        .write.option("lineSep", end * 2).option("maxRecordsPerFile", records_per_file).text(path)
    )


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes, at: int) -> tuple[int, dict]:
    """The record at ``at``, as (end, fields); ValueError says which check failed."""
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        raise ValueError("header without end")
    head, start = _fields(data[at:head_end]), head_end + 4
    lines = data[at:head_end].split(b"\r\n")[1:]
    once = [n for n in (line.partition(b":")[0].lower() for line in lines) if n != b"warc-concurrent-to"]
    if len(set(once)) < len(once) or any(b":" not in line for line in lines):
        raise ValueError("header runs into another record")
    if not head.get("content-length", "").isdigit():
        raise ValueError("no length")
    end = start + int(head["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("no record end at the stated length")
    kind, block = head.get("warc-type", ""), data[start:end]
    payload, size = block, len(block)
    if head.get("content-type", "").startswith("application/http"):
        http, found, payload = block.partition(b"\r\n\r\n")
        stated = _fields(http).get("content-length", "")
        size = int(stated) if kind == "revisit" and stated.isdigit() else len(payload)
        if not found:
            raise ValueError("no end of the HTTP header")
    method, _, digest = head.get("warc-payload-digest", "").partition(":")
    if kind != "revisit" and method == "sha256" and hashlib.sha256(payload).hexdigest() != digest.lower():
        raise ValueError("payload differs from its digest")
    return end + 4, {
        "record_type": kind, "record_id": head.get("warc-record-id", "").strip("<>"), "target_uri": head.get("warc-target-uri"),
        "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
        "payload_digest": digest.lower() if method == "sha256" else hashlib.sha256(payload).hexdigest(),
        "payload_bytes": size, "payload": payload,
    }


def _unzip(data: bytes, at: int, block: int = _BLOCK) -> tuple[bytes, int | None, str]:
    """What can be unpacked of the gzip member at ``at``, where the member ends (None
    if that can't be told), and the problem met."""
    unzip, parts, fed = zlib.decompressobj(31), [], at
    try:
        while not unzip.eof and fed < len(data):
            parts.append(unzip.decompress(data[fed : fed + block]))
            fed += block
    except zlib.error as e:
        if block > _SMALL_BLOCK:  # the block with the damage may have begun well
            return _unzip(data, at, _SMALL_BLOCK)
        return b"".join(parts), None, f"gzip member: {e}"
    if not unzip.eof:
        return b"".join(parts), None, "gzip member without end"
    return b"".join(parts), min(fed, len(data)) - len(unzip.unused_data), ""


def _unpacked(plain: bytes) -> tuple[list[dict], str]:
    """All valid records of unpacked bytes, and the first problem among them."""
    at, records, problem = 0, [], ""
    while at < len(plain):
        try:
            at, record = parse_record(plain, at)
            records.append(record)
        except ValueError as e:
            problem = problem or str(e)
            after = _VERSION.search(plain, at + 1)
            at = after.start() if after else len(plain)
    return records, problem


def _read(data: bytes, at: int) -> tuple[list[dict], int | None, str]:
    """Records of the gzip member at ``at``, or the plain record there, their end and problem."""
    if data[at : at + 2] == b"\x1f\x8b":
        plain, end, problem = _unzip(data, at)
        records, inner = _unpacked(plain)
        return records, end, problem or inner
    try:
        end, record = parse_record(data, at)
        return [record], end, ""
    except ValueError as e:
        return [], None, str(e)


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive, and a ``gap`` for each damaged stretch.

    Every record has the offset and length of its bytes, or of its gzip member. A
    member with records and damage gives the records, then a gap for the member.
    """

    def gap(begin: int, end: int, problem: str) -> dict:
        return {"record_type": "gap", "offset": begin, "length": end - begin, "problem": problem}

    at, lost, first_problem = 0, None, ""
    while at < len(data):
        records, end, problem = _read(data, at)
        if end is None:
            after = _START.search(data, at + 1)
            end = after.start() if after else len(data)
        if problem and not records:
            if lost is None:
                lost, first_problem = at, problem
        else:
            if lost is not None:
                yield gap(lost, at, first_problem)
                lost = None
            for record in records:
                yield record | {"offset": at, "length": end - at}
            if problem:
                yield gap(at, end, problem)
        at = end
    if lost is not None:
        yield gap(lost, at, first_problem)


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of the WARC files under ``path``, with ``RECORD``'s columns.

    Each file is read whole by one task. A damaged stretch is a row of type
    ``gap`` with its offset, length and problem. Without ``payloads`` that
    column is null. Empty files have no rows.
    """
    names = [field.split()[0] for field in RECORD.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[field.split()[1]]) for name, field in zip(names, RECORD.split(", "), strict=True)])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, held = [], 0
                for record in salvage(content.as_py()):
                    payload = record.pop("payload", None) if not payloads else record.get("payload")
                    rows.append(record | {"file": file.as_py()})
                    held += len(payload) if payloads and payload else 0
                    if len(rows) >= 10_000 or held > 16_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, RECORD)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in the warehouse and list the records read back."""
    path = f"{warehouse_root(spark)}/page-archive-{uuid.uuid4().hex}"
    write_archive(read_table(spark, root, "pages"), path)

    def page(column: str) -> Column:
        return F.substring_index(column, ":", -1).try_cast("long")

    records = read_archive(spark, path, payloads=False)
    broken = F.raise_error(F.concat(F.lit("damaged archive: "), F.col("file"), F.lit(": "), F.col("problem")))
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        F.when(F.col("record_type") == "gap", broken.cast("string")).otherwise(F.col("record_type")).alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
