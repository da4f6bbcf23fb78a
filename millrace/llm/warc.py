"""Write web pages as WARC archives and put their records together again.

Each response record holds an HTTP response whose body is sent in chunks. A block longer than
the segment size is continued in further records, which name the first one as their origin.
The reader groups continuation records by that origin, orders them by segment number, checks
the total length and decodes the chunked framing. A page whose payload an earlier page already
has is written as a revisit record that refers to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType, StringType

from millrace.llm.files import create, open_stream

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, record_id string, refers_to_record string, url string, segment int, total_length long, block binary"
CHUNK = 1 << 15


def record_id(page: int, digest: str) -> str:
    """The record that has a page's payload: the same on every run, so that other files can refer to it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page} {digest}')}>"


def chunked(body: bytes) -> bytes:
    """HTTP/1.1 chunked transfer framing."""
    parts = (body[i:i + CHUNK] for i in range(0, len(body), CHUNK))
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The body inside chunked framing; an error if it is cut off."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if framed[at:at + 2] != b"\r\n":
            raise ValueError("chunk of wrong length")
        parts.append(framed[line + 2:at])
        at += 2


def http_body(block: bytes) -> bytes:
    """The payload of an HTTP response block."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def one_record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    """A compressed WARC record; each is a gzip member of its own. Fields that are None are left out."""
    lines = {"WARC-Type": kind, **fields, "Content-Length": len(block)}
    head = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in lines.items() if v is not None)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def page_records(page: int | None, url: str | None, body: bytes, digest: str, named: bool, original: int | None,
                 segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in as many segments as it takes.

    ``digest`` is the payload's SHA-1 in hex. Only a ``named`` page can be referred to; the others,
    of which several may be equal, get random record ids.
    """
    own = record_id(page, digest) if named else f"<urn:uuid:{uuid.uuid4()}>"
    fields = {"WARC-Record-ID": own, "WARC-Target-URI": url, "Page-ID": page,
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
              "Content-Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if original is not None:
        yield one_record("revisit", fields | {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(original, digest)}, head)
        return
    block = head + chunked(body)
    segments = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(segments) == 1:
        yield one_record("response", fields, block)
        return
    yield one_record("response", fields | {"WARC-Segment-Number": 1}, segments[0])
    for number, part in enumerate(segments[1:], 2):
        yield one_record("continuation", {
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{own} {number}')}>", "WARC-Target-URI": url,
            "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(segments) else None}, part)


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 1 << 14, least_bytes: int = 0,
                   id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write ``pages`` into archives, one for each task, and return the list of files (``file``, ``pages``).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    id is written in full and the others refer to it; of equal rows with that id, one is. A null html is
    an empty payload. Pages without an id are written in full unless another page with an id has their
    payload. Files that a lost task left behind are not in the list.
    """
    bodies = pages.select(F.col(id).cast("long").alias("page"), F.col(url).alias("url"),
                          F.coalesce(html, F.lit("")).alias("html"), F.sha1(F.coalesce(html, F.lit(""))).alias("digest"))
    shared, row = F.octet_length("html") >= least_bytes, F.struct("page", "url")
    known = F.when(F.col("page").isNotNull(), row)
    repeated = (bodies.where(shared).groupBy("digest", "page", "url").agg(F.count("*").alias("n"))
                .groupBy("digest").agg(F.min(known).alias("first"), F.min_by("n", known).alias("copies"), F.sum("n").alias("n"))
                .where("n > 1 and first is not null").drop("n").checkpoint())

    def plan(rows: DataFrame, full: Column) -> DataFrame:
        # ids travel as text: pandas would turn integers with nulls into rounded floats
        return rows.select(F.col("page").cast("string"), "url", F.when(full, F.col("html")).otherwise("").alias("html"), "digest",
                           (full & shared & F.col("page").isNotNull()).alias("named"),
                           F.when(~full, F.col("first.page").cast("string")).alias("original"))

    marked, first = bodies.join(repeated, "digest", "left"), row.eqNullSafe(F.col("first"))
    planned = plan(marked.where(~first | (F.coalesce("copies", F.lit(1)) == 1)), F.col("first").isNull() | first)
    copied = repeated.where("copies > 1")
    if not copied.isEmpty():
        # nothing tells equal rows apart, so they are counted and dealt out anew
        once = bodies.where(shared).groupBy("digest", "page", "url").agg(F.any_value("html").alias("html"))
        numbered = once.join(copied, "digest").where(first).withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        planned = planned.unionByName(plan(numbered, F.col("number") == 1))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, n = TaskContext.get(), 0
        uri = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        with create(uri) as out:
            for batch in batches:
                for page, address, body, digest, named, original in zip(*(batch[c] for c in planned_columns)):
                    for record in page_records(_id(page), address, body.encode(), digest, named, _id(original), segment_bytes):
                        out.write(record)
                n += len(batch)
        yield pd.DataFrame({"file": [uri], "pages": [n]})

    planned_columns = planned.columns
    return planned.mapInPandas(write, "file string, pages long").checkpoint()


def _id(value: str | None) -> int | None:
    return None if value is None else int(value)


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) != int(fields["content-length"]):
            raise ValueError("archive ends inside a record")
        yield fields, block


def read_records(archives: DataFrame, segmented: bool) -> DataFrame:
    """The response and revisit records in the files of column ``file``: those in one piece, or
    (``segmented``) the pieces of the others under the record id of the first."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["file"]:
                rows, size = [], 0
                with open_stream(uri) as packed, gzip.open(packed) as stream:
                    for fields, block in parse_records(stream):
                        get = fields.get
                        if ("warc-segment-number" in fields) != segmented or get("warc-type") not in ("response", "revisit", "continuation"):
                            continue
                        number = lambda name: int(fields[name]) if name in fields else None
                        rows.append((number("page-id"), get("warc-segment-origin-id", get("warc-record-id")), get("warc-refers-to"),
                                     get("warc-target-uri"), number("warc-segment-number"), number("warc-segment-total-length"), block))
                        size += len(block)
                        if size > 1 << 24:
                            yield _frame(rows)
                            rows, size = [], 0
                yield _frame(rows)

    # a given number of partitions, as Spark would merge those that hold only a few names
    return archives.select("file").repartition(max(1, archives.count())).mapInPandas(read, RECORD)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=[f.split()[0] for f in RECORD.split(", ")])
    return table.astype({c: "Int64" for c in ("page_id", "segment", "total_length")})


@F.pandas_udf(BinaryType())
def _joined(parts: pd.Series) -> pd.Series:
    return parts.map(b"".join)


@F.pandas_udf(BinaryType())
def _http_bodies(blocks: pd.Series) -> pd.Series:
    return blocks.map(lambda block: None if block is None else http_body(block))


@F.pandas_udf(StringType())
def _digests(payloads: pd.Series) -> pd.Series:
    return payloads.map(lambda body: None if body is None else base64.b32encode(hashlib.sha1(body).digest()).decode())


def joined_segments(pieces: DataFrame) -> DataFrame:
    """Segmented records in one piece. A missing segment or wrong total length is an error."""
    whole = pieces.groupBy("record_id").agg(
        F.max("page_id").alias("page_id"), F.max("refers_to_record").alias("refers_to_record"), F.max("url").alias("url"),
        F.max("total_length").alias("total_length"), F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    joined = whole.withColumn("block", _joined(F.transform("parts", lambda part: part["block"])))
    complete = (F.element_at("parts", -1)["segment"] == F.size("parts")) & (F.octet_length("block") == F.col("total_length"))
    failure = F.raise_error(F.concat(F.lit("incomplete record "), "record_id")).cast("binary")
    return joined.select("page_id", "record_id", "refers_to_record", "url", F.lit(None).cast("int").alias("segment"),
                         "total_length", F.when(F.coalesce(complete, F.lit(False)), F.col("block")).otherwise(failure).alias("block"))


def read_pages(archives: DataFrame) -> DataFrame:
    """``(page_id, url, record_id, refers_to_record, payload)`` for each response and revisit record.

    The payload of a revisit is null; ``refers_to_record`` leads to the record that has it.
    """
    records = read_records(archives, False).unionByName(joined_segments(read_records(archives, True)))
    block = F.when(F.col("refers_to_record").isNull(), F.col("block"))
    return records.select("page_id", "url", "record_id", "refers_to_record", _http_bodies(block).alias("payload"))


def resolved_pages(archives: DataFrame) -> DataFrame:
    """Size and digest of every page's payload, with revisits resolved:
    ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``."""
    found = read_pages(archives).select("page_id", "record_id", "refers_to_record", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                        _digests("payload").alias("payload_digest")).checkpoint()
    full = found.where("refers_to_record is null")
    origin = full.select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = found.where("refers_to_record is not null").select("page_id", "refers_to_record").join(origin, "refers_to_record", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (full.select("page_id", "payload_bytes", "payload_digest", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
            .unionByName(revisits.withColumn("record_type", F.lit("revisit")).select(*columns)))
