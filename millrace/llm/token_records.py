"""Token ids as length-delimited binary records, with a separate offset index for shuffled reads.

A file starts with 8 bytes that name the format and the width of an id (2 or 4 bytes). Each
record is framed as: length (8 bytes), masked CRC-32 of these, ids, masked CRC-32 of the ids; all
little-endian. Files follow each other in ascending order of document ids. The index, a Parquet
table, holds file, offset and length of each document's record, so that a reader can fetch
records in any order. Only files that the index names belong to the data set: a task that
was lost and run again leaves at most an unnamed file behind.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from millrace.llm.files import create, open_random
from millrace.llm.words import TokenMemory, encode_texts

MAGIC = {2: b"TOKREC02", 4: b"TOKREC04"}
FRAME = 16
INDEX_SCHEMA = "part int, file string, offset long, length long"


def masked(data: bytes) -> bytes:
    """CRC-32 rotated and shifted, so that checksums of data that holds checksums stay sound."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF).to_bytes(4, "little")


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return length + masked(length) + payload + masked(payload)


def unframe(record: bytes) -> bytes:
    """The payload of one framed record; an error if a length or checksum is wrong."""
    length, payload = record[:8], record[12:-4]
    if int.from_bytes(length, "little") != len(payload) or record[8:12] != masked(length) or record[-4:] != masked(payload):
        raise ValueError("damaged token record")
    return payload


class Encoder:
    """A tokenizer file of the tokenizers library, run once for each new word of a batch."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        split, merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        letters_stay = tokenizer.normalizer is None and not any(t.content.strip().isalpha() for t in tokenizer.get_added_tokens_decoder().values())

        def encode(part: str) -> bytes:
            if letters_stay and part.removeprefix(" ").isalpha():  # no normalizing and no added tokens: the last two steps are all
                pieces = [part.replace(" ", "\u0120")] if part.isascii() else [piece for piece, _ in split(part)]
                return self._pack([token.id for piece in pieces for token in merge(piece)])
            return self._pack(tokenizer.encode(part, add_special_tokens=False).ids)

        self.known = TokenMemory(encode)

    def _pack(self, ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def encode(self, texts: Iterable[str | None], end: int) -> Iterator[bytes]:
        """The packed ids of each text (None: empty), with the id ``end`` behind them."""
        last = self._pack([end])
        return (ids + last for ids in encode_texts((text or "" for text in texts), self.known))


@lru_cache(maxsize=2)
def load(path: str) -> Encoder:
    """The encoder of a tokenizer file, made once in each worker."""
    return Encoder(path)


def _as_text(rows: DataFrame, id: str) -> DataFrame:
    """pandas would turn a column of integers with nulls into rounded floats."""
    return rows.withColumn(id, F.col(id).cast("string"))


def write_records(docs: DataFrame, tokenizer: str, folder: str, end: int = 2, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text (null: empty), append the id ``end`` and write the records under ``folder``.

    Returns the index, read back from ``folder``/index: the document id, ``part`` (rank of the file), ``file``,
    ``offset`` and ``length`` of the framed record. Rows without an id come first; rows
    that share one stand next to each other. ``tokenizer`` must be byte-level BPE without a prefix space.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task = load(tokenizer), TaskContext.get()
        part, uri, offset = task.partitionId(), f"{folder}/records/part-{task.partitionId():06d}-{task.taskAttemptId()}.tok", 8
        with create(uri) as out:
            out.write(MAGIC[encoder.width])
            for batch in batches:
                rows = []
                for key, ids in zip(batch[id], encoder.encode(batch["_text"], end)):
                    record = frame(ids)
                    out.write(record)
                    rows.append((key, part, uri, offset, len(record)))
                    offset += len(record)
                yield pd.DataFrame(rows, columns=[id, "part", "file", "offset", "length"])

    ordered = docs.select(F.col(id), F.col(text).alias("_text")).repartitionByRange(id).sortWithinPartitions(id)
    index = _as_text(ordered, id).mapInPandas(write, f"`{id}` string, {INDEX_SCHEMA}")
    index.withColumn(id, F.col(id).cast(docs.schema[id].dataType)).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, id: str = "doc_id") -> DataFrame:
    """``(id, part, offset, ids)`` for each row of an index, or of any selection of its rows.

    ``ids`` are packed unsigned 32-bit integers. Lengths and checksums are verified.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, rows in batch.groupby("file", sort=False):
                with open_random(uri) as file:
                    width = {magic: width for width, magic in MAGIC.items()}[file.read_at(8, 0)]
                    for start in range(0, len(rows), 500):
                        some = rows.iloc[start:start + 500]
                        ids = [np.frombuffer(unframe(file.read_at(n, at)), f"<u{width}").astype("<u4").tobytes()
                               for at, n in zip(some["offset"], some["length"])]
                        yield some[[id, "part", "offset"]].assign(ids=ids)

    records = _as_text(index, id).mapInPandas(read, f"`{id}` string, part int, offset long, ids binary")
    return records.withColumn(id, F.col(id).cast(index.schema[id].dataType))


def with_starts(records: DataFrame) -> DataFrame:
    """Records with ``n_tokens`` and ``start``, the number of ids in all records before them.

    A running sum inside each file is shifted by the totals of the files before it.
    """
    sized = records.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")).drop("ids")
    inside = Window.partitionBy("part").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    files = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (sized.groupBy("part").agg(F.sum("n_tokens").alias("total"))
              .select("part", F.coalesce(F.sum("total").over(files), F.lit(0)).alias("before")))
    return (sized.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("inside")).drop("before", "inside"))
