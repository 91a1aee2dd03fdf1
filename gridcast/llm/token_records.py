"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record file holds one record per document:

    length of the payload       8 bytes
    masked CRC-32 of the length 4 bytes
    payload                     1 byte: 1 if the document has a key, else 0
                                8 bytes: the key; then the ids, 2 or 4 bytes each
    masked CRC-32 of payload    4 bytes

Numbers are little-endian; ids take 2 bytes when the vocabulary allows. The
index file beside it holds the 8-byte offset of every record, so a reader can
visit records in any order. A checksum is masked (rotated, then shifted by a
constant) so that data holding checksums keeps its own checksum meaningful.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.batches import text_slices
from gridcast.llm.shared_files import run_folder, store, write_file
from gridcast.llm.token_pieces import encoder

HEAD, HEAD_BYTES = "<QI", 12
KEY, KEY_BYTES = "<Bq", 9


def masked_checksum(data) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around a payload."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))))


def _next_payload(file, path: str) -> bytes | None:
    """The payload of the record at the file's position, None at its end; ValueError on a wrong checksum."""
    head = file.read(HEAD_BYTES)
    if not head:
        return None
    if len(head) == HEAD_BYTES:
        length, check = struct.unpack(HEAD, head)
        if check == masked_checksum(head[:8]):
            payload, end = file.read(length), file.read(4)
            if end == struct.pack("<I", masked_checksum(payload)):
                return payload
    raise ValueError(f"damaged record in {path}")


def read_records(path: str) -> Iterator[bytes]:
    """The payloads of a record file in order; raises ValueError on a wrong checksum."""
    system, inner = store(path)
    with system.open_input_stream(inner, buffer_size=1 << 20) as file:
        while (payload := _next_payload(file, path)) is not None:
            yield payload


def read_record_at(path: str, offset: int) -> bytes | None:
    """The payload of the record that the index places at ``offset``; raises ValueError on a wrong checksum."""
    system, inner = store(path)
    with system.open_input_file(inner) as file:
        file.seek(offset)
        return _next_payload(file, path)


def write_token_records(docs: DataFrame, tokenizer_file: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids as record files in ascending key order.

    Returns one row per file: ``part`` (their order), ``path``, ``n_records``,
    ``n_ids``, ``width`` (bytes per id) and ``start``, the ids in all files before it. Null keys
    come first, equal keys in the order of a hash of their text. A null or
    empty text is a record with only the end id; an empty table writes no
    files. A task that is run again writes files of new names, and only files
    of successful tasks are listed.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    described = json.loads(spec)
    top = max([*described["model"]["vocab"].values(), *[t["id"] for t in described["added_tokens"]], end_id])
    kind = np.dtype("<u2" if top < 1 << 16 else "<u4")
    shared = spark.sparkContext.broadcast(spec)
    letter = "H" if kind.itemsize == 2 else "I"
    folder = run_folder(spark, "token-records")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.rec"
        offsets, ids = [0], 0

        def records():
            nonlocal ids
            for batch in batches:
                for rows, texts in text_slices(batch, "text"):
                    for number, value in zip(rows.column(0).to_pylist(), texts.to_pylist()):
                        packed = array(letter, [*encode(value.decode("utf-8", "replace")), end_id]).tobytes()
                        record = frame(struct.pack(KEY, number is not None, number or 0) + packed)
                        ids += len(packed) // kind.itemsize
                        offsets.append(offsets[-1] + len(record))
                        yield record

        stream = records()
        first = next(stream, None)
        if first is None:
            return
        write_file(path, (r for rest in ([first], stream) for r in rest))
        write_file(path.removesuffix(".rec") + ".idx", [np.array(offsets[:-1], "<u8").tobytes()])
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_records": len(offsets) - 1, "n_ids": ids, "width": kind.itemsize}])

    ordered = (
        docs.select(F.col(f"`{key}`").cast("bigint").alias("key"), F.col(f"`{text}`").alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").drop("tie")
    )
    files = ordered.mapInArrow(write, "part long, path string, n_records long, n_ids long, width long").checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_records(files: DataFrame) -> DataFrame:
    """Read record files back: per document its key, where its ids start, their number and their CRC-32.

    ``files`` are rows of ``write_token_records``. The checksum is over all
    ids, the end id included, as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start, rows = file["start"], []
                for payload in read_records(file["path"]):
                    known, key = struct.unpack(KEY, payload[: KEY_BYTES])
                    ids = np.frombuffer(payload, f"<u{file['width']}", offset=KEY_BYTES)
                    rows.append((key if known else None, start, len(ids), zlib.crc32(ids.astype("<u4"))))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield table(rows)
                        rows = []
                yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")
