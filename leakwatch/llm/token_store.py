"""Token ids of a corpus in compressed files that decode in parallel."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakwatch.llm import rans
from leakwatch.llm.tokens import encode_texts, load_encoder, runs_of, tokenizer_path

BLOCK_IDS = 1 << 20
SEGMENT_IDS = 1 << 22
_BLOCK = "struct<doc_ids: binary, lengths: binary, states: binary, words: binary, crc32: long>"
SEGMENT_SCHEMA = f"part int, number int, ids long, frequencies binary, blocks array<{_BLOCK}>"


def _segment(part: int, number: int, docs: list[tuple]) -> pa.RecordBatch:
    """A row of the file: one frequency table and the blocks that share it."""
    table = rans.frequency_table(np.concatenate([ids for _, ids in docs]))
    blocks, at = [], 0
    while at < len(docs):
        end = at + 1
        size = len(docs[at][1])
        while end < len(docs) and size + len(docs[end][1]) <= BLOCK_IDS:
            size, end = size + len(docs[end][1]), end + 1
        ids = np.concatenate([ids for _, ids in docs[at:end]])
        states, words = rans.encode(ids, table)
        blocks.append({
            "doc_ids": b"".join(b"\0" * 9 if doc_id is None else b"\1" + doc_id.to_bytes(8, "little", signed=True)
                                for doc_id, _ in docs[at:end]),
            "lengths": np.array([len(ids) for _, ids in docs[at:end]], np.int64).tobytes(),
            "states": states.tobytes(), "words": words.tobytes(), "crc32": zlib.crc32(ids.tobytes())})
        at = end
    kind = pa.struct([("doc_ids", pa.binary()), ("lengths", pa.binary()), ("states", pa.binary()),
                      ("words", pa.binary()), ("crc32", pa.int64())])
    total = sum(len(ids) for _, ids in docs)
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([total], pa.int64()),
         pa.array([zlib.compress(table.astype(np.uint32).tobytes(), 1)]), pa.array([blocks], pa.list_(kind))],
        ["part", "number", "ids", "frequencies", "blocks"])


def write_token_ids(docs: DataFrame, path: str, end_id: int = 2, vocabulary: str | None = None) -> None:
    """Write the ids of all ``docs`` (doc_id, text) to ``path``, in ascending order of doc_id.

    A document is its text's ids and ``end_id``; null texts count as empty
    and null doc_ids come first. The files are Parquet. A row is a segment of
    about ``SEGMENT_IDS`` ids: a frequency table, counted over all of the
    segment, and the blocks that it encodes. Each block holds whole documents
    and starts from checkpointed lane states, so every block decodes alone,
    and its checksum tells whether it did so rightly. Spark commits the files
    of finished tasks only, so a lost executor leaves none half written.
    """
    file = tokenizer_path(vocabulary)

    def encoded(batches):
        encoder, part = load_encoder(file), TaskContext.get().partitionId()
        number, waiting, size = 0, [], 0
        for batch in batches:
            for run in runs_of(batch):
                flat, lengths = encode_texts(encoder, run.column("text"))
                ends = np.cumsum(lengths)
                flat = np.insert(flat, ends, end_id)
                ends += np.arange(1, len(ends) + 1)
                for doc_id, start, end in zip(run.column("doc_id").to_pylist(), ends - lengths - 1, ends):
                    waiting.append((doc_id, flat[start:end]))
                    size += end - start
                    if size >= SEGMENT_IDS:
                        yield _segment(part, number, waiting)
                        number, waiting, size = number + 1, [], 0
        if waiting:
            yield _segment(part, number, waiting)

    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(encoded, SEGMENT_SCHEMA).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of every document in the files at ``path``.

    ``start`` is the number of ids of all documents before it, ``ids`` are
    little-endian unsigned 32-bit integers. A block that does not decode to
    its checksum raises an error.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("part", "number", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def decoded(batches):
        for batch in batches:
            for start, packed, blocks in zip(*(batch.column(c) for c in ("start", "frequencies", "blocks"))):
                start = start.as_py()
                table = np.frombuffer(zlib.decompress(packed.as_py()), np.uint32).astype(np.uint64)
                for block in blocks:
                    block = block.as_py()
                    lengths = np.frombuffer(block["lengths"], np.int64)
                    ids = rans.decode(int(lengths.sum()), np.frombuffer(block["states"], np.uint64),
                                      np.frombuffer(block["words"], np.uint32), table)
                    if zlib.crc32(ids.tobytes()) != block["crc32"]:
                        raise ValueError(f"a block at id {start} does not match its checksum")
                    keys = np.frombuffer(block["doc_ids"], np.dtype([("known", "?"), ("doc_id", "<i8")]))
                    offsets = np.append(0, np.cumsum(lengths))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys["doc_id"].copy(), mask=~keys["known"]), pa.array(start + offsets[:-1]),
                        pa.array(lengths), pa.Array.from_buffers(pa.binary(), len(lengths), [
                            None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids)])],
                        ["doc_id", "start", "n_tokens", "ids"])
                    start += int(lengths.sum())

    return segments.join(starts, ["part", "number"]).select("start", "frequencies", "blocks") \
        .mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary")
