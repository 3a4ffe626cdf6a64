"""Read and write a tokenized corpus as Simple-8b encoded binary files, sorted by ascending `doc_id`.

A corpus is a folder containing `shards/*.s8b` and a Parquet table `index`. A shard is a sequence of frames, each
holding complete documents. The index has one row per frame and is written last: files it does not reference,
such as output from failed tasks, are not part of the corpus. All numbers in a frame are little-endian:

    header           "S8B1", then as uint32: CRC-32 of the body, documents, blocks, words, escapes
    doc_ids          int64[documents]
    id_offsets       int64[documents + 1]   start offset of each document's token ids in the frame
    words            uint64[words]
    word_offsets     uint32[blocks + 1]
    escape_offsets   uint32[blocks + 1]
    escapes          uint32[escapes]
"""

import itertools
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from lumenfold.functions.columns import nested_literal
from lumenfold.llm import simple8b
from lumenfold.llm.arrays import to_binary
from lumenfold.llm.corpus import (
    CHUNK_BYTES,
    Columns,
    byte_slices,
    prepare_documents,
    map_columns,
)
from lumenfold.llm.exchange import settle, share, task_count
from lumenfold.llm.tokens import ID_TYPE, TextEncoder
from lumenfold.sources.folders import Folder

READ_TASK_BYTES = 64 * 2**20
_MAGIC = b"S8B1"
_HEADER_FORMAT = "<4s5I"
_SECTION_TYPES = ("<i8", "<i8", "<u8", "<u4", "<u4", "<u4")
_INDEX_SCHEMA = (
    "shard int, file string, position bigint, bytes bigint, first_doc_id bigint, last_doc_id bigint, "
    "start bigint, n_tokens bigint"
)


@dataclass(frozen=True)
class Frame:
    doc_ids: np.ndarray
    id_offsets: np.ndarray
    coded: simple8b.EncodedBlocks

    def to_bytes(self) -> bytes:
        coded = self.coded
        sections = (
            self.doc_ids,
            self.id_offsets,
            coded.words,
            coded.word_offsets,
            coded.escape_offsets,
            coded.escapes,
        )
        body = b"".join(
            array.astype(dtype).tobytes()
            for array, dtype in zip(sections, _SECTION_TYPES, strict=True)
        )
        counts = (
            len(self.doc_ids),
            len(coded.word_offsets) - 1,
            len(coded.words),
            len(coded.escapes),
        )
        return struct.pack(_HEADER_FORMAT, _MAGIC, zlib.crc32(body), *counts) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> "Frame":
        magic, checksum, num_docs, num_blocks, words, escapes = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        body = memoryview(data)[struct.calcsize(_HEADER_FORMAT) :]
        if magic != _MAGIC or checksum != zlib.crc32(body):
            raise ValueError("a frame of a token file is damaged")
        counts = (
            num_docs,
            num_docs + 1,
            words,
            num_blocks + 1,
            num_blocks + 1,
            escapes,
        )
        sections = []
        for count, dtype in zip(counts, _SECTION_TYPES, strict=True):
            sections.append(np.frombuffer(body, dtype, count))
            body = body[sections[-1].nbytes :]
        doc_ids, id_offsets, words, word_offsets, escape_offsets, escapes = sections
        return cls(
            doc_ids,
            id_offsets,
            simple8b.EncodedBlocks(word_offsets, escape_offsets, words, escapes),
        )


def write_token_files(
    docs: DataFrame, path: str, encoder: TextEncoder, *, frame_bytes: int = CHUNK_BYTES
) -> None:
    """Encode `docs` (doc_id, text) into a new folder, which PyArrow must be able to open on the executors.

    Documents are range-partitioned by id, and each partition is streamed to one shard, `frame_bytes` of text at a
    time. Null or empty text is stored as just the end-of-text id, a very long text gets its own frame, and duplicate
    rows are dropped. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    root = Folder(spark, path)
    if root.names():
        raise FileExistsError(f"{path} is not empty")
    shards_uri = (root / "shards").create().uri()
    encoder_bc = share(spark, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch[first:end]
            for batch in batches
            for first, end in byte_slices(batch["text"], frame_bytes)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        shard, start = TaskContext.get().partitionId(), 0
        name = f"{shard:06d}-{uuid.uuid4().hex}.s8b"
        fs, folder = FileSystem.from_uri(shards_uri)
        with fs.open_output_stream(f"{folder}/{name}") as output:
            for chunk in itertools.chain([first_chunk], chunks):
                doc_ids, position = chunk["doc_id"].to_numpy(), output.tell()
                ids, offsets = encoder_bc.value.encode(chunk["text"])
                size = output.write(
                    Frame(doc_ids, offsets, simple8b.encode(ids)).to_bytes()
                )
                yield [
                    [value]
                    for value in (
                        shard,
                        name,
                        position,
                        size,
                        doc_ids[0],
                        doc_ids[-1],
                        start,
                        len(ids),
                    )
                ]
                start += len(ids)

    sorted_docs = (
        prepare_documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    frames = settle(map_columns(sorted_docs, write_shard, _INDEX_SCHEMA))
    totals = dict(frames.groupBy("shard").sum("n_tokens").collect())
    shard_offsets = itertools.accumulate(
        (totals.get(shard, 0) for shard in range(max(totals, default=0))), initial=0
    )
    start = col("start") + get(
        nested_literal(list(shard_offsets), "array<bigint>"), "shard"
    )
    frames.withColumn("start", start).write.parquet((root / "index").path)


def read_token_files(
    spark: SparkSession,
    path: str,
    *,
    first_id: int = -(2**63),
    last_id: int = 2**63 - 1,
) -> DataFrame:
    """Read a corpus as `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`.

    If `first_id` or `last_id` is set, only the frames in that range are read, and only the blocks in it are decoded.
    A corrupt frame raises an error.
    """
    root = Folder(spark, path)
    shards_uri = (root / "shards").uri()
    index = spark.read.schema(_INDEX_SCHEMA).parquet((root / "index").path)
    pruned_index = index.where(
        (col("last_doc_id") >= first_id) & (col("first_doc_id") <= last_id)
    )

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, folder = FileSystem.from_uri(shards_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{folder}/{entry['file']}") as source:
                frame = Frame.from_bytes(
                    source.read_at(entry["bytes"], entry["position"])
                )
            first = np.searchsorted(frame.doc_ids, first_id)
            end = max(first, np.searchsorted(frame.doc_ids, last_id, "right"))
            offsets = frame.id_offsets[first : end + 1]
            ids = simple8b.decode(frame.coded, offsets[0], offsets[-1]).astype(
                ID_TYPE, copy=False
            )
            starts = entry["start"] + offsets[:-1]
            yield frame.doc_ids[first:end], starts, np.diff(offsets), to_binary(
                ids, offsets - offsets[0]
            )

    num_tasks = task_count(
        spark, pruned_index.agg(F.sum("bytes")).first()[0] or 0, READ_TASK_BYTES
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_columns(pruned_index.repartition(num_tasks), read_frames, schema)
