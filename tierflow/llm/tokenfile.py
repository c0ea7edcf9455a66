"""Token ids of a corpus on disk, in bit-plane shuffled blocks.

A token table is a folder of Parquet files with one row per chunk.  A chunk
holds the ids of whole documents, in the order of their ids, cut into blocks of
a fixed number of 32-bit ids.  Each block is transposed: first the lowest byte of
all ids, then the second, and so on.  Bytes of one plane resemble each other, so
each plane is compressed alone with zstandard.  The other columns are the chunk
index: which documents a chunk holds, how long each is, and where in the shard
the chunk starts.  Any chunk can be read without the others, and Spark's writer
takes care of retried tasks and of any file system.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)
from tokenizers import Tokenizer

from .bpe import WordEncoder, character_runs, read_definition
from .textarrays import blocks

#: Ids of one block, each of whose planes is compressed alone.
BLOCK_IDS = 1 << 16
#: A chunk ends with the document that brings it to this many ids.
CHUNK_IDS = 1 << 18
PLANES = 4


def shuffle_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of each block of ids, block by block."""
    pack = zstandard.ZstdCompressor(level=1).compress
    planes = []
    for first in range(0, len(ids), BLOCK_IDS):
        block = ids[first : first + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, PLANES)
        planes += [pack(np.ascontiguousarray(block[:, k]).tobytes()) for k in range(PLANES)]
    return planes


def unshuffle_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`shuffle_planes` stored."""
    unpack, parts = zstandard.ZstdDecompressor().decompress, [np.empty(0, "<u4")]
    for first in range(0, len(planes), PLANES):
        rows = [np.frombuffer(unpack(p), np.uint8) for p in planes[first : first + PLANES]]
        parts.append(np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel())
    return np.concatenate(parts)


@lru_cache(maxsize=2)
def _library_encoder(definition: str, runs: bytes) -> WordEncoder:
    """Encodes with the tokenizers library; words seen before come from memory.

    ``runs`` are the pickled :func:`character_runs`, which take seconds to find out.
    """
    library = Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()

    special = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
    sizes = np.zeros(1 + max(library.get_vocab().values()), np.int64)  # bytes that each id stands for
    for token, i in library.get_vocab().items():
        sizes[i] = len(token.encode()) if token in special else len(token)

    def encode_new(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw, ends = data.tobytes(), np.cumsum(lengths)
        borders = [0, *ends.tolist()]
        words = [raw[a:b].decode() for a, b in pairwise(borders)]
        # All words as one input: as a batch, each gets its own result, and threads that compete with other tasks.
        made = library.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(made[0].ids, np.int64)
        return ids, np.diff(np.searchsorted(np.cumsum(sizes[ids]), ends, "right"), prepend=0)

    return WordEncoder(special, pickle.loads(runs), encode_new)


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode every whole text, end each document with ``end_id`` and write all in order of their ids.

    NULL texts count as empty: such a document is its end id alone.  Documents
    with one id lie side by side in any order; NULL ids come first.  Other
    columns are ignored.  An empty table gives an empty token table.
    """
    definition, runs = read_definition(tokenizer), pickle.dumps(character_runs())
    id_type = docs.schema[doc_id].dataType
    schema = StructType(
        [
            StructField("shard", IntegerType()),
            StructField("first", LongType()),
            StructField("n_ids", LongType()),
            StructField("doc_ids", ArrayType(id_type)),
            StructField("lengths", ArrayType(IntegerType())),
            StructField("planes", ArrayType(BinaryType())),
        ]
    )

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, written = _library_encoder(definition, runs), TaskContext.get().partitionId(), 0
        names: list[pa.Array] = []
        lengths: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        types = None

        def chunk() -> pa.RecordBatch:
            nonlocal written
            flat = np.concatenate(ids)
            row = [[shard], [written], [len(flat)], None, [np.concatenate(lengths)], [shuffle_planes(flat)]]
            doc_ids = pa.concat_arrays(names)
            made = [pa.array(x, t) for x, t in zip(row[:3], (pa.int32(), pa.int64(), pa.int64()), strict=True)]
            made.append(pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids))
            made += [pa.array(row[4], pa.list_(pa.int32())), pa.array(row[5], pa.list_(pa.binary()))]
            written += len(flat)
            for held in (names, lengths, ids):
                held.clear()
            return pa.RecordBatch.from_arrays(made, schema.fieldNames())

        for batch in batches:
            for first, end, data, borders in blocks(batch.column(1), CHUNK_IDS * 2):
                plain, ends = encoder.encode(data, borders)
                names.append(batch.column(0)[first:end])
                lengths.append((np.diff(ends) + 1).astype(np.int32))
                ids.append(np.insert(plain, ends[1:], end_id))
                if sum(map(len, ids)) >= CHUNK_IDS:
                    yield chunk()
        if ids:
            yield chunk()

    ordered = docs.select(doc_id, text).repartitionByRange(F.col(doc_id)).sortWithinPartitions(doc_id)
    ordered.mapInArrow(chunks, schema).write.option("compression", "uncompressed").parquet(path)


def read_tokens(spark: SparkSession, path: str, doc_id: str = "doc_id") -> DataFrame:
    """Documents of a token table: id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, end id included, for ``numpy.frombuffer``.
    """
    table = spark.read.parquet(path)
    id_type = table.schema["doc_ids"].dataType.elementType
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = table.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    schema = StructType(
        [
            StructField(doc_id, id_type),
            StructField("start", LongType()),
            StructField("n_tokens", LongType()),
            StructField("ids", BinaryType()),
        ]
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(name)[k] for name in ("doc_ids", "lengths", "planes", "first")}
                lengths = row["lengths"].values.to_numpy(zero_copy_only=False).astype(np.int64)
                borders = np.r_[0, np.cumsum(lengths)]
                flat = unshuffle_planes(row["planes"].as_py())
                raw = pa.Array.from_buffers(
                    pa.binary(), len(lengths), [None, pa.py_buffer((borders * 4).astype(np.int32)), pa.py_buffer(flat)]
                )
                start = borders[:-1] + row["first"].as_py() + batch.column("shard_start")[k].as_py()
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(start), pa.array(lengths), raw], schema.fieldNames()
                )

    # One row per shard, and a shard is a partition of the write: small at any size.
    return table.join(F.broadcast(shards), "shard").mapInArrow(documents, schema)
