"""Passages that occur more than once, found by sorting suffixes column by column.

Any string of ``LENGTH`` bytes that starts in two places is to go, wherever the
places are.  To compare only what can be equal, every string is filed under an
anchor: the piece of ``ANCHOR`` bytes in it with the smallest hash.  Neighbouring
strings mostly share their anchor; such a run of strings is one short read of
the text around the anchor.  Equal strings have equal anchors at equal distance.

* A read that occurs twice as a whole is repeated throughout.
* Reads that share an anchor only go into a collection, lined up at the anchor.
  One symbol of every read is inserted per round, from the last column to the
  first.  Each round sorts the suffixes that start at that column by their first
  symbol, stably on the order of the round before, and updates the common
  prefixes of neighbours.  Neighbours with ``LENGTH`` bytes in common are repeats.
* Anchors with more than ``COLLECTION`` different reads have each of their
  strings hashed and counted instead, which needs no common task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from .frames import document_key, settled, unused
from .textarrays import BLOCK_BYTES, blocks, range_hash, running_hash

LENGTH = 400
ANCHOR = 32
#: Reads that are sorted together.
COLLECTION = 20_000

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])

_PLACE_BITS = np.uint64(24)


def anchored_runs(data: np.ndarray, borders: np.ndarray) -> list[np.ndarray]:
    """Runs of strings with one anchor: text, first start, end of the last string, anchor, anchor hash, hash of all."""
    if len(data) < LENGTH:
        return [np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64)]
    sums = running_hash(data)
    place = np.arange(len(data) - ANCHOR + 1)
    hashes = range_hash(sums, place, place + ANCHOR)
    # The smallest hash of each window, and of equal ones the leftmost: minima up to and from block borders.
    size, n = LENGTH - ANCHOR + 1, len(data) - LENGTH + 1
    packed = hashes >> _PLACE_BITS << _PLACE_BITS | place.astype(np.uint64)
    packed = np.r_[packed, np.full(-len(packed) % size, 2**64 - 1, np.uint64)].reshape(-1, size)
    upto = np.minimum.accumulate(packed, axis=1).ravel()
    onward = np.minimum.accumulate(packed[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(onward[:n], upto[size - 1 : size - 1 + n]) & np.uint64((1 << 24) - 1)).astype(np.int64)

    start = place[:n]
    text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))[:n]
    whole = start + LENGTH <= borders[text + 1]
    changed = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]
    first = np.flatnonzero(changed & whole)
    last = np.flatnonzero(np.r_[changed[1:] | ~whole[1:], True] & whole)
    at = anchor[first]
    return [text[first], first, last + LENGTH, at, hashes[at], range_hash(sums, first, last + LENGTH)]


def _runs(docs: DataFrame) -> DataFrame:
    longs = [StructField(name, LongType()) for name in ("start", "end", "anchor", "key", "read")]
    schema = StructType([docs.schema["document"], *longs])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, borders in blocks(batch.column(1)):
                for offset in range(0, len(data), BLOCK_BYTES):  # more than one for a very long text
                    piece = data[offset : offset + BLOCK_BYTES + LENGTH - 1]
                    cut = np.clip(borders - offset, 0, len(piece))
                    text, start, end, anchor, key, read = anchored_runs(piece, cut)
                    base = offset - borders[text]
                    columns = [start + base, end + base, anchor - start, key.view(np.int64), read.view(np.int64)]
                    document = batch.column(0).take(pa.array(text + row))
                    yield pa.RecordBatch.from_arrays([document, *map(pa.array, columns)], schema.fieldNames())

    return docs.select("document", "text").mapInArrow(runs, schema)


def repeated_columns(reads: list[bytes], anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of the reads occur in another read at the same distance from the anchor.

    Returns read numbers and starts within the read, for each repeated string.
    """
    lengths, count = np.array([len(r) for r in reads]), len(reads)
    left = anchors.max() - anchors
    width = int((left + lengths).max())
    outside = 256
    table = np.full((width, count), outside, np.uint16)
    flat = np.frombuffer(b"".join(reads), np.uint8)
    of = np.repeat(np.arange(count), lengths)
    table[np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths - left, lengths), of] = flat

    order, common = np.arange(count), np.zeros(count + 1, np.int32)  # common prefix with the read before
    found_reads, found_starts = [], []
    for column in range(width - 1, -1, -1):
        symbols = table[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        between = np.minimum.reduceat(common, moved + 1)[:-1]
        same = (symbols[1:] == symbols[:-1]) & (symbols[1:] != outside)
        order = order[moved]
        common = np.zeros(count + 1, np.int32)
        common[1:count] = np.where(same, between + 1, 0)
        long_ = common >= LENGTH
        hit = order[long_[:-1] | long_[1:]]
        if len(hit):
            found_reads.append(hit)
            found_starts.append(column - left[hit])
    none = np.empty(0, np.int64)
    return np.concatenate([none, *found_reads]), np.concatenate([none, *found_starts])


def _sorted_collections(reads: DataFrame) -> DataFrame:
    """Repeated spans of reads, by column-wise sorting of all reads with one anchor."""
    schema = StructType([reads.schema["document"], StructField("start", LongType()), StructField("end", LongType())])

    def spans(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        anchors = rows.column("anchor").to_numpy()
        read, start = repeated_columns(rows.column("bytes").to_pylist(), anchors)
        order = np.lexsort((start, read))
        read, start = read[order], start[order]
        opens = np.flatnonzero(np.r_[True, (read[1:] != read[:-1]) | (start[1:] != start[:-1] + 1)][: len(read)])
        closes = np.r_[opens[1:], len(read)][: len(opens)] - 1
        base = rows.column("start").to_numpy()[read[opens]]
        document = rows.column("document").combine_chunks().take(pa.array(read[opens]))
        made = [document, pa.array(base + start[opens]), pa.array(base + start[closes] + LENGTH)]
        yield pa.RecordBatch.from_arrays(made, schema.fieldNames())

    def collections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= COLLECTION:  # whole anchors only; the last may go on
                rows = pa.Table.from_batches(held).combine_chunks()
                keys = rows.column("key").to_numpy()
                ended = int(np.searchsorted(keys, keys[-1]))
                if ended:
                    yield from spans(rows.slice(0, ended))
                held = rows.slice(ended).to_batches()
        if held:
            yield from spans(pa.Table.from_batches(held).combine_chunks())

    return reads.repartition("key").sortWithinPartitions("key").mapInArrow(collections, schema)


def _counted_strings(reads: DataFrame) -> DataFrame:
    """Repeated spans of reads, by counting the hash of every string."""
    starts = F.sequence(F.lit(0), F.length("bytes") - LENGTH)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.substring(F.col("bytes"), i + 1, F.lit(LENGTH))))
    strings = reads.select("document", "start", F.posexplode(hashes).alias("offset", "hash"))
    twice = strings.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    first = F.col("start") + F.col("offset")
    return strings.join(twice, "hash").select("document", first.alias("start"), (first + LENGTH).alias("end"))


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", collection: int = COLLECTION) -> DataFrame:
    """Byte spans of each document covered by strings that also start anywhere else.

    Texts are taken as UTF-8; strings never cross documents; a document that
    repeats itself counts.  Returns ``document`` and ``found``, unsorted structs of
    start and end, for documents with such spans.  NULL, empty and short texts
    have none.  Documents given twice are covered entirely.
    """
    keyed = docs.select(document_key(doc_id, text).alias("document"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    runs = settled(_runs(keyed), "runs")
    example = F.min(F.struct("document", "start", "end", "anchor")).alias("example")
    reads = settled(runs.groupBy("key", "read").agg(F.count(F.lit(1)).alias("n"), example), "reads")
    repeated = runs.join(reads.filter("n > 1").select("key", "read"), ["key", "read"]).select("document", "start", "end")

    anchors = reads.groupBy("key").agg(F.count(F.lit(1)).alias("reads"), F.min("n").alias("fewest"))
    undecided = reads.join(anchors.filter("reads > 1 AND fewest = 1"), "key").select("key", "reads", "example.*")
    cuts = undecided.groupBy("document").agg(F.collect_list(F.struct("key", "reads", "start", "end", "anchor")).alias("cuts"))
    binary = F.col("text").cast("binary")
    pieces = F.transform(
        "cuts",
        lambda c: F.struct(
            c["key"].alias("key"),
            c["reads"].alias("reads"),
            c["start"].alias("start"),
            c["anchor"].alias("anchor"),
            F.substring(binary, (c["start"] + 1).cast("int"), (c["end"] - c["start"]).cast("int")).alias("bytes"),
        ),
    )
    cut = keyed.dropDuplicates(["document"]).join(cuts, "document").select("document", F.explode(pieces).alias("x"))
    cut = settled(cut.select("document", "x.*"), "cut-reads")
    parts = [
        repeated,
        _sorted_collections(cut.filter(F.col("reads") <= collection)),
        _counted_strings(cut.filter(F.col("reads") > collection)),
    ]
    spans = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return spans.groupBy("document").agg(F.collect_list(F.struct("start", "end")).alias("found"))


@F.arrow_udf(ArrayType(SPAN))
def merged(found: pa.Array) -> pa.Array:
    """Spans in order, those that overlap or touch as one; NULL has none."""
    out = []
    for spans in found:
        if not spans.is_valid or not len(spans.values):
            out.append([])
            continue
        start, end = (spans.values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate(end[order])
        opens = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
        closes = np.r_[opens[1:], len(start)] - 1
        out.append([{"start": a, "end": b} for a, b in zip(start[opens].tolist(), end[closes].tolist(), strict=True)])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


@F.arrow_udf(BinaryType())
def without(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Bytes of each text outside the merged spans, put together."""
    out = []
    for one, cuts in zip(text, spans, strict=True):
        raw, kept, at = (one.as_py() or "").encode(), [], 0
        for cut in cuts.as_py() or []:
            kept.append(raw[at : cut["start"]])
            at = cut["end"]
        out.append(b"".join([*kept, raw[at:]]))
    return pa.array(out, pa.binary())


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with ``repeats``: the merged byte spans that occur elsewhere.

    A column of that name is replaced; others keep their values, whatever they are called.
    """
    key, found = unused(docs, "document"), unused(docs, "found")
    spans = repeated_spans(docs, doc_id, text).select(F.col("document").alias(key), F.col("found").alias(found))
    keyed = docs.withColumn(key, document_key(doc_id, text)).join(spans, key, "left")
    return keyed.select(*[F.col(c) for c in docs.columns if c != "repeats"], merged(found).alias("repeats"))


def remaining(text: str = "text") -> Column:
    """What is left of a text once its ``repeats`` are gone, as bytes: a cut may split a character."""
    return without(text, "repeats")
