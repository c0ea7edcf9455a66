"""Near copies by MinHash and an LSH forest, confirmed on full shingle sets.

Each text has a signature of ``HASHES`` minima over its word shingles.  The
forest is several sorted orders of the signatures, each starting at another
value.  Texts that share the first values of an order form a region of it; in a
region, sorted neighbours have the longest common prefix, so the depth at which
texts are compared adapts to how dense the region is.  Candidates of a text are

* its sorted neighbours, those met in the most orders first, and
* the centres of its regions, texts that many others share regions with:
  edited copies resemble their original more than each other.

Candidates therefore grow with the texts of a region, not with their square.
They are confirmed on full sets of shingles, and links join texts to components.

Texts that met more others than they were compared with are crowded, for example
where many groups of copies share one template.  Links between two of them may be
missing, so a prefix filter finds the rest exactly: similar sets share one of
their rarest shingles.  Only texts of different components are compared there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ..operators.membership import probable_rows_of, rows_of
from .components import components
from .frames import document_key, settled, unused
from .textarrays import blocks, mix, words

WORDS = 5
HASHES = 64
#: Values that two texts must share at the beginning of an order to meet in it.
DEPTH = 4
ORDERS = HASHES // DEPTH
#: Centres, and neighbours, that each text is compared with before the crowded ones are completed.
PARTNERS = 8
#: Bits of a shingle that choose the counter of its frequency.
COUNTER_BITS = 16
#: Texts with one shingle that a task compares with the others that have it.
LIST = 1000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the len+1 borders between texts.

    A text with fewer than ``WORDS`` words has all of them as its one shingle.
    """
    hashes, ends = words(data, borders)
    counts = np.diff(ends)
    n = len(hashes) - WORDS + 1
    at = np.zeros(max(n, 0), np.uint64)
    for k in range(WORDS):
        at += hashes[k : k + len(at)] * _PLACES[k]
    found = []
    for start, count in zip(ends[:-1].tolist(), counts.tolist(), strict=True):
        if count >= WORDS:
            found.append(np.unique(at[start : start + count - WORDS + 1]))
        else:
            short = hashes[start : start + count]
            found.append((short * _PLACES[:count]).sum(dtype=np.uint64, keepdims=True)[: min(count, 1)] + np.uint64(count))
    borders = np.r_[0, np.cumsum([len(f) for f in found])].astype(np.int64)
    return mix(np.concatenate([np.empty(0, np.uint64), *found])), borders


def signatures(sets: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Minima of each set under ``HASHES`` hash functions, as big-endian bytes; sets may not be empty."""
    out = np.empty((len(borders) - 1, HASHES), ">u4")
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat((sets * factor) >> np.uint64(32), borders[:-1])
    return out


def _sketch(docs: DataFrame) -> DataFrame:
    """Per document: number of shingles, a hash of the whole set, and the signature (NULL without words)."""
    fields = [StructField("n_shingles", LongType()), StructField("set", LongType()), StructField("signature", BinaryType())]
    schema = StructType([docs.schema["document"], *fields])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, borders in blocks(batch.column(1)):
                sets, ends = shingles(data, borders)
                counts = np.diff(ends)
                full = np.flatnonzero(counts)
                whole, made = np.zeros(len(counts), np.uint64), np.full(len(counts), None, object)
                if len(full):
                    starts = np.r_[ends[:-1][full], len(sets)]
                    whole[full] = np.add.reduceat(mix(sets + np.uint64(1)), starts[:-1])
                    made[full] = [row.tobytes() for row in signatures(sets, starts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(counts), pa.array(whole.view(np.int64)), pa.array(made, pa.binary())],
                    schema.fieldNames(),
                )

    return docs.select("document", "text").mapInArrow(sketch, schema)


def _neighbours(regions: DataFrame) -> DataFrame:
    """Pairs of documents next to each other in the sorted order of their region, and how many values agree."""
    document = regions.schema["document"].dataType
    schema = StructType(
        [
            StructField("region", LongType()),
            StructField("rest", BinaryType()),
            StructField("a", document),
            StructField("b", document),
            StructField("agreement", LongType()),
        ]
    )

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbours within a partition; its first and last row come without a partner."""
        last, names = None, schema.fieldNames()
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            if last is None:
                yield from _unpaired(batch.slice(0, 1), names)
            region = table.column("region").to_numpy()
            same = pa.array(region[1:] == region[:-1])
            before, after = table.slice(0, len(table) - 1).filter(same), table.slice(1).filter(same)
            agreeing = pa.array(_agreement(before.column("rest"), after.column("rest")))
            made = [before.column(c) for c in ("region", "rest", "document")] + [after.column("document"), agreeing]
            yield from pa.table(made, names).to_batches()
            last = batch.slice(len(batch) - 1)
        if last is not None:
            yield from _unpaired(last, names)

    ordered = regions.repartitionByRange("region", "rest").sortWithinPartitions("region", "rest", "document")
    pairs = settled(ordered.select("region", "rest", "document").mapInArrow(pair, schema), "neighbours")
    # Where a partition ends, its last row and the next one's first are neighbours too.
    across = Window.partitionBy("region").orderBy("rest", "a")
    ends = pairs.filter("b IS NULL").withColumns({"b": F.lead("a").over(across), "agreement": F.lit(HASHES).cast("long")})
    return pairs.unionByName(ends).filter("b IS NOT NULL").select("a", "b", "agreement")


def _agreement(one: pa.ChunkedArray, other: pa.ChunkedArray) -> np.ndarray:
    """Number of equal values of each two signatures."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(-1, HASHES) for x in (one, other))
    return (a == b).sum(axis=1)


def _unpaired(row: pa.RecordBatch, names: list[str]) -> list[pa.RecordBatch]:
    documents = row.column("document")
    made = [row.column("region"), row.column("rest"), documents, pa.nulls(1, documents.type), pa.nulls(1, pa.int64())]
    return [pa.RecordBatch.from_arrays(made, names)]


def _partners(texts: DataFrame, similarity: float) -> DataFrame:
    """Per text ``a``: the texts ``others`` that the forest brings it together with, and whether it is ``crowded``.

    A text that isn't crowded has all texts among its partners that it shares a region with.
    """
    order = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order")
    size = 4 * DEPTH
    head = F.substring("signature", F.col("order") * size + 1, F.lit(size))
    met = texts.select("document", "signature", order).withColumn("region", F.xxhash64("order", head))
    full = met.groupBy("region").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    regions = settled(met.join(full, "region").select("region", "order", "document", "n"), "regions")

    weight = regions.groupBy("document").agg(F.sum("n").alias("weight"))
    fullest = Window.partitionBy("region").orderBy(F.desc("weight"), "document")
    centres = regions.select("region", "document").join(weight, "document").withColumn("place", F.row_number().over(fullest))
    centres = centres.filter(F.col("place") <= PARTNERS).select("region", F.col("document").alias("b"), "weight")
    central = regions.join(centres, "region").filter("document != b")
    central = central.select(F.col("document").alias("a"), "n", F.struct("weight", "b").alias("centre"))

    at = F.col("order") * size
    rest = F.concat(F.substring("signature", at + 1, F.lit(4 * HASHES)), F.substring("signature", F.lit(1), at))
    ordered = regions.join(texts.select("document", "signature"), "document").select("region", rest.alias("rest"), "document")
    # Signatures of texts that are similar enough agree in fewer values once in 300,000 times.
    least = HASHES * similarity - 4.5 * math.sqrt(HASHES * similarity * (1 - similarity))
    beside = _neighbours(ordered).filter(F.col("agreement") >= least)
    turned = beside.select(F.col("b").alias("a"), F.struct("agreement", F.col("a").alias("b")).alias("neighbour"))
    beside = beside.select("a", F.struct("agreement", "b").alias("neighbour")).unionByName(turned)

    # A text is in as many regions as there are orders, so these lists are short.
    def best(found: str) -> Column:
        """Partners met in the most regions, and of those the ones with the highest score."""
        meetings = lambda all_, x: F.size(F.filter(all_, lambda y: y == x))
        counted = lambda all_: F.transform(F.array_distinct(all_), lambda x: F.struct(meetings(all_, x).alias("n"), x.alias("x")))
        return F.slice(F.sort_array(counted(F.col(found)), asc=False), 1, PARTNERS)["x"]["b"]

    partners = central.unionByName(beside, allowMissingColumns=True).groupBy("a")
    partners = partners.agg(
        F.max("n").alias("n"), F.collect_list("centre").alias("centres"), F.collect_list("neighbour").alias("neighbours")
    )
    # In regions of up to PARTNERS texts, all are centres.
    crowded = (F.col("n") > PARTNERS) | (F.size(F.array_distinct("centres")) > PARTNERS)
    return partners.select("a", F.concat(best("centres"), best("neighbours")).alias("others"), crowded.alias("crowded"))


def _in_order(pairs: DataFrame) -> DataFrame:
    """Each pair once, with ``a`` < ``b``."""
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How often shingles occur, added up over those that share a counter."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            counts += np.bincount(_counter(found), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["counter", "n"])

    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for counter, n in sets.select("shingles").mapInArrow(tally, "counter int, n long").groupBy("counter").agg(F.sum("n")).collect():
        counts[counter] = n
    return counts


def _counter(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _missing(crowded: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of crowded texts in different components, all similar ones among them.

    With all shingles in one order, rare ones first, the first shingle that two
    similar sets share comes so early in both that enough can follow.
    """
    sets = probable_rows_of(sets, crowded, "document")
    counts = _frequencies(sets)

    @F.arrow_udf("array<bigint>")
    def rarest(shingles: pa.Array) -> pa.Array:
        made = []
        for one in shingles:
            x = np.frombuffer(one.as_buffer(), np.uint64)
            order = np.argsort(counts[_counter(x)], kind="stable")
            made.append(x[order[: len(x) + 1 + -percent * len(x) // 100]].view(np.int64))
        return pa.array(made, pa.list_(pa.int64()))

    # Components compare by their size first, so the largest one of a list is its maximum.
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    known = labels.join(sizes, "component").select(F.col("node").alias("document"), "component", "members")
    component = F.struct(F.coalesce("members", F.lit(1)).alias("members"), F.xxhash64(F.coalesce("component", "document")).alias("id"))
    placed = crowded.join(known, "document", "left").select("document", component.alias("component"))
    size = (F.octet_length("shingles") / 8).cast("long").alias("size")
    rare = sets.select("document", size, rarest("shingles").alias("rarest")).join(placed, "document")
    listed = settled(rare.select("document", "component", "size", F.posexplode("rarest").alias("place", "shingle")), "rare-shingles")

    lists = listed.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("smallest"), F.max("component").alias("largest")
    )
    lists = settled(lists.filter("smallest != largest").drop("smallest"), "mixed-lists")
    mixed = settled(rows_of(listed, lists, "shingle").join(lists, "shingle"), "mixed-shingles")

    # Texts outside the largest component are dealt over several tasks; the others go to each of these.
    parts = F.ceil(F.col("n") / LIST).cast("int")
    follow = F.col("size") - F.col("place")
    one = mixed.filter("component < largest").select(
        "shingle",
        F.pmod(F.xxhash64("document"), parts).cast("int").alias("part"),
        F.col("document").alias("a"),
        F.col("component").alias("component_a"),
        F.col("size").alias("size_a"),
        follow.alias("follow_a"),
    )
    other = mixed.select(
        "shingle",
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
        F.col("document").alias("b"),
        F.col("component").alias("component_b"),
        F.col("size").alias("size_b"),
        follow.alias("follow_b"),
    )
    enough = (100 + percent) * F.least("follow_a", "follow_b") >= percent * (F.col("size_a") + F.col("size_b"))
    return _in_order(one.join(other, ["shingle", "part"]).filter(F.col("component_a") < F.col("component_b")).filter(enough))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for one, other in zip(a, b, strict=True):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(found, pa.bool_())

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("document").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return settled(pairs.filter(similar("shingles_a", "shingles_b")).select("a", "b"), "confirmed")


def near_copies(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of documents linked by similar sets of word shingles.

    Two documents are linked if the intersection of their sets has at least
    ``percent`` of the union's elements.  Returns one row per input row:
    ``document``, the id column, ``n_shingles``, ``component_id`` (the smallest id
    that links lead to, its own included) and ``kept``, true for that document.
    Texts that are NULL or without words have no shingles and no links.
    """
    keyed = docs.select(document_key(doc_id, text).alias("document"), F.col(text).alias("text"))
    sketches = settled(_sketch(keyed), "sketches")
    # Texts with one set are one text here; the smallest document speaks for all.
    texts = settled(
        sketches.filter("n_shingles > 0")
        .groupBy("set", "n_shingles")
        .agg(F.min("document").alias("document"), F.first("signature").alias("signature")),
        "texts",
    )
    partners = settled(_partners(texts, percent / 100), "partners")
    candidates = settled(_in_order(partners.select("a", F.explode("others").alias("b"))), "candidates")
    involved = settled(candidates.select(F.explode(F.array("a", "b")).alias("document")).distinct(), "involved")

    @F.arrow_udf("binary")
    def full_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            made = []
            for _, _, data, borders in blocks(batch):
                sets, ends = shingles(data, borders)
                made += [np.sort(sets[i:j]).tobytes() for i, j in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.array(made, pa.binary())

    sets = rows_of(keyed, involved, "document").dropDuplicates(["document"])
    sets = settled(sets.select("document", full_set("text").alias("shingles")), "shingle-sets")

    labels = components(_confirmed(candidates, sets, percent))
    crowded = partners.filter("crowded").select(F.col("a").alias("document"))
    if not crowded.isEmpty():
        missing = settled(_missing(crowded, sets, labels, percent), "missing")
        links = labels.select(F.col("node").alias("a"), F.col("component").alias("b"))
        labels = components(links.unionByName(_confirmed(missing, sets, percent)))

    speakers = texts.select("set", "n_shingles", F.col("document").alias("speaker"))
    component = F.coalesce("component", "speaker", "document")
    return (
        sketches.select("document", "n_shingles", "set")
        .join(speakers, ["set", "n_shingles"], "left")
        .join(labels.withColumnRenamed("node", "speaker"), "speaker", "left")
        .select(
            "document",
            F.col("document.id").alias(doc_id),
            "n_shingles",
            component["id"].alias("component_id"),
            (component == F.col("document")).alias("kept"),
        )
    )


def drop_near_copies(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each component, with all its columns, whatever those are called."""
    key = unused(docs, "document")
    kept = near_copies(docs, percent, doc_id, text).filter("kept").select(F.col("document").alias(key))
    keyed = docs.withColumn(key, document_key(doc_id, text))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
