"""Approximate nearest neighbours from balanced posting lists.

A bounded sample gives the centroids.  A graph that joins each centroid to its
nearest ones is searched in memory, best first.  Every vector is filed under
its nearest centroid, and under others nearly as near: so the border between
two lists doesn't hide neighbours.  A query reads the lists whose centroids are
not much farther than the nearest one.  Long lists are kept in several parts.
Distances are Euclidean, in double precision on the vectors as given.

Equal vectors are searched once.  As ties go to smaller ids, only the smallest
few ids of one vector can ever be among the nearest, so no list fills up with copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import settled, uniform

#: Vectors from which centroids are learnt; of more, a random part of about this size.
SAMPLE_ROWS = 50_000
#: Sampled vectors for each centroid, as far as ``SAMPLE_ROWS`` goes.
SAMPLE_FOR_EACH = 64
#: Vectors for each centroid, as long as there are no more than ``MOST_CENTROIDS``.
LIST_ROWS = 256
MOST_CENTROIDS = 8192
#: Vectors of one list, or queries to it, that meet in one task's memory.
PART_ROWS = 1024

GRAPH_LINKS = 16
REPLICAS = 4
#: A vector joins lists whose centroid is at most this much farther than its nearest one.
REPLICA_RATIO = 1.1
#: A query reads lists up to this ratio, and at most so many.
SEARCH_RATIO = 1.6
SEARCHED_LISTS = 48


@dataclass(frozen=True)
class Centroids:
    """Centroids and, for each, its nearest ones."""

    points: np.ndarray
    links: np.ndarray

    def nearest(self, vectors: np.ndarray, beam_width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``beam_width`` near centroids of each vector, nearest first, and the distances.

        All vectors walk the graph together: each keeps the nearest centroids seen
        and looks at their neighbours, until no vector finds a nearer one.
        """
        count, width = len(self.points), min(beam_width, len(self.points))
        beam = np.tile(np.linspace(0, count - 1, width).astype(np.int64), (len(vectors), 1))
        far = self._distances(vectors, beam)
        while True:
            seen = np.concatenate([beam, self.links[beam[:, : max(1, width // 4)]].reshape(len(vectors), -1)], axis=1)
            seen.sort(axis=1)
            away = self._distances(vectors, seen)
            away[:, 1:][seen[:, 1:] == seen[:, :-1]] = np.inf
            order = np.argsort(away, axis=1, kind="stable")[:, :width]
            beam, before = np.take_along_axis(seen, order, 1), far
            far = np.take_along_axis(away, order, 1)
            if not (far < np.sort(before, axis=1) - 1e-9).any():
                return beam, np.sqrt(np.maximum(far, 0))

    def _distances(self, vectors: np.ndarray, at: np.ndarray) -> np.ndarray:
        points = self.points[at]
        cross = np.einsum("qd,qcd->qc", vectors, points)
        return (vectors**2).sum(1)[:, None] - 2 * cross + (points**2).sum(2)


def learn_centroids(sample: np.ndarray, count: int, passes: int = 10) -> Centroids:
    """k-means; a centroid with a tiny list moves into the longest one, which keeps lists balanced."""
    random = np.random.default_rng(11)
    points = sample[random.choice(len(sample), count, replace=False)].astype(np.float64)
    for step in range(passes):
        scores = sample @ points.T
        nearest = np.argmin((points**2).sum(1)[None, :] - 2 * scores, axis=1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(points)
        np.add.at(sums, nearest, sample)
        points = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], points)
        if step < passes - 2:
            order = np.argsort(sizes)
            mean = len(sample) / count
            for small, large in zip(order, order[::-1], strict=True):
                if sizes[small] > mean / 4 or sizes[large] < mean * 2:
                    break
                points[small] = sample[random.choice(np.flatnonzero(nearest == large))]
    nearest = np.argmin((points**2).sum(1)[None, :] - 2 * sample @ points.T, axis=1)
    points = points[np.unique(nearest)]  # none without a vector
    count = len(points)
    apart = (points**2).sum(1)[None, :] - 2 * points @ points.T
    np.fill_diagonal(apart, np.inf)
    return Centroids(points, np.argsort(apart, axis=1)[:, : min(GRAPH_LINKS, count)])


def usable(vector: str) -> Column:
    """True for vectors that are there, not all zero, and finite throughout."""
    x = F.col(vector)
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce(F.forall(x, finite) & F.exists(x, lambda v: v != 0), F.lit(False))


def _lists(rows: DataFrame, centroids: Centroids, most: int, ratio: float, least: int = 1) -> DataFrame:
    """Each vector with the lists whose centroids are near enough, and the nearest ``least`` in any case."""

    @F.arrow_udf("array<int>")
    def near(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            made = []
            for first in range(0, len(batch), 1024):
                part = batch[first : first + 1024]
                at, away = centroids.nearest(_matrix(part), max(16, most + 16))
                counts = np.clip((away <= ratio * away[:, :1] + 1e-12).sum(axis=1), least, most)
                made += [lists[:n].tolist() for lists, n in zip(at, counts, strict=True)]
            yield pa.array(made, pa.list_(pa.int32()))

    return rows.withColumn("list", F.explode(near("vector")))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _blocks(rows: DataFrame, own: str) -> DataFrame:
    """Vectors of each list packed into rows of about ``PART_ROWS``."""
    sizes = rows.groupBy("list").agg(F.count(F.lit(1)).alias("n"))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / PART_ROWS).cast("long"))
    packed = rows.join(sizes, "list").groupBy("list", part.alias("part"))
    return packed.agg(F.collect_list(F.struct("id", "vector")).alias(own)).drop("part")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, the query's own id left out.

    ``queries`` has the same columns as ``vectors``, whose ids are unique.  Returns
    ``query_id``, ``rank`` from 1, the id column and ``score``, the distance; ties go
    to smaller ids.  Vectors that are not :func:`usable`, or not of the usual
    length, take no part.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[vec_id].dataType.simpleString()
    empty = spark.createDataFrame([], f"query_id {id_type}, rank int, {vec_id} {id_type}, score double")
    lengths = vectors.filter(usable(vector)).groupBy(F.size(vector).alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), "size").first()
    if usual is None:
        return empty
    fits = usable(vector) & (F.size(vector) == usual["size"])

    asked = queries.filter(fits).select(F.col(vec_id).alias("query_id"), F.col(vector).alias("vector"))
    same = Window.partitionBy("vector").orderBy("id")
    distinct = vectors.filter(fits).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    stored = settled(distinct.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1), "vectors")
    singles = stored.filter("copy = 1").select("id", "vector")
    count = singles.count()
    lists = min(-(-count // LIST_ROWS), MOST_CENTROIDS)
    share = min(SAMPLE_ROWS, max(lists * SAMPLE_FOR_EACH, 1000)) / count
    sample = singles if share >= 1 else singles.filter(uniform("id", seed=5) < share)
    # At most MOST_CENTROIDS points: small enough to travel with every task.
    centroids = _fit(sample, lists)

    posted = settled(_lists(stored.select("id", "vector"), centroids, REPLICAS, REPLICA_RATIO), "posting-lists")
    askers = asked.groupBy("vector").agg(F.min("query_id").alias("id"))
    # No list is empty, so k + 2 of them hold enough neighbours even where each has one vector.
    reads = settled(_lists(askers, centroids, max(SEARCHED_LISTS, k + 2), SEARCH_RATIO, least=k + 2), "searched-lists")
    schema = f"id {id_type}, near {id_type}, score double"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for wanted, there in zip(batch.column("wanted"), batch.column("there"), strict=True):
                ids, points = there.values.field("id"), _matrix(there.values.field("vector"))
                asking, found, scores = wanted.values.field("id"), [], []
                numbers = ids.to_numpy(zero_copy_only=False)
                for query in _matrix(wanted.values.field("vector")):
                    away = np.sqrt(((points - query) ** 2).sum(axis=1))
                    best = np.lexsort((numbers, away))[: k + 1]
                    found.append(best)
                    scores.append(away[best])
                of = np.repeat(np.arange(len(found)), [len(f) for f in found])
                made = [asking.take(pa.array(of)), ids.take(pa.array(np.concatenate(found))), pa.array(np.concatenate(scores))]
                yield pa.RecordBatch.from_arrays(made, ["id", "near", "score"])

    met = _blocks(reads, "wanted").join(_blocks(posted, "there"), "list").select("wanted", "there")
    order = Window.partitionBy("id").orderBy("score", "near")
    nearest = met.mapInArrow(measure, schema).distinct().withColumn("place", F.row_number().over(order))
    nearest = settled(nearest.filter(F.col("place") <= k + 1), "nearest")

    of_query = asked.join(askers, "vector").select("query_id", "id").join(nearest, "id").filter("near != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "near"))
    ranked = of_query.select("query_id", rank.alias("rank"), F.col("near").alias(vec_id), "score")
    return ranked.filter(F.col("rank") <= k)


def _fit(sample: DataFrame, count: int) -> Centroids:
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [_matrix(batch.column("vector")) for batch in batches if len(batch)]
        made = learn_centroids(np.concatenate(rows), min(count, sum(map(len, rows))))
        yield pa.RecordBatch.from_pydict({"points": made.points.tolist(), "links": made.links.tolist()})

    ordered = sample.repartition(1).sortWithinPartitions("id")
    rows = ordered.mapInArrow(learn, "points array<double>, links array<long>").toArrow()
    return Centroids(_matrix(rows.column("points").combine_chunks()), _matrix(rows.column("links").combine_chunks()).astype(int))
