"""Toxicity by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Each coordinate has its own learning rate, and L1 keeps at zero what doesn't
help, so the model is a short list of weights that travels with the tasks.
Training reads a bounded sample of labelled texts, as many as ``SAMPLE_ROWS``,
in one task; scoring reads every whole text where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import uniform
from .textarrays import ALPHANUMERIC, blocks, mix, words

#: Labelled texts that training reads; of more, a random part of about this size.
SAMPLE_ROWS = 20_000
BUCKETS = 1 << 22
PASSES = 3


@dataclass(frozen=True)
class Model:
    """Weights that aren't zero, by bucket, and the weight of every text."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def features(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words, neighbours, and pairs with one word between; and whose they are."""
    hashes, ends = words(data, borders, ALPHANUMERIC)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    found, owners = [hashes], [text]
    for gap in (1, 2):
        same = text[:-gap] == text[gap:] if len(text) > gap else np.zeros(0, bool)
        pairs = mix(hashes[:-gap][same] * np.uint64(2 * gap + 1) + hashes[gap:][same]) if len(same) else hashes[:0]
        found.append(pairs)
        owners.append(text[:-gap][same] if len(same) else text[:0])
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(owners)


def train(
    examples: list[np.ndarray],
    labels: np.ndarray,
    rate: float = 1.0,
    smoothing: float = 1.0,
    l1: float = 3.0,
    l2: float = 0.0,
) -> Model:
    """Fit on the distinct buckets of each text; the last bucket stands for the bias."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    # The bias has no L1: it is the rate of label 1 where nothing else speaks.
    penalty = np.full(BUCKETS + 1, l1)
    penalty[BUCKETS] = 0.0

    def weights(at: np.ndarray) -> np.ndarray:
        over = np.abs(z[at]) - penalty[at]
        return np.where(over > 0, -np.sign(z[at]) * over / ((smoothing + np.sqrt(n[at])) / rate + l2), 0.0)

    for _ in range(PASSES):
        for example, label in zip(examples, labels, strict=True):
            at = np.append(example, BUCKETS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate * w
            n[at] += slope**2
    final = weights(np.arange(BUCKETS + 1))
    kept = np.flatnonzero(final[:BUCKETS])
    return Model(kept, final[kept], float(final[BUCKETS]))


def fit(labelled: DataFrame, text: str = "text", label: str = "label") -> Model:
    """Learn from labelled texts; rows without a label are left out.

    One task reads them all: cut labels by :func:`sample` before texts are joined to them.
    Without any labelled text the model gives 0.5 to every text.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for batch in batches:
            for first, end, data, borders in blocks(batch.column(0)):
                at, text_of = features(data, borders)
                pairs = np.unique(text_of * BUCKETS + at)
                examples += np.split(pairs % BUCKETS, np.searchsorted(pairs, np.arange(1, end - first) * BUCKETS))
            labels.append(batch.column(1).to_numpy(zero_copy_only=False))
        model = train(examples, np.concatenate([np.zeros(0), *labels]))
        columns = [[model.buckets.tolist()], [model.weights.tolist()], [model.bias]]
        yield pa.RecordBatch.from_pydict(dict(zip(("buckets", "weights", "bias"), columns, strict=True)))

    rows_in_order = (
        labelled.filter(F.col(label).isNotNull())
        .select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("double").alias("label"))
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("text"), "label")
    )
    learnt = rows_in_order.mapInArrow(learn, "buckets array<long>, weights array<double>, bias double").first()
    return Model(np.array(learnt[0], np.int64), np.array(learnt[1], float), learnt[2])


def sample(labels: DataFrame, key: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """All rows, or a random part of about ``rows`` where there are more; reruns agree."""
    share = rows / max(1, labels.count())
    return labels if share >= 1 else labels.filter(uniform(key, seed=3) < share)


def score(text: Column | str, model: Model) -> Column:
    """Probability of label 1 for each whole text; NULL counts as empty, which gets the bias alone."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(BUCKETS)
        weights[model.buckets] = model.weights
        for texts in batches:
            sums = []
            for first, end, data, borders in blocks(texts):
                at, text_of = features(data, borders)
                telling = weights[at] != 0
                pairs = np.unique(text_of[telling] * BUCKETS + at[telling])
                sums.append(np.bincount(pairs // BUCKETS, weights[pairs % BUCKETS], minlength=end - first))
            total = np.concatenate([np.zeros(0), *sums]) + model.bias
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))

    return scores(text)
