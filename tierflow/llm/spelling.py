"""Spelling variants: words that differ by one letter, found through Bloom filters and confirmed by a join.

Each word's edits are generated as hashes and probed in a filter of the whole
vocabulary that every task holds.  Hardly any edit is a word, so only the few
that the filter knows travel to an exact join with the vocabulary, which removes
the filter's mistakes.  Of two words that differ by one letter only one has to
find the other: the longer one by deletion, and of equally long ones the one
with the greater letter by replacement.

The filter is sharded by word length, as an edit's length is known.  Within a
shard each word sets a few bits of one 64-bit block.  A vocabulary that needs more than
``FILTER_BYTES`` is taken in parts, one filter after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import lower_ascii, settled
from .textarrays import mix

#: What words consist of: ASCII letters and the Latin-1 block from U+00C0.
LETTERS = r"A-Za-zÀ-ÿ"
#: Codes that a letter may be replaced by; upper case A-Z doesn't occur in words.
ALPHABET = np.r_[np.arange(0x61, 0x7B), np.arange(0xC0, 0x100)].astype(np.uint8)

#: Largest filter that tasks are sent at once.
FILTER_BYTES = 32 << 20
#: With 16 bits a word and 5 bits set, some 3 in 1,000 strings pass by mistake.
BITS_PER_WORD = 16
BITS_SET = 5
#: Words whose edits are generated at a time.
WORDS_AT_A_TIME = 4096

_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 2**64))


def letter_runs(docs: DataFrame, least: int = 1, text: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, with ``word``: one row per longest run of at least ``least`` letters.

    A-Z are lower-cased, other letters stay.  NULL and texts without such runs give no rows.
    """
    pattern = F.lit(f"[{LETTERS}]{{{least},}}")
    runs = F.explode(F.regexp_extract_all(lower_ascii(F.col(text)), pattern, F.lit(0)))
    return docs.select(*[F.col(c) for c in docs.columns if c not in (text, "word")], runs.alias("word"))


def _terms(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each letter adds to the hash of its word (a row of ``codes``), and the factor of each place."""
    places = np.full(codes.shape[1], _STEP, np.uint64)
    places[0] = 1
    places = np.cumprod(places, dtype=np.uint64)
    return _VALUES[codes] * places, places


class LengthFilter:
    """Blocked Bloom filters of words, one for each length, in one array of 64-bit blocks."""

    def __init__(self, counts: dict[int, int]):
        """``counts``: number of words of each length."""
        self.first, self.size, total = {}, {}, 0
        for length, count in sorted(counts.items()):
            self.first[length], self.size[length] = total, max(1, -(-count * BITS_PER_WORD // 64))
            total += self.size[length]
        self.total = total
        self.blocks = np.empty(0, np.uint64)

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word or edit, and the bits that it sets there."""
        hashes = mix(hashes)
        block = self.first[length] + (hashes >> np.uint64(32)) % np.uint64(self.size[length])
        bits = np.zeros(len(hashes), np.uint64)
        for k in range(BITS_SET):
            bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
        return block.astype(np.int64), bits

    def knows(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Whether each string of ``length`` letters may be a word; true for all that are."""
        if length not in self.first:
            return np.zeros(len(hashes), bool)
        block, bits = self.places(hashes, length)
        return self.blocks[block] & bits == bits


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the words of each length, some at a time, and their letters as a matrix."""
    listed = np.array(words.to_pylist(), object)
    lengths = np.array([len(w) for w in listed], np.int64)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        for k in range(0, len(rows), WORDS_AT_A_TIME):
            part = rows[k : k + WORDS_AT_A_TIME]
            codes = np.frombuffer("".join(listed[part]).encode("latin-1"), np.uint8)
            yield part, codes.reshape(len(part), length)


def _known_edits(codes: np.ndarray, known: LengthFilter, part: int, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits of words that the filter knows: the row of each edit's word, and the edits' letters as a matrix."""
    length = codes.shape[1]
    terms, places = _terms(codes)
    total = terms.sum(axis=1, dtype=np.uint64)

    def probe(rows: np.ndarray, at: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        if parts > 1:
            own = np.flatnonzero(hashes % np.uint64(parts) == part)
            rows, at, hashes = rows[own], at[own], hashes[own]
        hit = np.flatnonzero(known.knows(hashes, size))
        return rows[hit], at[hit]

    for letter in ALPHABET:
        rows, at = np.nonzero(codes > letter)
        hashes = total[rows] - terms[rows, at] + _VALUES[letter] * places[at]
        rows, at = probe(rows, at, hashes, length)
        edits = codes[rows]
        edits[np.arange(len(rows)), at] = letter
        yield rows, edits

    if length > 1:
        # Deleting any letter of a row of equal ones gives the same string, so only the last one is.
        rows, at = np.nonzero(np.c_[codes[:, 1:] != codes[:, :-1], np.ones(len(codes), bool)])
        before = np.cumsum(terms, axis=1, dtype=np.uint64)[rows, at]
        hashes = before - terms[rows, at] + (total[rows] - before) * _BACK
        rows, at = probe(rows, at, hashes, length - 1)
        edits = codes[rows]
        stays = np.ones(edits.shape, bool)
        stays[np.arange(len(rows)), at] = False
        yield rows, edits[stays].reshape(len(rows), length - 1)


def _filter(vocabulary: DataFrame, part: int, parts: int) -> LengthFilter:
    """The filter of the words of one part, its blocks put together by Spark."""
    lengths = vocabulary.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    known = LengthFilter({r["length"]: -(-r["n"] // parts) for r in lengths.collect()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch.column(0)):
                hashes = _terms(codes)[0].sum(axis=1, dtype=np.uint64)
                block, bits = known.places(hashes[hashes % np.uint64(parts) == part], codes.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    placed = vocabulary.select("word").mapInArrow(place, "block long, bits long")
    table = placed.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    known.blocks = np.zeros(known.total, np.uint64)
    known.blocks[table.column("block").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return known


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Pairs of words that differ by exactly one letter inserted, deleted or replaced.

    ``vocabulary`` has ``word``, each once, and ``n``.  Each pair comes in both
    directions: ``word``, ``near`` and ``near_n``.
    """
    spark = vocabulary.sparkSession
    parts = max(1, -(-vocabulary.count() * BITS_PER_WORD // (8 * filter_bytes)))
    found = None
    for part in range(parts):
        # At most filter_bytes, and some blocks for rounding, whatever the vocabulary's size.
        shared = spark.sparkContext.broadcast(_filter(vocabulary, part, parts))

        def edits(batches: Iterator[pa.RecordBatch], shared=shared, part=part) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for places, codes in _by_length(batch.column("word")):
                    for rows, made in _known_edits(codes, shared.value, part, parts):
                        if len(rows):
                            text, size = made.tobytes().decode("latin-1"), made.shape[1]
                            near = pa.array([text[k : k + size] for k in range(0, len(text), size)])
                            own = batch.take(pa.array(places[rows]))
                            yield pa.RecordBatch.from_arrays([*own.columns, near], ["word", "n", "near"])

        # Edits cost far more than their words take, so even a small vocabulary is dealt over all tasks.
        dealt = vocabulary.select("word", "n").repartition(spark.sparkContext.defaultParallelism * 2, "word")
        probable = settled(dealt.mapInArrow(edits, "word string, n long, near string"), "probable-edits")
        found = probable if found is None else found.unionByName(probable)
        shared.destroy()
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = settled(found.join(known, "near"), "near-words")
    turned = pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select("word", "near", "near_n").unionByName(turned)


def _roots(forms: DataFrame) -> DataFrame:
    """Where the forms of each word lead in the end; steps double, so chains take few rounds."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        next_ = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = settled(roots.join(next_, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(
    words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Every frequent word with the form that it is probably a variant of.

    ``words`` has one row per occurrence, in ``word``; other columns are ignored.
    Words of at least ``least_length`` letters that occur ``least_count`` times are
    compared.  Returns ``word``, ``form`` (of the words one letter away the most
    frequent, the smallest of equally frequent ones, if it is ``times`` as
    frequent; else NULL), ``root`` (where forms lead in the end), ``n``, ``n_near``
    and ``form_n``.  NULL and strings with other characters than ``LETTERS``, or
    with upper-case A-Z, are no words.  An empty table gives an empty result.
    """
    counted = words.filter(F.col("word").rlike(r"^[a-zÀ-ÿ]+\z") & (F.length("word") >= least_length))
    counted = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count)
    vocabulary = settled(counted, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(vocabulary, filter_bytes).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    frequent = -F.col("best.less") >= times * F.col("n")
    judged = vocabulary.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    judged = settled(judged, "forms")
    roots = _roots(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
