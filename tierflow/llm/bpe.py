"""Byte-level BPE encoding and decoding with a published vocabulary, in batched numpy merge rounds.

Texts are cut into words by the vocabulary's split rule, all words of a block
at once.  Each distinct word is encoded once: the symbols of many words lie in
one flat array, and every round finds, by binary search over the sorted pair
keys, the rank of each neighbouring pair, and merges the lowest-ranked pair of
every word.  A word is done when no pair of its symbols has a rank.  A bounded
memory of finished words carries over from block to block.

The vocabulary is a ``tokenizers`` JSON file whose model is byte-level BPE
without normaliser.  Its added tokens are recognised in texts as that library
does by default.  Vocabularies are read, never trained.
"""

from __future__ import annotations

import json
import os
import pickle
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers.pre_tokenizers import ByteLevel

from .textarrays import ByteTable, blocks, mix, ragged, range_hash, running_hash, strings
from .wordmemory import WordMemory

#: Lists of ids decoded at a time.
DECODED_ROWS = 1000

LETTER, NUMBER, OTHER, SPACE = range(4)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def character_runs() -> tuple[np.ndarray, np.ndarray]:
    """Runs of code points of one class (letter, number, other, space): where they start, and the class.

    The tokenizers library and Python know different Unicode versions.  Code
    points on which Python's two character tables disagree are therefore put
    to the library's own splitter.
    """
    points = [c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    text = "".join(map(chr, points))
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        for found in regex.finditer(pattern, text):
            kinds[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    older = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for c in points:
        if kinds[c] != SPACE and older.get(unicodedata.category(chr(c))[0], OTHER) != kinds[c]:
            together = [len(split(before + chr(c))) == 1 for before in "a1"]
            kinds[c] = LETTER if together[0] else NUMBER if together[1] else OTHER
    starts = np.flatnonzero(np.r_[True, kinds[1:] != kinds[:-1]])
    return starts, kinds[starts]


def byte_classes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Class of the character that each byte of valid UTF-8 belongs to; ``table`` has it by code point."""
    out = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        size = 2 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
        points = data[lead].astype(np.int64) & np.array([0, 0, 0x1F, 0x0F, 0x07])[size]
        for k in range(1, 4):
            more = size > k
            points[more] = points[more] << 6 | data[lead[more] + k] & 0x3F
        kinds = table[points]
        for k in range(4):
            more = size > k
            out[lead[more] + k] = kinds[more]
    return out


def word_starts(data: np.ndarray, borders: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Where the words of the split rule start.  ``borders`` also end words and are not looked across.

    A word is a run of letters, of numbers or of other characters, with one blank
    before it if there is one; an apostrophe that no blank precedes takes s, t,
    re, ve, m, ll or d with it; white space that no word takes is a word.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    kinds = byte_classes(data, table)
    edges = np.zeros(n + 1, bool)
    edges[borders] = True
    start = edges.copy()
    start[1:n] |= kinds[1:] != kinds[:-1]

    space = kinds == SPACE
    # The last blank before a word belongs to it; any other last white space stands alone.
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~edges[1:n]) if n > 1 else np.empty(0, np.int64)
    if len(last):
        blank = last[data[last] == 0x20]
        start[blank] = True
        start[blank + 1] = False
        for i in last[data[last] != 0x20]:
            while data[i] & 0xC0 == 0x80:
                i -= 1
            start[i] = True

    quote = np.flatnonzero(data == 0x27)
    quote = quote[start[quote]]
    for size, endings in ((1, ("s", "t", "m", "d")), (2, ("re", "ve", "ll"))):
        at = quote[quote + size < n]
        crossed = edges[at + 1] | (edges[at + 2] if size == 2 else False)
        at = at[~crossed]
        hit = np.zeros(len(at), bool)
        for ending in endings:
            hit |= np.logical_and.reduce([data[at + 1 + k] == ord(c) for k, c in enumerate(ending)])
        at = at[hit]
        start[at + 1] = False
        start[at + 1 + size] |= at + 1 + size < n
    return np.flatnonzero(start[:n])


class Vocabulary:
    """Merge ranks and token bytes of one byte-level vocabulary."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters, vocab = byte_letters(), model["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        count = 1 + max([*vocab.values(), *self.special.values()])
        self.token_bytes = [b""] * count
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(letters[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; pairs that never merge get the number of merges."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], len(self.merged))

    def merge_words(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words at once: their bytes' ids in one array, and how many belong to each."""
        unranked = len(self.merged)
        word = np.repeat(np.arange(len(lengths)), lengths)
        ranks = np.full(len(symbols), unranked)  # of the pair that starts at each symbol
        pairs = np.flatnonzero(word[:-1] == word[1:])
        ranks[pairs] = self._ranks(symbols[pairs], symbols[pairs + 1])
        done_ids, done_words = [], []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.r_[first, len(word)]))
            over = lowest == unranked
            done_ids.append(symbols[over])
            done_words.append(word[over])
            at = np.flatnonzero((ranks == lowest) & ~over)
            if not len(at):
                break
            # In a row of overlapping pairs, as in "aaaa", every second one merges.
            row = np.flatnonzero(np.r_[True, np.diff(at) != 1])
            place = np.arange(len(at)) - np.repeat(row, np.diff(np.r_[row, len(at)]))
            at = at[place % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            stay = ~over
            stay[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, word, ranks, changed = symbols[stay], word[stay], ranks[stay], changed[stay]
            # Only pairs that touch a merged symbol have another rank now.
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            ranks[at] = unranked
            at = at[at + 1 < len(symbols)]
            at = at[word[at] == word[at + 1]]
            ranks[at] = self._ranks(symbols[at], symbols[at + 1])
        ids, words = np.concatenate([symbols[:0], *done_ids]), np.concatenate([word[:0], *done_words])
        return ids[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(lengths))


class WordEncoder:
    """Encodes blocks of texts, remembering the words it has seen.

    ``encode_new`` gets the bytes of distinct words, laid end to end, and their
    lengths; it returns all ids and the number of ids of each word.
    """

    def __init__(self, special: dict[str, int], runs: tuple[np.ndarray, np.ndarray], encode_new: Callable):
        self.special, self.encode_new = special, encode_new
        starts, kinds = runs
        self.table = np.repeat(kinds, np.diff(np.r_[starts, sys.maxunicode + 1]))
        self.pattern = (
            re.compile(b"|".join(re.escape(t.encode()) for t in sorted(special, key=len, reverse=True)))
            if special
            else None
        )
        self.memory = WordMemory()

    def _specials(self, data: np.ndarray, borders: np.ndarray) -> list[tuple[int, int, int]]:
        if self.pattern is None:
            return []
        found = [(m.start(), m.end(), self.special[m[0].decode()]) for m in self.pattern.finditer(data.tobytes())]
        return [x for x in found if np.searchsorted(borders, x[0], "right") == np.searchsorted(borders, x[1], "left")]

    def encode(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and the len+1 borders between texts."""
        specials = self._specials(data, borders)
        cuts = borders if not specials else np.union1d(borders, [x for s in specials for x in s[:2]])
        starts = word_starts(data, cuts, self.table)
        if specials:  # each is one word, whatever the split rule makes of it
            first, last = np.array([s[0] for s in specials]), np.array([s[1] for s in specials])
            inside = np.searchsorted(first, starts, "left") > np.searchsorted(last, starts, "right")
            starts = starts[~inside]
        if not len(starts):
            return np.empty(0, np.int32), np.zeros(len(borders), np.int64)
        lengths = np.diff(np.r_[starts, len(data)])
        hashes = range_hash(running_hash(data), starts, starts + lengths)
        if specials:
            at = np.searchsorted(starts, first)
            hashes[at] = mix(np.array([s[2] for s in specials], np.uint64) + np.uint64(1 << 40))
        back, distinct = pd.factorize(hashes)
        seen = np.maximum.accumulate(back)
        where = np.flatnonzero(np.r_[True, seen[1:] > seen[:-1]])

        def encode_new(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            first = where[new]
            ids, counts = self.encode_new(data[ragged(starts[first], lengths[first])], lengths[first])
            return self._put_specials(ids, counts, starts[first], specials) if specials else (ids, counts)

        ids, counts = self.memory.ids_of(self.memory.entries(distinct, encode_new)[back])
        ends = np.r_[0, np.cumsum(counts)]
        return ids, ends[np.searchsorted(starts, borders)]

    @staticmethod
    def _put_specials(ids, counts, starts, specials):
        """Give the words that are added tokens their one id."""
        ids_of = {s[0]: s[2] for s in specials}
        pieces = np.split(ids, np.cumsum(counts)[:-1])
        for k, start in enumerate(starts.tolist()):
            if start in ids_of:
                pieces[k] = np.array([ids_of[start]])
        return np.concatenate(pieces), np.array([len(p) for p in pieces])


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary, read once by each Python worker."""
    return Vocabulary(definition)


@lru_cache(maxsize=2)
def _encoder(definition: str, runs: bytes) -> WordEncoder:
    known = vocabulary(definition)
    merge = lambda data, lengths: known.merge_words(known.byte_ids[data], lengths)
    return WordEncoder(known.special, pickle.loads(runs), merge)


def read_definition(tokenizer: str | None) -> str:
    """The vocabulary file, read on the driver and sent along with the tasks.

    Without a path it is ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


IDS = ArrayType(IntegerType(), containsNull=False)


def _ids_of(texts: pa.Array, known: WordEncoder) -> pa.Array:
    made = [known.encode(data, borders) for _, _, data, borders in blocks(texts)]
    lengths = np.concatenate([np.zeros(1, np.int64), *(np.diff(ends) for _, ends in made)])
    ids = np.concatenate([np.empty(0, np.int32), *(ids for ids, _ in made)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths).astype(np.int32)), pa.array(ids))


def _texts_of(lists: pa.Array, table: ByteTable) -> pa.Array:
    made = [pa.array([], pa.string())]
    for first in range(0, len(lists), DECODED_ROWS):
        part = lists[first : first + DECODED_ROWS]
        ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False))]
        tokens = part.flatten().to_numpy(zero_copy_only=False)
        made.append(strings(table.join(tokens), np.r_[0, np.cumsum(table.lengths[tokens])][ends]))
    return pa.concat_arrays(made)


def encode(text: Column | str, tokenizer: str | None = None) -> Column:
    """Token ids of each whole text; NULL counts as empty and has none."""
    definition, runs = read_definition(tokenizer), pickle.dumps(character_runs())

    @F.arrow_udf(IDS)
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _encoder(definition, runs)
        for texts in batches:
            yield _ids_of(texts, known)
        known.memory.forget()

    return token_ids(text)


def decode(ids: Column | str, tokenizer: str | None = None) -> Column:
    """Text of each list of token ids, added tokens included; NULL gives an empty text.

    Bytes that are no UTF-8, as after a cut inside a character, become U+FFFD.
    """
    definition = read_definition(tokenizer)

    @F.arrow_udf(StringType())
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = ByteTable(vocabulary(definition).token_bytes)
        for lists in batches:
            yield _texts_of(lists, table)

    return texts(ids)


def round_trip(text: Column | str, tokenizer: str | None = None) -> Column:
    """``ids`` as :func:`encode` makes them, and the ``text`` that :func:`decode` makes of these.

    One Python worker does both; two functions in a row would take two workers for each task.
    """
    definition, runs = read_definition(tokenizer), pickle.dumps(character_runs())

    @F.arrow_udf(StructType([StructField("ids", IDS), StructField("text", StringType())]))
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, table = _encoder(definition, runs), ByteTable(vocabulary(definition).token_bytes)
        for texts in batches:
            ids = _ids_of(texts, known)
            yield pa.StructArray.from_arrays([ids, _texts_of(ids, table)], ["ids", "text"])
        known.memory.forget()

    return both(text)
