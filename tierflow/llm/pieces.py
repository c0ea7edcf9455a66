"""SentencePiece encoding and decoding that keep each piece's place in the text.

A text is first normalised: at every position the longest prefix that the
model's compiled character map knows is replaced, and each byte of the result
remembers where its source began.  Blanks become U+2581.  Then neighbouring
symbols merge, the pair with the best-scored piece first.  Pieces tile the
normalised text, so its memory projects every piece back to the bytes of the
original that it stands for.

No piece has U+2581 behind another character, so merging can't cross a word's
beginning and each distinct word is split once.  Models are read, never trained.
"""

from __future__ import annotations

import codecs
import heapq
import os
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as formats

from .textarrays import ByteTable, blocks, ragged, range_hash, running_hash, strings
from .wordmemory import WordMemory

BLANK = "▁"
_BLANK = np.frombuffer(BLANK.encode(), np.uint8)

#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: The model type whose pieces come from merging pairs.
BPE = 2

#: Lists of ids decoded at a time.
DECODED_ROWS = 1000

#: Bytes from which a word is split on its own: its merges would be rounds for all others.
LONG_WORD = 64

# Each byte that is no UTF-8 becomes a replacement character of its own.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class CharacterMap:
    """Replacements of UTF-8 prefixes, compiled as a double-array trie.

    The compiled form is the trie's size, its 32-bit units and a pool of
    NUL-terminated replacements.  A unit's bits: 0-7 the byte that leads to it, 8
    whether a rule ends here, 9 and 10-30 the distance to its children, or, with
    bit 31 set, the place of the replacement.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.pool = compiled[4 + size :]
        # Two bytes suffice to tell that no rule begins at nearly all places of a text.
        self.opens = np.zeros((256, 256), bool)
        if self.units:
            root = self._children(0)
            for one in range(256):
                node = self._follow(root, one)
                if node is not None:
                    ends = self.units[node] >> 8 & 1
                    inner = self._children(node)
                    self.opens[one] = [ends or self._follow(inner, other) is not None for other in range(256)]

    def _children(self, node: int) -> int:
        unit = self.units[node]
        return node ^ (unit >> 10 << (8 if unit & 0x200 else 0))

    def _follow(self, children: int, byte: int) -> int | None:
        node = children ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def longest(self, raw: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest rule that ``raw`` continues with at ``at``, and its replacement."""
        found, children = None, self._children(0)
        for end in range(at, len(raw)):
            node = self._follow(children, raw[end])
            if node is None:
                break
            children = self._children(node)
            if self.units[node] >> 8 & 1:
                start = self.units[children] & 0x7FFFFFFF
                found = end + 1 - at, self.pool[start : self.pool.index(b"\0", start)]
        return found

    def apply(self, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The text with all replacements, and for each of its bytes where its source begins."""
        data = np.frombuffer(raw, np.uint8)
        begins = np.where(data & 0xC0 != 0x80, np.arange(len(data)), 0)
        source = np.maximum.accumulate(begins) if len(data) else begins
        candidates = np.flatnonzero(self.opens[data, np.r_[data[1:], 0]]) if self.units and len(data) else ()
        made, places, done = [], [], 0
        for at in map(int, candidates):
            rule = self.longest(raw, at) if at >= done else None
            if rule:
                made += [data[done:at], np.frombuffer(rule[1], np.uint8)]
                places += [source[done:at], np.full(len(rule[1]), at)]
                done = at + rule[0]
        return np.concatenate([*made, data[done:]]), np.concatenate([*places, source[done:]])


class Normaliser:
    """Replaces characters and treats blanks as a model's normaliser specification says."""

    def __init__(self, spec: formats.NormalizerSpec):
        if not spec.escape_whitespaces:
            raise ValueError("models that keep blanks as they are aren't supported")
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefixed, self.trimmed = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def apply(self, raw: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Normalised bytes, where the source of each begins, and where that of the last one ends."""
        data, source = self.map.apply(raw)
        end = len(raw)
        blank = data == 0x20
        if self.trimmed and len(data):
            inner = np.flatnonzero(~blank)
            if not len(inner):
                return data[:0], source[:0], 0
            if inner[-1] + 1 < len(data):
                end = int(source[inner[-1] + 1])
            keep = ~(blank & np.r_[True, blank[:-1]])
            keep[inner[-1] + 1 :] = False
            data, source, blank = data[keep], source[keep], blank[keep]
        if self.prefixed and len(data):
            data, source, blank = np.r_[np.uint8(0x20), data], np.r_[source[0], source], np.r_[True, blank]
        wide = np.where(blank, len(_BLANK), 1)
        data, source = np.repeat(data, wide), np.repeat(source, wide)
        at = (np.cumsum(wide) - wide)[blank]
        for k, byte in enumerate(_BLANK):
            data[at + k] = byte
        return data, source, end


class PieceModel:
    """A BPE model with byte fallback, as published in a ``.model`` file."""

    def __init__(self, serialized: bytes):
        model = formats.ModelProto.FromString(serialized)
        trainer, kinds = model.trainer_spec, {p.type for p in model.pieces}
        if trainer.model_type != BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix:
            raise ValueError("only BPE models with byte fallback and leading blanks are supported")
        if kinds - {NORMAL, UNKNOWN, CONTROL, BYTE} or model.denormalizer_spec.precompiled_charsmap:
            raise ValueError("models with unused or user-defined pieces, or a denormaliser, aren't supported")
        self.normaliser = Normaliser(model.normalizer_spec)
        self.begin, self.end = trainer.bos_id, trainer.eos_id
        #: The best-scored piece ranks lowest; equal scores rank alike.
        self.ranks = {p.piece: -p.score for p in model.pieces if p.type == NORMAL}
        if any(BLANK in piece.lstrip(BLANK) for piece in self.ranks):
            raise ValueError("models whose pieces go on behind a blank aren't supported")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.byte_ids = [0] * 256
        texts, sizes = [], []
        for i, p in enumerate(model.pieces):
            byte = int(p.piece[3:5], 16) if p.type == BYTE else 0  # written as <0x0A>
            if p.type == BYTE:
                self.byte_ids[byte] = i
            text = {BYTE: bytes([byte]), CONTROL: b"", UNKNOWN: trainer.unk_surface.encode()}
            texts.append(text.get(p.type, p.piece.replace(BLANK, " ").encode()))
            sizes.append(1 if p.type == BYTE else len(p.piece.encode()))
        self.texts, self.sizes = ByteTable(texts), np.array(sizes)
        self.blank = np.array([p.type == NORMAL and p.piece.startswith(BLANK) for p in model.pieces])
        self.silent = np.array([p.type == CONTROL for p in model.pieces])
        self._tabulate()
        self.memory = WordMemory()

    def _tabulate(self) -> None:
        """Pieces and pairs as numbers.  A character that is no piece has the complement of its code point."""
        self.symbol_of = ~np.arange(sys.maxunicode + 1, dtype=np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        number = lambda part: int(self.symbol_of[ord(part)]) if len(part) == 1 else self.ids.get(part)
        made = {}
        for piece, i in self.ids.items():
            for k in range(1, len(piece)):
                left, right = number(piece[:k]), number(piece[k:])
                if left is not None and right is not None:
                    made[(left << 32) + right] = i
        keys = np.array([*made, sys.maxsize], np.int64)
        order = np.argsort(keys)
        self.pairs, self.made = keys[order], np.array([*made.values(), -1], np.int64)[order]
        self.rank_of = np.full(len(self.sizes) + 1, np.inf)  # the last one is for pairs that make no piece
        for piece, i in self.ids.items():
            self.rank_of[i] = self.ranks[piece]

    def split(self, word: str) -> list[int]:
        """Ids of the pieces of a normalised word."""
        size, symbols = len(word), list(word)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        rank = self.ranks.get
        pairs = [word[k : k + 2] for k in range(size - 1)]
        merges = [(rank(pair), left, pair) for left, pair in enumerate(pairs) if pair in self.ranks]
        heapq.heapify(merges)
        while merges:
            _, left, joined = heapq.heappop(merges)
            right = after[left]
            # Either symbol may have merged with another since; merged ones are empty.
            if right >= size or not symbols[left] or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = next_ = after[right]
            if next_ < size:
                before[next_] = left
                longer = joined + symbols[next_]
                if longer in self.ranks:
                    heapq.heappush(merges, (rank(longer), left, longer))
            last = before[left]
            if last >= 0:
                longer = symbols[last] + joined
                if longer in self.ranks:
                    heapq.heappush(merges, (rank(longer), last, longer))
        ids = []
        for symbol in symbols:
            if symbol:
                known = self.ids.get(symbol)
                ids += [known] if known is not None else [self.byte_ids[b] for b in symbol.encode()]
        return ids

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        pairs = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.made[at], -1)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split many words at once as :meth:`split` does, by one merge of each in every round.

        Returns the symbols that are left, and the word of each.
        """
        word = np.repeat(np.arange(len(lengths)), lengths)
        made = np.full(len(symbols), -1)  # of each symbol and the next one
        inner = np.flatnonzero(word[1:] == word[:-1])
        made[inner] = self._joined(symbols[inner], symbols[inner + 1])
        done = [(symbols[:0], word[:0])]
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            rank = self.rank_of[made]
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            over = np.isinf(lowest)
            done.append((symbols[over], word[over]))
            at = np.flatnonzero((rank == lowest) & ~over)
            if not len(at):
                break
            at = at[np.r_[True, word[at[1:]] != word[at[:-1]]]]  # the leftmost of each word
            symbols[at] = made[at]
            stay = ~over
            stay[at + 1] = False
            at = (np.cumsum(stay) - 1)[at]
            symbols, word, made = symbols[stay], word[stay], made[stay]
            made[at] = -1
            for left in (at[at + 1 < len(word)], at[at > 0] - 1):
                left = left[word[left] == word[left + 1]]
                made[left] = self._joined(symbols[left], symbols[left + 1])
        return np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])

    def _split_all(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words that lie between the given places, and how many each has."""
        long = ends - starts > LONG_WORD
        short = np.flatnonzero(~long)
        flat = data[ragged(starts[short], (ends - starts)[short])]
        opens = flat & 0xC0 != 0x80
        edges = np.r_[0, np.cumsum(opens)][np.r_[0, np.cumsum((ends - starts)[short])]]
        points = np.frombuffer(flat.tobytes().decode().encode("utf-32-le"), "<u4").astype(np.int64)
        symbols, word = self._merge(self.symbol_of[points].astype(np.int64), np.diff(edges))
        # Characters that are no pieces become the ids of their bytes.
        strange = np.flatnonzero(symbols < 0)
        raw = np.frombuffer((~symbols[strange]).astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        sizes = np.ones(len(symbols), np.int64)
        sizes[strange] = np.diff(np.r_[np.flatnonzero(raw & 0xC0 != 0x80), len(raw)])
        ids, word = np.repeat(symbols, sizes), short[np.repeat(word, sizes)]
        ids[ragged((np.cumsum(sizes) - sizes)[strange], sizes[strange])] = np.array(self.byte_ids)[raw]
        for k in np.flatnonzero(long).tolist():
            more = self.split(data[starts[k] : ends[k]].tobytes().decode())
            ids, word = np.r_[ids, more], np.r_[word, np.full(len(more), k)]
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(starts))

    def encode(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a block of texts with begin and end ids, where each one's source starts, and the borders between texts."""
        raw = data.tobytes()
        made = [self.normaliser.apply(raw[a:b]) for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True)]
        flat, source = (np.concatenate([m[k] for m in made]) for k in (0, 1))
        edges = np.r_[0, np.cumsum([len(m[0]) for m in made])]
        starts = self._word_starts(flat, edges)
        ids, counts = np.empty(0, np.int32), np.empty(0, np.int64)
        if len(starts):
            ends = np.r_[starts[1:], len(flat)]
            back, distinct = pd.factorize(range_hash(running_hash(flat), starts, ends))
            seen = np.maximum.accumulate(back)
            first = np.flatnonzero(np.r_[True, seen[1:] > seen[:-1]])
            encode_new = lambda new: self._split_all(flat, starts[first[new]], ends[first[new]])
            ids, counts = self.memory.ids_of(self.memory.entries(distinct, encode_new)[back])
        per_text = np.r_[0, np.cumsum(counts)][np.searchsorted(starts, edges)]
        sizes = self.sizes[ids]
        places = source[np.cumsum(sizes) - sizes]
        # The two more ids of each text go around its own.
        n = len(made)
        at = np.arange(len(ids)) + 2 * np.repeat(np.arange(n), np.diff(per_text)) + 1
        full = np.empty(len(ids) + 2 * n, np.int32)
        begins = np.zeros(len(full), np.int32)
        full[at], begins[at] = ids, places
        borders = per_text + 2 * np.arange(n + 1)
        full[borders[:-1]], full[borders[1:] - 1] = self.begin, self.end
        begins[borders[1:] - 1] = [m[2] for m in made]
        return full, begins, borders

    @staticmethod
    def _word_starts(flat: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where rows of blanks begin behind other characters, and where texts begin."""
        start = np.zeros(len(flat) + 1, bool)
        start[edges] = True
        if len(flat) > 2:
            blank = np.r_[(flat[:-2] == _BLANK[0]) & (flat[1:-1] == _BLANK[1]) & (flat[2:] == _BLANK[2]), False, False]
            start[:-1] |= blank & ~np.r_[np.zeros(3, bool), blank[:-3]]
        return np.flatnonzero(start[:-1])

    def decode(self, lists: pa.Array) -> pa.Array:
        """Text of each list of ids; the blank put before the first word goes again."""
        made = [pa.array([], pa.string())]
        for first in range(0, len(lists), DECODED_ROWS):
            part = lists[first : first + DECODED_ROWS]
            ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False))]
            tokens = part.flatten().to_numpy(zero_copy_only=False)
            borders = np.r_[0, np.cumsum(self.texts.lengths[tokens])]
            stay = np.ones(borders[-1], bool)
            if self.normaliser.prefixed or self.normaliser.trimmed:
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    while a < b and (self.silent[tokens[a]] or self.blank[tokens[a]]):
                        if self.blank[tokens[a]]:
                            stay[borders[a]] = False
                            if not self.normaliser.trimmed or self.texts.lengths[tokens[a]] > 1:
                                break
                        a += 1
            left = np.r_[0, np.cumsum(stay)][borders[ends]]
            made.append(strings(self.texts.join(tokens)[stay], left, "each_byte"))
        return pa.concat_arrays(made)


@lru_cache(maxsize=1)
def _model(serialized: bytes) -> PieceModel:
    """The model, read once by each Python worker."""
    return PieceModel(serialized)


def read_model(model: str | None) -> bytes:
    """The model file, read on the driver and sent along with the tasks.

    Without a path it is ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


_NUMBERS = ArrayType(IntegerType(), containsNull=False)
PIECES = [StructField("ids", _NUMBERS), StructField("starts", _NUMBERS)]


def _encoded(texts: pa.Array, known: PieceModel) -> list[pa.Array]:
    """Lists of ids, and of where their sources start."""
    made = [known.encode(data, borders) for _, _, data, borders in blocks(texts)]
    lengths = np.concatenate([np.zeros(1, np.int64), *(np.diff(m[2]) for m in made)])
    offsets = pa.array(np.cumsum(lengths).astype(np.int32))
    flat = (np.concatenate([np.empty(0, np.int32), *(m[k] for m in made)]) for k in (0, 1))
    return [pa.ListArray.from_arrays(offsets, pa.array(numbers)) for numbers in flat]


def encode(text: Column | str, model: str | None = None) -> Column:
    """``ids`` of each whole text between the begin and end id, and ``starts``.

    A piece stands for the bytes of the UTF-8 text from its start to the next one's;
    the end id starts where the text ends.  NULL counts as empty.
    """
    serialized = read_model(model)

    @F.arrow_udf(StructType(PIECES))
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _model(serialized)
        for texts in batches:
            yield pa.StructArray.from_arrays(_encoded(texts, known), ["ids", "starts"])
        known.memory.forget()

    return pieces(text)


def decode(ids: Column | str, model: str | None = None) -> Column:
    """Text of each list of ids; NULL gives an empty text, and bytes that are no UTF-8 become U+FFFD."""
    serialized = read_model(model)

    @F.arrow_udf(StringType())
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield _model(serialized).decode(lists)

    return texts(ids)


def _packed(lists: pa.ListArray) -> pa.Array:
    """Each list as the little-endian bytes of its 32-bit numbers."""
    offsets = pa.py_buffer(lists.offsets.to_numpy() * np.int32(4))
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, offsets, pa.py_buffer(lists.values.to_numpy())])


def round_trip(text: Column | str, model: str | None = None) -> Column:
    """``ids`` and ``starts`` of :func:`encode`, each packed as little-endian 32-bit numbers, and the ``text`` of :func:`decode`."""
    serialized = read_model(model)

    @F.arrow_udf(StructType([StructField("ids", BinaryType()), StructField("starts", BinaryType()), StructField("text", StringType())]))
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _model(serialized)
        for texts in batches:
            ids, starts = _encoded(texts, known)
            yield pa.StructArray.from_arrays([_packed(ids), _packed(starts), known.decode(ids)], ["ids", "starts", "text"])
        known.memory.forget()

    return both(text)
