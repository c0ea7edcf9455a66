"""Fill-in-the-middle examples: texts cut at line ends, with the middle part moved to the end.

A text is cut into prefix, middle and suffix.  Each part gets a mark, and one
rotation puts the parts into their order for training: prefix, suffix, middle
("psm") or suffix, prefix, middle ("spm").  A rotation exchanges two neighbouring
parts of a buffer by reversing each of them and then both together, so the same
step undoes it, and the exact text comes back from the output alone.

Forms and cuts are drawn from a hash of the seed and the document's id: runs
with one seed agree, however the rows are distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PLAIN, PSM, SPM = "plain", "psm", "spm"

EXAMPLE = StructType(
    [
        StructField("n_lines", LongType()),
        StructField("form", StringType()),
        StructField("prefix_chars", LongType()),
        StructField("middle_chars", LongType()),
        StructField("output", StringType()),
    ]
)


@dataclass(frozen=True)
class Marks:
    """What opens each part.  No mark may begin as another ends, or it could not be found again."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = (self.prefix, self.suffix, self.middle)
        for i, one in enumerate(marks):
            for j, other in enumerate(marks):
                overlap = any(one.endswith(other[:k]) for k in range(1, len(other) + (i != j)))
                if not one or overlap or (i != j and other in one):
                    raise ValueError(f"marks {one!r} and {other!r} overlap")

    def encoded(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.suffix.encode(), self.middle.encode()


def rotate(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Exchange ``buffer[start:border]`` and ``buffer[border:end]`` by three reversals."""
    for first, last in ((start, border), (border, end), (start, end)):
        buffer[first:last] = buffer[first:last][::-1]


def line_ends(raw: bytes) -> np.ndarray:
    """Where the lines of a text end; the last one needs no line feed."""
    ends = np.flatnonzero(np.frombuffer(raw, np.uint8) == 0x0A) + 1
    return ends if not raw or raw.endswith(b"\n") else np.append(ends, len(raw))


def arrange(raw: bytes, first: int, second: int, form: str, marks: Marks) -> bytes:
    """The text with marks, its parts cut at ``first`` and ``second``, in the order of ``form``."""
    prefix, suffix, middle = marks.encoded()
    buffer = bytearray(raw)
    for at, mark in ((second, suffix), (first, middle), (0, prefix)):
        buffer[at:at] = mark
    border = len(prefix) + len(middle) + second
    rotate(buffer, 0 if form == SPM else len(prefix) + first, border, len(buffer))
    return bytes(buffer)


def rebuild(output: bytes, form: str, marks: Marks) -> bytes:
    """The text that :func:`arrange` was given."""
    prefix, suffix, middle = marks.encoded()
    buffer = bytearray(output)
    # The suffix lies before what it followed, so rotating at its end takes it back.
    start = buffer.find(suffix)
    border = buffer.find(prefix if form == SPM else middle)
    rotate(buffer, start, border, len(buffer))
    for mark in (prefix, middle, suffix):
        at = buffer.find(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def _characters(raw: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80))


def draws(doc_id: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 for each document, from the SHA-256 of ``seed:id``; a NULL id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(
    docs: DataFrame,
    percent: int = 100,
    spm_percent: int = 50,
    seed: int = 7,
    marks: Marks = Marks(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """All rows and columns of ``docs``, with ``example`` (replaced, if there is one).

    ``percent`` of the texts are rearranged, ``spm_percent`` of those with the suffix
    first.  ``example`` holds the number of lines, the form, the characters of
    prefix and middle (NULL if plain) and the output.  Texts that are NULL, empty or
    contain a mark stay plain.  Rows with one id share their draws; rows given
    twice give equal examples, and an empty table gives an empty result.
    """
    known = marks.encoded()

    @F.arrow_udf(EXAMPLE)
    def example(texts: pa.Array, one: pa.Array, other: pa.Array, kept: pa.Array, order: pa.Array) -> pa.Array:
        made = []
        draw = zip(*(x.to_numpy().tolist() for x in (one, other, kept, order)), strict=True)
        for value, (h1, h2, h3, h4) in zip(texts, draw, strict=True):
            raw = (value.as_py() or "").encode()
            ends = line_ends(raw)
            if not raw or any(mark in raw for mark in known) or h3 % 100 >= percent:
                made.append((len(ends), PLAIN, None, None, raw.decode()))
                continue
            cuts = np.r_[0, ends]
            first, second = sorted((int(cuts[h1 % len(cuts)]), int(cuts[h2 % len(cuts)])))
            form = SPM if h4 % 100 < spm_percent else PSM
            sizes = _characters(raw[:first]), _characters(raw[first:second])
            made.append((len(ends), form, *sizes, arrange(raw, first, second, form, marks).decode()))
        columns = zip(*made, strict=True) if made else [[]] * len(EXAMPLE)
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], EXAMPLE.fieldNames())

    return docs.withColumn("example", example(F.col(text), *draws(doc_id, seed)))


def restore(output: Column | str, form: Column | str, marks: Marks = Marks()) -> Column:
    """The exact text behind an example's output; NULL stays NULL."""

    @F.arrow_udf(StringType())
    def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        made = []
        for value, form in zip(outputs.to_pylist(), forms.to_pylist(), strict=True):
            moved = value is not None and form in (PSM, SPM)
            made.append(rebuild(value.encode(), form, marks).decode() if moved else value)
        return pa.array(made, pa.string())

    return restored(output, form)
