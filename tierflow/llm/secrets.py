"""Secrets in whole texts: known forms by pattern, unknown ones by sliding-window entropy.

Random keys use their alphabet evenly; words and identifiers do not.  Strings
of key characters are therefore searched with a window whose Shannon entropy is
kept up to date from the counts of the one character that leaves and the one
that enters.  Each character class has its own threshold, which all but one in a
thousand random windows reach.  Identifiers reach it too, so strings of long words
and numbers need more.  Strings that an allow-list knows, such as UUIDs, are left alone.

Everything is a column expression over one row's text: no shuffle, no Python.
Positions count code points from 0, ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Form:
    """A known form of secret: ``group`` of ``pattern`` must have ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


#: Known forms, in the order in which spans with one start are listed.
FORMS = (
    Form(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        8,
    ),
    Form("access", r"AKIA[A-Z0-9]+", 0, 16),
    Form("hex", r"[0-9a-f]{32,}", 0, 32),
)


@dataclass(frozen=True)
class CharacterClass:
    """Strings made of ``members`` are suspicious where a window reaches ``bits`` of entropy, or ``worded`` if they read like words."""

    kind: str
    members: str
    bits: float
    worded: float


#: The first class that has all characters of a string judges it.
CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 2.7, 3.2),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_=-", 3.48, 4.0),
)
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

#: Words and numbers of an identifier; random strings change between them every other character.
PIECE = r"[A-Z]*[a-z]+|[A-Z]+|[0-9]+"
#: Characters a piece, on average, from which a string reads like words.
WORDED = 3.5

#: Whole candidates that are no secrets: UUIDs, plain words and numbers, words joined by - _ or /.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[^0-9]*",
    r"[^A-Za-z]*",
    r"([A-Za-z]+|[0-9]+)([-_/=]+([A-Za-z]+|[0-9]+))*[-_/=]*",
)


#: Elements that a running pass appends to one list; appending copies the list.
BLOCK = 256


def _running(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], type_: str) -> Column:
    """What ``step`` makes of each item and of a number carried from item to item, from 0 on.

    ``step`` gives the next number and a value of type ``type_``.  Values are gathered
    in blocks, because one growing list would cost the square of its length.
    """
    state = lambda at, made: F.struct(at.alias("at"), made.alias("made"))
    # The items are named first: an expression inside a lambda is computed again for every element.
    starts = lambda n: F.when(n > 0, F.sequence(F.lit(1), n, F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(
        F.array(items), lambda all_: F.transform(starts(F.size(all_)), lambda first: F.slice(all_, first, BLOCK))
    )[0]
    one, many = F.array().cast(f"array<{type_}>"), F.array().cast(f"array<array<{type_}>>")

    def add(s: Column, x: Column) -> Column:
        at, value = step(s["at"], x)
        return state(at, F.array_append(s["made"], value))

    def add_block(s: Column, block: Column) -> Column:
        block = F.aggregate(block, state(s["at"], one), add)
        return F.transform(F.array(block), lambda b: state(b["at"], F.array_append(s["made"], b["made"])))[0]

    return F.aggregate(blocks, state(F.lit(0), many), add_block, lambda s: F.flatten(s["made"]))


def _spans(text: Column, pattern: str, group: int) -> Column:
    """Start, end and value (a group) of each match, from left to right.

    Spark gives the matches and the pieces between them, but no positions:
    those are the running length of both.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def place(at: Column, x: Column) -> tuple[Column, Column]:
        first = at + F.length(x["gap"])
        end = first + F.coalesce(F.length(x["match"]), F.lit(0))
        return end, F.struct(first.alias("start"), end.alias("end"), x["value"].alias("value"))

    spans = _running(found, place, "struct<start:int,end:int,value:string>")
    # The piece after the last match has no match of its own.
    spans = F.filter(spans, lambda s: s["value"].isNotNull())
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


#: What one more character adds to the sum behind the entropy, by how often the window has it already.
GAINS = [(c + 1) * math.log2(c + 1) - c * math.log2(c or 1) for c in range(WINDOW)]
#: Windows that are followed from one start; a long string is taken in several such stretches.
STRETCH = 256


def _random_part(value: Column, bits: Column) -> Column:
    """First start and last start of windows with at least ``bits`` of entropy; NULLs if there is none.

    The entropy of a window is log2(w) - sum / w, where the sum runs over c * log2(c)
    for the count c of each distinct character.
    """
    most = WINDOW * (math.log2(WINDOW) - bits) + 1e-9
    gains = F.array(*[F.lit(g) for g in GAINS])
    count = lambda part, c: F.length(part) - F.length(F.replace(part, c, F.lit("")))
    at = lambda part, i, n=1: F.substring(part, i, F.lit(n))
    state = lambda total, first, last: F.struct(total.alias("sum"), first.alias("first"), last.alias("last"))

    def follow(begin: Column) -> Column:
        part = F.substring(value, begin + 1, F.lit(STRETCH + WINDOW - 1))
        return F.transform(F.array(part), lambda part: _follow(part, begin))[0]

    def _follow(part: Column, begin: Column) -> Column:
        # The first window grows character by character, later ones lose one and gain one.
        total = F.aggregate(
            F.sequence(F.lit(1), F.lit(WINDOW)),
            F.lit(0.0),
            lambda s, i: s + gains[count(F.substring(part, F.lit(1), i - 1), at(part, i))],
        )
        nowhere = F.lit(None).cast("int")

        def judge(total: Column, s: Column, i: Column) -> Column:
            hit = total <= most
            first = F.when(hit, F.coalesce(s["first"], begin + i)).otherwise(s["first"])
            return state(total, first, F.when(hit, begin + i).otherwise(s["last"]))

        def slide(s: Column, i: Column) -> Column:
            both = at(part, i + 1, WINDOW - 1)
            total = s["sum"] - gains[count(both, at(part, i))] + gains[count(both, at(part, i + WINDOW))]
            return F.transform(F.array(total), lambda total: judge(total, s, i))[0]

        start = F.transform(F.array(total), lambda total: judge(total, state(total, nowhere, nowhere), F.lit(0)))[0]
        steps = F.length(part) - WINDOW
        moves = F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(moves, start, slide)

    begins = F.sequence(F.lit(0), F.length(value) - WINDOW, F.lit(STRETCH))
    return F.transform(
        F.array(F.transform(begins, follow)),
        lambda found: F.struct(F.array_min(found["first"]).alias("first"), F.array_max(found["last"]).alias("last")),
    )[0]


def _entropy_spans(text: Column, order: int) -> Column:
    """The random parts of strings of key characters that no allow-list knows."""
    unknown = F.filter(
        _spans(text, CANDIDATE, 0), lambda s: ~F.rlike(s["value"], F.lit("^(" + "|".join(ALLOWED) + ")$"))
    )

    def classify(value: Column) -> Column:
        found = F.lit(len(CLASSES))
        for k, c in reversed(list(enumerate(CLASSES))):
            found = F.when(F.rlike(value, F.lit(f"^[{c.members}]+$")), k).otherwise(found)
        return found

    bits, worded = (F.array(*[F.lit(b) for b in column]) for column in zip(*((c.bits, c.worded) for c in CLASSES), strict=True))
    reads_like_words = lambda value: F.length(value) >= WORDED * F.regexp_count(value, F.lit(PIECE))
    listed = F.transform(
        unknown,
        lambda s: F.struct(
            s["start"].alias("start"),
            classify(s["value"]).alias("class"),
            F.when(reads_like_words(s["value"]), worded).otherwise(bits).alias("bits"),
            s["value"].alias("value"),
        ),
    )
    known = F.filter(listed, lambda s: s["class"] < len(CLASSES))
    parts = F.transform(
        known,
        lambda s: F.struct(
            s["start"].alias("start"),
            s["class"].alias("class"),
            _random_part(s["value"], F.get(s["bits"], s["class"])).alias("part"),
        ),
    )
    kinds = F.array(*[F.lit(c.kind) for c in CLASSES])
    return F.transform(
        F.filter(parts, lambda s: s["part"]["first"].isNotNull()),
        lambda s: F.struct(
            (s["start"] + s["part"]["first"]).alias("start"),
            (s["class"] + order).alias("order"),
            (s["start"] + s["part"]["last"] + WINDOW).alias("end"),
            F.get(kinds, s["class"]).alias("kind"),
        ),
    )


#: A span as the functions below pass it on.
SPAN = "struct<start:int,order:int,end:int,kind:string>"


def _known_spans(text: Column, form: Form, order: int) -> Column:
    found = F.filter(_spans(text, form.pattern, form.group), lambda s: F.length(s["value"]) >= form.least)
    return F.transform(
        found,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(form.kind).alias("kind")
        ),
    )


def _untouched(known: Column, random: Column) -> Column:
    """All known spans, and those random ones that share no character with a known one.

    One pass over the starts of known and the ends of random spans: when a random
    span ends, every known one that began before is counted in the furthest end so far.
    """
    event = lambda s, at, is_known: F.struct(at.alias("at"), F.lit(is_known).alias("known"), s.alias("span"))
    events = F.array_sort(
        F.concat(
            F.transform(known, lambda s: event(s, s["start"], True)),
            F.transform(random, lambda s: event(s, s["end"], False)),
        )
    )

    def judge(reach: Column, e: Column) -> tuple[Column, Column]:
        further = F.when(e["known"], F.greatest(reach, e["span"]["end"])).otherwise(reach)
        stays = e["known"] | (reach <= e["span"]["start"])
        return further, F.struct(stays.alias("stays"), e["span"].alias("span"))

    judged = _running(events, judge, f"struct<stays:boolean,span:{SPAN}>")
    return F.transform(F.filter(judged, lambda j: j["stays"]), lambda j: j["span"])


def secret_spans(text: Column) -> Column:
    """All secrets of a text by start: structs of start, order, end and kind.

    Known forms are reported in full, each kind on its own; kinds may overlap.
    Entropy adds what no known form touches.  NULL and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    known = [_known_spans(text, form, order) for order, form in enumerate(FORMS)]
    untouched = _untouched(F.concat(*known), _entropy_spans(text, len(FORMS)))
    return F.array_sort(untouched)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with a column ``secrets`` added (replaced, if there is one)."""
    return docs.withColumn("secrets", secret_spans(F.col(text)))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
