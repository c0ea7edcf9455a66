"""Chat formatting: turns become text segments with loss flags, by a declarative template.

A template says how each role's turns are marked, which of them a model learns
from, and which role may follow which.  That last table is a finite-state
machine whose state is the role of the turn before.

Turns stay rows: each has its segments, and all segments of a conversation in
order are its training text.  No task ever holds a whole conversation.

Control strings inside texts are escaped with a backslash after their first
character, one more than was there before, so that the marks stay unique and
:func:`read_turns` gives back every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class Mark:
    """What stands before and after the text of a turn, and whether the text counts for the loss."""

    opens: str
    closes: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Marks of each role, and the roles that may follow each.

    ``follows`` maps the role before, None at the start, to the roles allowed
    next; ``last`` has the roles that may end a conversation.  Turns of any
    other role carry their role's name between ``name_opens`` and ``other.opens``.
    """

    roles: dict[str, Mark] = field(
        default_factory=lambda: {
            "system": Mark("[SYS]", "[/SYS]"),
            "user": Mark("[INST]", "[/INST]"),
            "assistant": Mark("<s>", "</s>", loss=True),
        }
    )
    name_opens: str = "[ROLE]"
    other: Mark = Mark("[TEXT]", "[/TEXT]")
    follows: dict[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        firsts = {c[0] for c in self.controls() if c}
        for control in self.controls():
            if len(control) < 2 or ESCAPE in control or firsts & set(control[1:]):
                raise ValueError(f"{control!r}: first characters of control strings and backslashes must not recur")
        opens = [m.opens for m in self.roles.values()] + [self.name_opens]
        if len(set(opens)) < len(opens):
            raise ValueError("two roles have the same opening mark")

    def controls(self) -> list[str]:
        marks = [*self.roles.values(), self.other]
        return [self.name_opens, *(m.opens for m in marks), *(m.closes for m in marks)]

    def _after_first(self, pattern: str) -> str:
        """``pattern`` for each first character of control strings, looking ahead to the rest of one."""
        rests: dict[str, list[str]] = {}
        for c in sorted(set(self.controls())):
            rests.setdefault(c[0], []).append(re.escape(c[1:]))
        return "|".join(pattern.format(re.escape(c), rf"(?=\\*(?:{'|'.join(r)}))") for c, r in rests.items())

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_first("{}{}"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_first(r"(?<={})\\{}"), "")


def format_turns(
    turns: DataFrame,
    template: Template = Template(),
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Segments of every turn, with ``in_order`` false where the machine refuses it.

    Returns one row per turn: the conversation column, ``position`` from 1,
    ``segments`` (structs of text and loss) and ``in_order``.  NULL texts count as
    empty, NULL roles as a role without a name.  Turns with one number are taken
    by role, then text; repeated rows stay repeated.  Refused turns are formatted
    too, so that callers decide.  Other columns are dropped.
    """
    rows = turns.select(
        F.col(conversation),
        F.col(order).alias("order"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    by_turn = Window.partitionBy(conversation).orderBy("order", "role", "text")
    before, after = F.lag("role").over(by_turn), F.lead("role").over(by_turn)
    allowed = F.lit(False)
    for state, roles in template.follows.items():
        here = before.isNull() if state is None else before == state
        allowed = F.when(here, F.col("role").isin(*roles)).otherwise(allowed)
    ends_well = after.isNotNull() | F.col("role").isin(*template.last)

    def segments(opens: Column, closes: str, loss: bool) -> Column:
        parts = [(opens, False), (template.escape(F.col("text")), loss), (F.lit(closes), False)]
        return F.array(*[F.struct(part.alias("text"), F.lit(flag).alias("loss")) for part, flag in parts])

    name = F.concat(F.lit(template.name_opens), template.escape(F.col("role")), F.lit(template.other.opens))
    made = segments(name, template.other.closes, template.other.loss)
    for known, mark in template.roles.items():
        made = F.when(F.col("role") == known, segments(F.lit(mark.opens), mark.closes, mark.loss)).otherwise(made)
    return rows.select(
        conversation,
        F.row_number().over(by_turn).alias("position"),
        made.alias("segments"),
        (allowed & ends_well).alias("in_order"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column, template: Template = Template()) -> Column:
    """The unescaped text under the loss mask."""
    return template.unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """Role and text of one turn, taken from its formatted text."""

    def between(text: Column, opens: str, closes: str) -> Column:
        return F.substring(text, F.lit(len(opens) + 1), F.length(text) - len(opens) - len(closes))

    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), template.unescape(text).alias("text"))

    named = between(formatted, template.name_opens, template.other.closes)
    split = F.instr(named, template.other.opens)
    found = turn(
        template.unescape(F.substring(named, F.lit(1), split - 1)),
        F.substring(named, split + len(template.other.opens), F.length(named)),
    )
    for role, mark in template.roles.items():
        own = turn(F.lit(role), between(formatted, mark.opens, mark.closes))
        found = F.when(formatted.startswith(mark.opens), own).otherwise(found)
    return found
