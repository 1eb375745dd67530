"""Formatting conversations for training, with a mask of the text to learn.

A template states the control strings around a turn, whose text counts for the
loss, and which role may follow which. That table is run as a finite-state
machine to check the order of turns. A formatted conversation is a list of
segments with a loss flag each; put together they are the training text.

All control strings begin with one character, which is escaped inside texts.
So a text may hold the template's own strings, and a formatted conversation can
always be taken apart again.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A turn is ``opening`` role ``colon`` text ``closing``. ``learned`` names
    the roles whose text counts for the loss. ``follows`` has for each role, and
    for ``start``, the roles that may come next; a conversation may end after
    the roles in ``last``."""

    opening: str = "<turn>"
    colon: str = "<says>"
    closing: str = "</turn>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """Write the text without ``<``, which begins every control string."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\e")), F.lit("<"), F.lit("\\m"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("\\m"), F.lit("<")), F.lit("\\e"), F.lit("\\"))


def is_valid(roles: Column, template: Template) -> Column:
    """Run the roles through the template's transitions."""
    moves = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after])
    end = F.aggregate(roles, F.lit("start"), lambda state, role: F.when(
        F.array_contains(moves, F.concat(state, F.lit("\n"), role)), role).otherwise("rejected"))
    return end.isin(*template.last)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """``(conv_id, valid, segments, formatted)`` for ``turns(conv_id, turn, role,
    text)``: whether the roles come in an allowed order, the pieces of text with
    their loss flag, and the whole text.

    A null text or role is an empty one. Turns with the same number come in order
    of role and text, repeated rows one after the other, and null numbers first.
    Rows without a ``conv_id`` are one conversation. Other columns are ignored.
    """
    empty = F.lit("")
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(template.opening), escape(turn["role"]), F.lit(template.colon))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in (
            (head, F.lit(False)), (escape(turn["text"]), turn["role"].isin(*template.learned)),
            (F.lit(template.closing), F.lit(False)))])

    return (talks.withColumn("segments", F.flatten(F.transform("turns", pieces)))
            .select("conv_id", is_valid(F.col("turns.role"), template).alias("valid"), "segments",
                    F.array_join("segments.text", "").alias("formatted")))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation as an array of role and text."""
    parts = F.split(formatted, re.escape(template.closing))
    inside = lambda part: F.substr(part, F.lit(len(template.opening) + 1))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescape(F.split_part(inside(part), F.lit(template.colon), F.lit(1))).alias("role"),
        unescape(F.split_part(inside(part), F.lit(template.colon), F.lit(2))).alias("text")))


def digest_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Figures of each formatted conversation, read back from what was written:
    its turns, the text to learn, and the length of the whole."""
    made = format_conversations(turns, template).withColumn("read", read_turns(F.col("formatted"), template))
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return made.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
