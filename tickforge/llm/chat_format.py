"""Chat formatting: turns of a conversation to training text with a loss mask.

A declarative template names the marks around a turn, the roles a model is
trained on and the order in which roles may follow each other.  A finite-state
machine walks the roles of each conversation and reports whether their order is
allowed; every conversation is formatted whole either way, so the caller decides
what to do with the others.

Control strings inside a text are escaped, which makes the output readable back
without loss.  Only built-in column functions are used; the one shuffle brings
the turns of a conversation together, since a conversation is one output row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, trained roles and turn order.

    ``order`` maps a state (the last role, or ``start``) to the roles that may
    follow; ``final`` lists the states in which a conversation may end.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>\n"
    trained: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant", "user")

    def escapes(self) -> list[tuple[str, str]]:
        """Control strings and what stands for them; the escape character comes first."""
        return [("\\", "\\b"), (self.turn_start.strip(), "\\s"), (self.turn_end.strip(), "\\e"),
                (self.role_end.strip(), "\\r")]


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escaped(text: Column, template: ChatTemplate, role: bool = False) -> Column:
    """Text without control strings; the mark that ends a role is only escaped in roles."""
    return _replaced(text, template.escapes() if role else template.escapes()[:-1])


def unescaped(text: Column, template: ChatTemplate) -> Column:
    """Inverse of ``escaped``."""
    return _replaced(text, [(new, old) for old, new in reversed(template.escapes())])


def _last_state(turns: Column, template: ChatTemplate) -> Column:
    steps = F.create_map(*(F.lit(x) for state, roles in template.order.items()
                           for role in roles for x in (f"{state}>{role}", role)))
    return F.aggregate(turns, F.lit("start"), lambda state, t: F.coalesce(
        F.try_element_at(steps, F.concat(state, F.lit(">"), t["role"])), F.lit("invalid")))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Returns ``conv_id``, ``valid_order`` (boolean) and ``segments``, an array of
    ``text`` and ``loss``; the texts joined are the training text.

    Turns are ordered by ``turn`` (nulls first), ties by role and text; repeated
    rows are repeated turns.  A null role or text counts as empty, a null
    ``conv_id`` is one conversation of its own, an empty table gives no rows, and
    further columns are ignored.
    """
    blank = F.lit("")
    said = turns.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")).alias("said"))
    talks = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.turn_start), escaped(t["role"], template, role=True), F.lit(template.role_end))
        parts = ((head, F.lit(False)), (escaped(t["text"], template), t["role"].isin(*template.trained)),
                 (F.lit(template.turn_end), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return talks.select(
        "conv_id", _last_state(F.col("turns"), template).isin(*template.final).alias("valid_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Array of ``role`` and ``text`` read back from a training text."""
    turns = F.split(formatted, re.escape(template.turn_end))

    def turn(body: Column) -> Column:
        role = F.substring_index(body, template.role_end, 1)
        text = F.substr(body, F.length(role) + len(template.role_end) + 1)
        return F.struct(unescaped(F.substr(role, F.lit(len(template.turn_start) + 1)), template).alias("role"),
                        unescaped(text, template).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read them back and return counts and SHA-256 digests of what was read.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    break; ``loss_sha256`` the text under the loss mask.
    """
    done = format_conversations(turns, template)
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                    lambda s: unescaped(s["text"], template)), "")
    read = (done.select("conv_id", "valid_order", whole.alias("formatted"), loss.alias("loss"))
            .select("*", read_turns(F.col("formatted"), template).alias("turns")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order")
