"""Formatting conversations for training in windows of a limited number of tokens.

Turn lengths are summed along a conversation, so any stretch of turns has its
length as a difference of two sums. A window starts with the first turn that no
window has yet. It repeats the conversation's system turn and the turns just
before that first one, as far as the history allowance goes, and then takes new
turns as long as they fit. Each turn is *new* in exactly one window, and only
new assistant turns are under the loss mask, so every target is learnt once.

The template writes a turn as::

    <|im_start|>ROLE<|im_sep|>TEXT<|im_end|>

Control strings inside roles and texts, of this template and of other common
ones, get a word joiner (U+2060) after their first character, which
:func:`unescape` takes out again. Where the text already has joiners at that
place one more is added, so every text comes back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.llm.frames import text_or_empty

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Control strings without their first character: <|name|>, <s>, </s>, <<SYS>>, <</SYS>> and [INST], [/INST].
AFTER_ANGLE, AFTER_SQUARE = r"(?:\|[A-Za-z0-9_]+\|>|/?s>|</?SYS>>)", r"/?INST\]"
JOINER = "\u2060"
ESCAPE = rf"(<(?={JOINER}*{AFTER_ANGLE})|\[(?={JOINER}*{AFTER_SQUARE}))"
UNESCAPE = rf"(<(?={JOINER}+{AFTER_ANGLE})|\[(?={JOINER}+{AFTER_SQUARE})){JOINER}"

#: A token is about a word piece of up to six letters, a digit or a sign.
TOKEN = r"\p{L}{1,6}|\p{N}|[^\s\p{L}\p{N}]"
TURN_OVERHEAD = 4

#: Turns are summed in stretches of so many turn numbers first.
STRETCH = 256

#: Windows are chosen for so many budgets of turns at a time, so that a long conversation is spread over tasks.
SECTION = 16


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPE, f"$1{JOINER}")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, UNESCAPE, "$1")


def _spans(turns: str) -> Column:
    """Start and length, in code points of the formatted window, of each text under the loss mask."""

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + len(START) + F.length(turn["role"]) + len(SEP)
        size = F.length(turn["text"])
        span = F.struct(begin.cast("int").alias("start"), size.cast("int").alias("length"))
        return F.struct(
            (begin + size + len(END)).cast("int").alias("at"),
            F.when(turn["target"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")
    )
    return F.aggregate(turns, start, step, lambda state: state["spans"])


def _choose_windows(history: int) -> Column:
    """Where windows begin and end among a section's ``turns``, all in tokens from the conversation's start.

    ``low`` is where the repeated turns begin, ``first`` where the new ones do.
    """
    room = F.col("room")

    def low(turn: Column) -> Column:
        """The history of a window that starts with ``turn``: at least the turn before it, if both fit."""
        near = F.filter("turns", lambda t: (
            (t["start"] >= 0) & (t["start"] < turn["start"]) & (turn["end"] - t["start"] <= room)
            & ((turn["start"] - t["start"] <= history) | (t["end"] == turn["start"]))
        ))
        return F.coalesce(F.array_min(F.transform(near, lambda t: t["start"])), turn["start"])

    def window(low: Column, first: Column, end: Column) -> Column:
        return F.struct(low.alias("low"), first.alias("first"), end.alias("end"))

    def step(state: Column, turn: Column) -> Column:
        last = state["last"]
        # The turn after a system turn always stays with it.
        fits = last.isNotNull() & ((turn["end"] - F.greatest(last["low"], F.lit(0)) <= room) | (turn["start"] == 0))
        closed = F.when(last.isNull(), state["closed"]).otherwise(F.concat(state["closed"], F.array(last)))
        return F.struct(
            F.when(fits, state["closed"]).otherwise(closed).alias("closed"),
            F.when(fits, window(last["low"], last["first"], turn["end"]))
            .otherwise(window(low(turn), turn["start"], turn["end"])).alias("last"),
        )

    kind = "struct<low:bigint,first:bigint,end:bigint>"
    none = F.struct(F.array().cast(f"array<{kind}>").alias("closed"), F.lit(None).cast(kind).alias("last"))
    return F.aggregate(
        F.filter("turns", lambda t: t["own"]), none, step, lambda state: F.concat(state["closed"], F.array(state["last"]))
    )


def format_windows(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = 2048,
    history: int = 512,
    token_pattern: str = TOKEN,
) -> DataFrame:
    """One row per window: conversation, ``window``, ``formatted``, ``loss_spans``, ``n_context``, ``n_new``.

    ``window`` is the number of tokens before the window's first new turn,
    without the system turn. ``n_context`` counts the repeated turns, which come
    first. A window holds at most ``budget`` tokens, unless a single new turn
    and the system turn are longer. The turn before the first new one is
    repeated whenever both fit, even beyond ``history``, so an answer keeps its
    question.

    Turns are ordered by number, role and text, nulls first; repeated rows all
    stay. Null roles and texts are empty; rows without a conversation id form
    one conversation. Other columns are ignored.
    """
    order = ["turn", "role", "text"]
    section = SECTION * budget
    rows = turns.select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
        text_or_empty(role).alias("role"), text_or_empty(text).alias("text"),
    ).withColumn("stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(2**62)))).withColumn(
        "tokens", (F.regexp_count("text", F.lit(token_pattern)) + F.regexp_count("role", F.lit(token_pattern)) + TURN_OVERHEAD).cast("long")
    )
    # A conversation's first turn, if it is a system turn, is repeated in every window and not counted along.
    stretches = rows.groupBy("conv", "stretch").agg(
        F.sum("tokens").alias("total"), F.min(F.struct(*order, "tokens")).alias("first")
    )
    along = Window.partitionBy("conv").orderBy("stretch")
    stretches = (
        stretches.withColumn("first", F.first("first").over(along))
        .withColumn("before", F.coalesce(F.sum("total").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("system", F.when(F.col("first.role") == "system", F.struct("first.role", "first.text")))
        .withColumn("system_tokens", F.when(F.col("system").isNotNull(), F.col("first.tokens")).otherwise(0))
        .select(F.col("conv").alias("own_conv"), F.col("stretch").alias("own_stretch"), "before", "system", "system_tokens")
    )
    inside = Window.partitionBy("conv", "stretch").orderBy(*order)
    placed = (
        rows.withColumn("end", F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("previous", F.lag("tokens").over(inside))
        .join(stretches, F.col("conv").eqNullSafe(F.col("own_conv")) & (F.col("stretch") == F.col("own_stretch")))
        .withColumn("end", F.col("end") + F.col("before") - F.col("system_tokens"))
        .withColumn("start", F.col("end") - F.col("tokens"))
        .withColumn("home", F.greatest(F.lit(0), F.floor(F.col("start") / section)))
        # One turn of each section and stretch is enough to bring the system turn along.
        .withColumn("leads", F.col("previous").isNull() | (F.floor((F.col("start") - F.col("previous")) / section) < F.col("home")))
        # The next section's first window may repeat turns from the end of this one.
        .withColumn("section", F.explode(
            F.when(F.col("start") >= (F.col("home") + 1) * section - budget, F.array("home", F.col("home") + 1)).otherwise(F.array("home"))))
        .withColumn("own", F.col("section") == F.col("home"))
    )
    sections = (
        placed.groupBy("conv", "section")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "own", "role", "text"))).alias("turns"),
            F.max(F.when(F.col("leads"), F.col("system"))).alias("system"),
            (budget - F.max("system_tokens")).alias("room"), F.max("own").alias("has_own"),
        )
        .where("has_own")
        .withColumn("windows", _choose_windows(history))
    )

    def contents(window: Column) -> Column:
        held = F.filter("turns", lambda t: (t["start"] >= window["low"]) & (t["start"] < window["end"]))
        return F.struct(window["first"].alias("first"), F.transform(held, lambda t: F.struct(
            escape(t["role"]).alias("role"), escape(t["text"]).alias("text"), (t["start"] >= window["first"]).alias("new"),
            ((t["start"] >= window["first"]) & (t["role"] == "assistant")).alias("target"),
        )).alias("turns"))

    head = F.array(F.struct(
        escape(F.col("system.role")).alias("role"), escape(F.col("system.text")).alias("text"),
        F.lit(False).alias("new"), F.lit(False).alias("target"),
    ))
    return (
        sections.select("conv", "system", F.inline(F.transform("windows", contents)))
        .withColumn("turns", F.when(F.col("system").isNotNull() & (F.col("first") >= 0), F.concat(head, "turns")).otherwise(F.col("turns")))
        .withColumn("n_new", F.size(F.filter("turns", lambda t: t["new"])))
        .select(
            F.col("conv").alias(conversation),
            F.greatest(F.lit(0), F.col("first")).alias("window"),
            F.array_join(F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit(SEP), t["text"], F.lit(END))), "").alias("formatted"),
            _spans("turns").alias("loss_spans"),
            (F.size("turns") - F.col("n_new")).alias("n_context"),
            "n_new",
        )
    )


def read_windows(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Conversations read back from their formatted windows.

    Returns the conversation, ``turns`` (role and text, once each and in
    order), ``targets`` (the texts under the loss mask) and
    ``formatted_chars``.
    """
    segments = F.slice(F.split("formatted", F.lit(r"<\|im_end\|>")), F.col("n_context") + 1, F.col("n_new"))

    def turn(segment: Column) -> Column:
        parts = F.split(segment, F.lit(r"<\|im_start\|>|<\|im_sep\|>"))
        return F.struct(unescape(F.get(parts, F.lit(1))).alias("role"), unescape(F.get(parts, F.lit(2))).alias("text"))

    targets = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    read = windows.select(
        conversation, F.length("formatted").alias("chars"),
        F.struct("window", F.transform(segments, turn).alias("turns"), targets.alias("targets")).alias("part"),
    )
    return (
        read.groupBy(conversation)
        .agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
        .select(
            conversation, F.flatten("parts.turns").alias("turns"), F.flatten("parts.targets").alias("targets"), "formatted_chars"
        )
    )
