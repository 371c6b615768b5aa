"""Chat turns as one training text, checked by a grammar round trip.

A conversation is a run of turns, and a turn is a text between the markers of its role::

    [INST] user text [/INST]     <s>assistant text</s>     <<SYS>>system text<</SYS>>
    [ROLE]any other role[TEXT]text[/ROLE]

Texts may hold these markers too.  Each turn is therefore rendered and parsed again.  Where the
parser doesn't return what went in, the markers in the text are escaped, by a backslash after
their first character; markers that have backslashes already get one more.  So the parser,
which takes one backslash away, recovers every text.  The finished conversation is parsed once
more and must equal its source, or the job fails.

All of it runs in Spark SQL functions.  Turns go in the order of ``turn``; null turns come
first, and ties go by role and text.  Null texts and roles count as empty.  Rows without a
``conv_id`` form one conversation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKERS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER_ROLE, ROLE_END, OTHER_END = "[ROLE]", "[TEXT]", "[/ROLE]"
# A marker, or an escaped one, in two parts: backslashes go between them.
MARKER_START, MARKER_REST = r"([\[<])", r"(\\*(?:/?INST\]|/?ROLE\]|TEXT\]|/?s>|</?SYS>>))"
TURNS = "(?s)" + "|".join(
    f"{re.escape(opening)}.*?{re.escape(closing)}" for opening, closing in [*MARKERS.values(), (OTHER_ROLE, OTHER_END)]
)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, MARKER_START + MARKER_REST, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, MARKER_START + r"\\" + MARKER_REST, "$1$2")


def _opening(role: Column, shown_role: Column) -> Column:
    found = F.concat(F.lit(OTHER_ROLE), shown_role, F.lit(ROLE_END))
    for name, (opening, _) in MARKERS.items():
        found = F.when(role == name, F.lit(opening)).otherwise(found)
    return found


def _closing(role: Column) -> Column:
    found = F.lit(OTHER_END)
    for name, (_, closing) in MARKERS.items():
        found = F.when(role == name, F.lit(closing)).otherwise(found)
    return found


def _turn(rendered: Column) -> Column:
    """Role and text of one rendered turn."""

    def between(opening: Column | int, closing: str) -> Column:
        return unescaped(F.substring(rendered, opening + F.lit(1), F.length(rendered) - opening - len(closing)))

    name_end = F.instr(rendered, ROLE_END) - 1
    name = unescaped(F.substring(rendered, F.lit(len(OTHER_ROLE) + 1), name_end - len(OTHER_ROLE)))
    found = F.struct(name.alias("role"), between(name_end + len(ROLE_END), OTHER_END).alias("text"))
    for role, (opening, closing) in MARKERS.items():
        turn = F.struct(F.lit(role).alias("role"), between(F.lit(len(opening)), closing).alias("text"))
        found = F.when(F.startswith(rendered, F.lit(opening)), turn).otherwise(found)
    return found


def parsed(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(TURNS), F.lit(0)), _turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation (``conv_id, turn, role, text``): ``conv_id, formatted,
    loss_spans``.

    ``loss_spans`` lists where the text of each assistant turn stands in ``formatted``, as
    ``start, length`` in characters from 0.  Training computes its loss on these alone.
    """
    turns = conversations.select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    role, text, closing = F.col("role"), F.col("text"), _closing(F.col("role"))
    plain = F.concat(_opening(role, role), text, closing)
    survives = parsed(plain) == F.array(F.struct("role", "text"))
    turns = turns.withColumn("opening", _opening(role, F.when(survives, role).otherwise(escaped(role))))
    turns = turns.withColumn("body", F.when(survives, text).otherwise(escaped(text)))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rendered = F.concat("opening", "body", closing)
    turns = turns.select(
        "conv_id",
        F.struct(
            F.row_number().over(order).alias("place"),
            rendered.alias("rendered"),
            F.struct("role", "text").alias("source"),
            F.struct(
                (F.sum(F.length(rendered)).over(order.rowsBetween(Window.unboundedPreceding, 0))
                - F.length(rendered) + F.length("opening")).cast("int").alias("start"),
                F.length("body").alias("length"),
            ).alias("span"),
        ).alias("turn"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    whole = whole.select("conv_id", "turns", F.array_join("turns.rendered", "").alias("formatted"))
    same = parsed(F.col("formatted")) == F.col("turns.source")
    lost = F.raise_error(F.concat(F.lit("conversation changed by formatting: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    answers = F.filter("turns", lambda turn: turn["source"]["role"] == "assistant")
    return whole.select(
        "conv_id",
        F.when(same, F.col("formatted")).otherwise(lost).alias("formatted"),
        F.transform(answers, lambda turn: turn["span"]).alias("loss_spans"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: ``conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars``.  Two corpora that agree in these
    train a model on the same turns and the same answers."""
    formatted = format_conversations(conversations)

    def answer(span: Column) -> Column:
        return unescaped(F.substring(F.col("formatted"), span["start"] + 1, span["length"]))

    def line(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    read = formatted.select(
        "conv_id",
        parsed(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", answer), "").alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
