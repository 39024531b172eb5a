"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds what happened to the messages of conversations: a message starts,
text is streamed to it, it is edited or generated again. Folding a
conversation's events in order gives its final messages, which are rendered
with turn marks:

    <|im_start|>role
    text<|im_end|>

Texts may contain such marks themselves. After every `<` and any backslashes
that are followed by `|`, one backslash is added, so a rendered text never
holds a mark; removing one backslash restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def fold_messages(log: DataFrame) -> DataFrame:
    """Final messages of every conversation: conversation, position, role, text.

    log has the columns conversation, sequence, message, event, role and text.
    Events of a message take effect by sequence:

    * `message` and `edit` set its text; `regenerate` drops what it had and
      sets its text again, usually to nothing;
    * any other event (`delta`) adds its text at the end.

    A message stands where its first event stands, and has the first role that
    its events name. A null text adds nothing, a null role counts as empty.
    Events with the same sequence are taken in the order of event and text, so
    repeated rows of a delta add their text twice. Other columns are ignored.
    """
    sets_text = F.col("event").isin("message", "edit", "regenerate")
    events = (
        log.repartition("conversation")
        .groupBy("conversation", "message")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "sequence", (~F.coalesce(sets_text, F.lit(False))).alias("adds"),
                        F.coalesce("text", F.lit("")).alias("text"),
                    )
                )
            ).alias("events"),
            F.min("sequence").alias("position"),
            F.min_by("role", F.when(F.col("role").isNotNull(), F.struct("sequence", "role"))).alias("role"),
        )
    )
    # the events since the text was last set
    last_set = F.size("events") - F.array_position(F.reverse(F.transform("events", lambda e: e["adds"])), F.lit(False)) + 1
    first = F.when(F.forall("events", lambda e: e["adds"]), 1).otherwise(last_set).cast("int")
    return events.select(
        "conversation", "position", F.coalesce("role", F.lit("")).alias("role"), "message",
        F.array_join(F.transform(F.slice("events", first, F.size("events")), lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: `formatted`, the whole transcript, and `segments`.

    The segments are the transcript in parts, each with `learn`: whether a
    model learns from it. Only the texts of learned_role are learned, without
    their marks. Line breaks within a role become spaces. The transcript of a
    conversation is one value, so a conversation must fit into a task.
    """
    turns = messages.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("position", "message", "role", "text"))).alias("turns")
    )
    part = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    return turns.select(
        "conversation",
        F.flatten(
            F.transform(
                "turns",
                lambda t: F.array(
                    part(F.concat(F.lit(START), escape(F.translate(t["role"], "\n", " ")), F.lit("\n")), F.lit(False)),
                    part(escape(t["text"]), t["role"] == learned_role),
                    part(F.lit(END), F.lit(False)),
                ),
            )
        ).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript, as structs (role, text)."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda t: t != "")
    body = lambda t: F.substring(t, len(START) + 1, 2**31 - 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(body(t), "\n", 1)).alias("role"),
            unescape(F.regexp_replace(t, r"\A[^\n]*+\n", "")).alias("text"),
        ),
    )


def learned_text(segments: Column) -> Column:
    """All text that a model learns from, with its marks restored."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
