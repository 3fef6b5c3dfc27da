"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before
it are context, and only its reply is trainable. Control strings that occur
inside a role or a text are escaped, so a formatted example always reads back
to the turns it was made from.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TurnTemplate:
    """A turn is ``open role body text close``.

    ``reserved`` lists further strings that the tokenizer treats as control
    tokens; like the three markers they never appear unescaped inside a turn.
    Escaping puts a backslash after the first character of a control string,
    and one more where backslashes stand there already.
    """

    open: str = "<|turn|>"
    body: str = "<|text|>"
    close: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self) -> None:
        controls = self.controls
        for one in controls:
            if len(one) < 2 or "\\" in one:
                raise ValueError(f"a control string needs two characters or more and no backslash: {one!r}")
        for marker in (self.open, self.body, self.close):
            if any(marker != other and marker in other for other in controls):
                raise ValueError(f"marker {marker!r} is part of another control string")
            for other in controls:
                if any(marker.endswith(other[:n]) or other.endswith(marker[:n]) for n in range(1, min(len(marker), len(other)))):
                    raise ValueError(f"marker {marker!r} overlaps {other!r}")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.open, self.body, self.close, *self.reserved)

    def escape(self, text: Column) -> Column:
        starts = "|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self.controls)
        return F.regexp_replace(text, starts, r"$0\\")

    def unescape(self, text: Column) -> Column:
        added = "|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in self.controls)
        return F.regexp_replace(text, added, "")


def expand_replies(
    turns: DataFrame,
    template: TurnTemplate = TurnTemplate(),
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One formatted example for every turn of ``trained_role``.

    Returns the conversation column, ``last_turn`` (place of the example's
    last turn, from 1), ``example`` (the formatted text), ``loss_start`` and
    ``loss_end`` (code points of the trainable reply, end exclusive) and
    ``whole`` (the example holds the whole conversation). A conversation that
    ends with another role gets a last example without trainable text, so no
    turn is lost. Null roles and texts are empty; turns with equal order are
    sorted by role, then text; repeated rows stay; other columns are ignored.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit(""))
    t = template
    head = F.concat(F.lit(t.open), t.escape(F.col("role")), F.lit(t.body))
    segments = turns.select(
        F.col(conversation), F.col(order).alias("order"), empty(role).alias("role"), empty(text).alias("text")
    ).select(
        conversation,
        F.struct(
            "order",
            "role",
            "text",
            F.concat(head, t.escape(F.col("text")), F.lit(t.close)).alias("segment"),
            F.length(head).alias("head"),
        ).alias("turn"),
    )
    grouped = segments.groupBy(conversation).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    last = F.size("turns")
    ends = F.filter(
        F.sequence(F.lit(1), last), lambda i: (F.get(F.col("turns.role"), i - 1) == trained_role) | (i == last)
    )
    examples = grouped.select(conversation, F.col("turns.segment").alias("segments"), F.col("turns.head").alias("heads"), F.col("turns.role").alias("roles"), F.explode(ends).alias("last_turn"))
    trained = F.get("roles", F.col("last_turn") - 1) == trained_role
    return examples.select(
        conversation,
        "last_turn",
        F.array_join(F.slice("segments", 1, F.col("last_turn")), "").alias("example"),
        F.length(F.get("segments", F.col("last_turn") - 1)).alias("tail"),
        F.get("heads", F.col("last_turn") - 1).alias("head"),
        trained.alias("trained"),
        (F.col("last_turn") == F.size("segments")).alias("whole"),
    ).withColumn("loss_end", F.length("example") - F.when(F.col("trained"), len(t.close)).otherwise(0)).select(
        conversation,
        "last_turn",
        "example",
        F.when(F.col("trained"), F.length("example") - F.col("tail") + F.col("head")).otherwise(F.col("loss_end")).alias("loss_start"),
        "loss_end",
        "whole",
    )


def read_turns(example: Column, template: TurnTemplate = TurnTemplate()) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    t = template
    segments = F.filter(F.split(example, re.escape(t.open)), lambda _, i: i > 0)
    return F.transform(
        segments,
        lambda s: F.struct(
            t.unescape(F.substring_index(s, t.body, 1)).alias("role"),
            t.unescape(F.substring_index(F.substring_index(s, t.body, -1), t.close, 1)).alias("text"),
        ),
    )


def reply_digests(turns: DataFrame, template: TurnTemplate = TurnTemplate()) -> DataFrame:
    """What the formatted examples of each conversation hold, read back from them.

    ``turns_sha256`` covers every turn as role, line feed, text, line feed;
    ``loss_chars`` and ``loss_sha256`` all trainable text in order, unescaped;
    ``formatted_chars`` is the length of all examples together.
    """
    reply = template.unescape(F.substring(F.col("example"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = expand_replies(turns, template).select(
        "conv_id",
        F.when(F.col("whole"), read_turns(F.col("example"), template)).alias("turns"),
        F.struct("last_turn", reply.alias("reply")).alias("reply"),
        F.length("example").cast("long").alias("chars"),
        F.when(F.col("loss_end") > F.col("loss_start"), 1).otherwise(0).alias("trained"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    per_example = read.select(
        "conv_id", "reply", "chars", "trained", F.size("turns").cast("long").alias("n"), F.when(F.col("turns").isNotNull(), F.sha2(lines, 256)).alias("sha")
    )
    return (
        per_example.groupBy("conv_id")
        .agg(
            F.max("n").alias("n_turns"),
            F.max("sha").alias("turns_sha256"),
            F.sort_array(F.collect_list("reply")).alias("replies"),
            F.sum("chars").alias("formatted_chars"),
            F.sum("trained").alias("n_trained"),
        )
        .withColumn("loss", F.array_join("replies.reply", ""))
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_trained",
        )
    )
