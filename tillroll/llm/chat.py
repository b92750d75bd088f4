"""Training text for conversations, formatted with Spark expressions alone."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, AND, END, BREAK = "<|im_start|>", "<|im_and|>", "<|im_end|>", "<|im_br|>"
# Strings that this template or other common chat templates give a meaning.
CONTROL_STRINGS = (
    START, AND, END, BREAK,
    "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)


def _control_pattern() -> tuple[str, str]:
    """Control strings as (first character and backslashes, rest of the string)."""
    firsts = "".join(sorted({re.escape(c[0]) for c in CONTROL_STRINGS}))
    rests = "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS)
    return f"([{firsts}])", f"(\\\\*)(?=(?:{rests}))"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string.

    Control strings that already hold backslashes there get one more, which
    keeps the change reversible.
    """
    first, rest = _control_pattern()
    return F.regexp_replace(text, first + rest, "$1\\\\$2")


def unescape(text: Column) -> Column:
    first, rest = _control_pattern()
    return F.regexp_replace(text, first + "\\\\" + rest, "$1$2")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation, with the spans that count in the loss.

    ``turns`` has conv_id, turn, role and text.  Turns are sorted by number, then
    role and text; neighbours of the same role share one block, their texts kept
    apart by a marker.  Null roles and texts count as empty, null turn numbers come
    first, and rows with a null conv_id make up one conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``, an array of (start,
    chars) over ``formatted``, one for each text of ``trained_role``.  A
    conversation becomes one value, so it has to fit into a task's memory.
    """
    clean = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", BREAK).alias("role"),
            escape(F.coalesce("text", F.lit(""))).alias("text"),
        ).alias("said"),
    )
    sorted_turns = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    said, heads = F.col("said"), F.col("heads")

    def role_at(i: Column) -> Column:
        return F.get(said, i)["role"]

    numbered = sorted_turns.withColumn(
        "heads",
        F.filter(
            F.sequence(F.lit(0), F.size(said) - 1),
            lambda i: (i == 0) | (role_at(i) != role_at(i - 1)),
        ),
    )
    blocks = numbered.withColumn(
        "blocks",
        F.transform(
            heads,
            lambda at, k: F.slice(
                said, at + 1, F.coalesce(F.get(heads, k + 1), F.size(said)) - at
            ),
        ),
    )
    formatted = F.array_join(
        F.transform(
            F.col("blocks"),
            lambda b: F.concat(
                F.lit(START),
                F.get(b, F.lit(0))["role"],
                F.lit("\n"),
                F.array_join(F.transform(b, lambda t: t["text"]), AND),
                F.lit(f"{END}\n"),
            ),
        ),
        "",
    )
    span = "array<struct<start:int,chars:int>>"

    def add_block(seen: Column, block: Column) -> Column:
        role = F.get(block, F.lit(0))["role"]
        opened = seen["at"] + len(START) + F.length(role) + 1
        inside = F.aggregate(
            block,
            F.struct(opened.alias("at"), F.array().cast(span).alias("spans")),
            lambda s, t: F.struct(
                (s["at"] + F.length(t["text"]) + len(AND)).alias("at"),
                F.concat(
                    s["spans"],
                    F.array(F.struct(s["at"].alias("start"), F.length(t["text"]).alias("chars"))),
                ).alias("spans"),
            ),
        )
        return F.struct(
            (inside["at"] - len(AND) + len(END) + 1).alias("at"),
            F.when(role == trained_role, F.concat(seen["spans"], inside["spans"]))
            .otherwise(seen["spans"])
            .alias("spans"),
        )

    spans = F.aggregate(
        F.col("blocks"),
        F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans")),
        add_block,
        lambda s: s["spans"],
    )
    return blocks.select("conv_id", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn, parsed from a formatted conversation."""
    blocks = F.slice(F.split(formatted, re.escape(START)), F.lit(2), F.size(F.split(formatted, re.escape(START))))

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(
            block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END) - 1
        )
        return F.transform(
            F.split(body, re.escape(AND), -1),
            lambda text: F.struct(
                unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
                unescape(text).alias("text"),
            ),
        )

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the formatted text."""
    read = format_conversations(turns).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(
                "loss_spans",
                lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["chars"])),
            ),
            "",
        ).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
