"""Conversations formatted as training text with a loss mask, in Spark expressions.

A formatted conversation reads::

    <|im_start|>user<|im_sep|>first text<|im_next|>second text<|im_end|>
    <|im_start|>assistant<|im_sep|>reply<|im_end|>

Adjacent turns of one role share a block. Inside roles and texts, a backslash
breaks every string that a chat template could take for a mark, so no text can
open or close a turn, and :func:`read_back` restores every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>\n"

# Places inside control strings of common chat templates, and backslashes.
CONTROL = r"\\|(?<=<)(?=\||/?s>|</?SYS>>)|(?<=\[)(?=/?(?:INST|SYSTEM_PROMPT|AVAILABLE_TOOLS|TOOL_CALLS)\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text and its ``segments``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns stand in the order of ``turn``, a missing one first, equal
    ones by role and text; repeated rows are repeated turns. A null role or
    text is empty, and rows without a ``conv_id`` form one conversation.

    ``segments`` cuts ``formatted`` into consecutive pieces, ``train`` telling
    whether a piece is text of ``loss_role``; a trainer tokenises them in turn.
    A conversation is one training example, so all its turns meet in one row.
    """
    clean = turns.select("conv_id", F.struct(
        "turn", *(escape(F.coalesce(F.col(c).cast("string"), F.lit(""))).alias(c) for c in ("role", "text"))).alias("t"))
    sorted_turns = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segments(t: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        block = F.concat(F.when(i > 0, END).otherwise(""), F.lit(START), t["role"], F.lit(SEP))
        mark = F.when(before == t["role"], NEXT).otherwise(block)
        train = t["role"] == F.lit(loss_role)
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("train")),
                       F.struct(t["text"].alias("text"), train.alias("train")))

    pieces = F.concat(F.flatten(F.transform("turns", segments)),
                      F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("train"))))
    return (sorted_turns.select("conv_id", pieces.alias("segments"))
            .select("conv_id", _joined(F.col("segments.text")).alias("formatted"), "segments"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    def block(b: Column) -> Column:
        role = F.substring_index(b, SEP, 1)
        texts = F.split(F.substr(b, F.length(role) + len(SEP) + 1), r"<\|im_next\|>")
        role = unescape(F.substr(role, F.lit(len(START) + 1)))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|im_end\|>\n")
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them.

    Per conversation: the number of turns, a hash of all roles and texts, and
    the length and hash of the text that is trained on.
    """
    made = format_conversations(turns).select(
        "conv_id", "formatted", read_back(F.col("formatted")).alias("turns"),
        _joined(F.transform(F.filter("segments", lambda s: s["train"]), lambda s: unescape(s["text"]))).alias("loss"))
    told = _joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return made.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
