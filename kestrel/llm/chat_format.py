"""Chat formatting: one training string per conversation, with a loss mask.

A formatted conversation is a run of blocks, one per speaker change::

    <|role|>user<|text|>first message<|next|>second message<|end|><|role|>assistant<|text|>...<|end|>

Adjacent turns of one role share a block; ``<|next|>`` keeps them apart, so the turns can be
read back one by one.  Texts and roles may themselves contain such marks.  Any run ``<|``,
``<\\|``, ``<\\\\|`` ... inside them gets one more backslash, so only the template's own marks
ever read ``<|``, and dropping one backslash restores the original exactly.

Everything is built from Spark expressions and runs inside the JVM.  A conversation is
assembled in one row, so one conversation must fit in an executor's memory.

Defined cases: null text and null role read as empty; turns are ordered by (turn, role, text)
with null turns first, and repeated rows stay repeated turns; rows with a null conversation id
form one conversation; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """Make ``text`` free of template marks."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _merge_roles(turns: Column) -> Column:
    """Blocks ``(role, texts)`` of adjacent turns with one role."""
    starts = F.filter(
        F.sequence(F.lit(0), F.size(turns) - 1),
        lambda i: (i == 0) | (F.get(turns, i).role != F.get(turns, i - 1).role))
    ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(turns)))
    return F.zip_with(starts, ends, lambda start, end: F.struct(
        F.get(turns, start).role.alias("role"),
        F.transform(F.slice(turns, start + 1, end - start), lambda t: t.text).alias("texts")))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Format conversations given one turn per row (``conv_id, turn, role, text``).

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: the character ranges
    ``(start, length)`` of ``formatted`` that hold texts of the role ``learn_from``, in order.
    """
    role = escape(F.coalesce("role", F.lit("")))
    text = escape(F.coalesce("text", F.lit("")))
    blocks = (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct(
            "turn", role.alias("role"), text.alias("text")))).alias("turns"))
        .select("conv_id", _merge_roles(F.col("turns")).alias("blocks")))
    # Each text with the marks before it; lengths of these pieces place the loss spans.
    pieces = F.flatten(F.transform("blocks", lambda b, i: F.transform(b.texts, lambda t, j: F.struct(
        F.when(j > 0, F.lit(NEXT))
        .otherwise(F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")),
                            F.lit(ROLE), b.role, F.lit(TEXT))).alias("marks"),
        t.alias("text"),
        (b.role == learn_from).alias("learn")))))
    placed = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, p: F.struct(
            (done.at + F.length(p.marks) + F.length(p.text)).alias("at"),
            F.when(p.learn, F.array_append(done.spans, F.struct(
                (done.at + F.length(p.marks)).alias("start"), F.length(p.text).alias("length"))))
            .otherwise(done.spans).alias("spans")))
    return blocks.select("conv_id", pieces.alias("pieces")).select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p.marks, p.text)), ""),
                 F.lit(END)).alias("formatted"),
        placed.spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` written in a formatted conversation, in order."""
    # The first piece of a split at ROLE is empty; every other one is a block with its END.
    blocks = F.filter(F.split(formatted, r"<\|role\|>"), lambda b, i: i > 0)
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.regexp_replace(F.element_at(F.split(b, r"<\|text\|>"), 2), r"<\|end\|>\z", ""),
                r"<\|next\|>"),
        lambda t: F.struct(unescape(F.element_at(F.split(b, r"<\|text\|>"), 1)).alias("role"),
                           unescape(t).alias("text")))))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order and as it was before escaping."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substring(formatted, s.start + 1, s.length))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the formatted strings.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` covers the text under the loss mask.
    """
    loss = read_loss_text(F.col("formatted"), F.col("loss_spans"))
    return (
        formatted
        .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform(
                "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256)
            .alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars")))
