"""Fill-in-the-middle training texts: cut each text in three and move its middle to the end.

A text is a run of units (characters, unless another pattern is given).  Their number ``n`` and
four numbers drawn from the row's key decide the row's form and the two places to cut.  One
regular expression per row then takes the whole text apart: counted, possessive groups of ``a``
and ``b - a`` units are the prefix and the middle, and what follows is the suffix.  Such groups
never backtrack, so the time grows with the text's length only and long texts need no deep stack.

Forms: ``plain`` leaves the text as it is, ``psm`` gives prefix, suffix, middle, and ``spm``
suffix, prefix, middle, each behind its mark.  :func:`restored` undoes them exactly.

Defined cases: null texts count as empty; empty texts and texts that hold a mark stay plain; rows
with one key draw the same numbers; a null key draws those of an empty one; other columns are
left out, so their names cannot clash.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = ("<P>", "<S>", "<M>")
#: Units counted at a time: a long text becomes a short list of matches.
COUNTED = 1024


def count_units(text: Column, unit: str = ".") -> Column:
    """How many units follow each other from the start of a text."""
    block = F.lit(rf"(?s)\G(?:{unit}){{{COUNTED}}}+")
    rest = F.regexp_replace(text, block, F.lit(""))
    return (F.regexp_count(text, block).cast("long") * COUNTED
            + F.regexp_count(rest, F.lit(rf"(?s)\G(?:{unit})")))


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that follow from a row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, keep: Sequence[str] = ("doc_id",), key: str = "doc_id", text: str = "text",
                   unit: str = ".", percent: int = 90, suffix_first: int = 20, seed: int = 1,
                   marks: Sequence[str] = MARKS) -> DataFrame:
    """Rearrange ``percent`` per cent of the texts, ``suffix_first`` per cent of these as ``spm``.

    ``unit`` is a regular expression for what is never cut, such as ``.`` for a character or
    ``\\s*+\\S++`` for a word.  Returns the ``keep`` columns with ``n`` (units), ``form``,
    ``prefix`` and ``middle`` (units in each; null if plain) and ``output``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*keep).alias("row"), whole.alias("text"), F.array(*draws(F.col(key), seed)).alias("h"))
    rows = rows.withColumn("n", count_units(F.col("text"), unit))
    h = [F.col("h")[i] for i in range(4)]
    first, second = (F.pmod(x, F.col("n") + 1) for x in h[:2])
    marked = F.lit(False)
    for mark in marks:
        marked |= F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (h[2] % 100 >= percent), "plain")
            .when(h[3] % 100 < suffix_first, "spm").otherwise("psm"))
    cut = F.col("form") != "plain"
    rows = rows.withColumn("form", form).select(
        "row", "text", "n", "form", F.when(cut, F.least(first, second)).alias("prefix"),
        F.when(cut, F.abs(first - second)).alias("middle"))

    p, s, m = (re.sub(r"([\\$])", r"\\\1", mark) for mark in marks)
    parts = F.concat(F.lit(rf"(?s)\A((?:{unit}){{"), "prefix", F.lit(rf"}}+)((?:{unit}){{"), "middle", F.lit("}+)(.*+)"))
    order = F.when(F.col("form") == "psm", f"{p}$1{s}$3{m}$2").otherwise(f"{s}$3{p}$1{m}$2")
    output = F.when(cut, F.regexp_replace("text", parts, order)).otherwise(F.col("text"))
    return rows.select("row.*", "n", "form", "prefix", "middle", output.alias("output"))


def restored(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made an output of."""
    p, s, m = (rf"\Q{mark}\E" for mark in marks)
    psm = F.regexp_replace(output, rf"(?s)\A{p}(.*?){s}(.*?){m}(.*+)", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{s}(.*?){p}(.*?){m}(.*+)", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
