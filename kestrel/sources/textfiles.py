"""Text files as lines, and the file-selection rules of directory and glob reads.

``read_lines`` is the scan of real files.  The ``*_files`` predicates apply the same
selection to a table that already holds ``(file_path, line_no, line)`` rows, so a
catalogue of lines can be filtered exactly as a file listing would be:
a directory read takes its direct children only and skips names starting with
``.`` or ``_`` (hidden and bookkeeping files); a glob matches within one folder
level and skips those names too.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str], with_path: bool = True,
               recursive: bool = False) -> DataFrame:
    """Lines of the files at ``path`` (a file, a folder or a glob).

    Compression is chosen from the file suffix, so ``.gz`` files arrive decoded;
    archives such as ``.tar`` are not unpacked and come back as raw text.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    df = reader.text(path)
    if with_path:
        df = df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
    return df


def _name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _visible(path: Column) -> Column:
    return ~_name(path).rlike(r"^[._]")


def directory_files(path_col: str, folder: str) -> Column:
    """Files directly inside ``folder`` that a directory read would pick up."""
    prefix = folder.rstrip("/") + "/"
    path = F.col(path_col)
    direct = path.startswith(prefix) & ~F.substring(path, len(prefix) + 1, 1 << 30).contains("/")
    return direct & _visible(path)


def glob_to_regex(pattern: str) -> str:
    """Translate a file glob (``*``, ``?``, ``[...]``, ``{a,b}``) to an anchored regex."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body + "]")
                i = j
        elif ch == "{":
            j = pattern.find("}", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                alts = pattern[i + 1:j].split(",")
                out.append("(?:" + "|".join(re.escape(a) for a in alts) + ")")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def glob_files(path_col: str, pattern: str) -> Column:
    """Files a glob read would pick up: the pattern matches and the name is visible."""
    path = F.col(path_col)
    return path.rlike(glob_to_regex(pattern)) & _visible(path)


def suffix_files(path_col: str, folder: str, suffixes: tuple[str, ...]) -> Column:
    """Files directly inside ``folder`` whose names end in one of ``suffixes``."""
    prefix = folder.rstrip("/") + "/"
    path = F.col(path_col)
    direct = path.startswith(prefix) & ~F.substring(path, len(prefix) + 1, 1 << 30).contains("/")
    ends = F.lit(False)
    for s in suffixes:
        ends = ends | path.endswith(s)
    return direct & ends
