"""Text column transforms, all built from Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_text(*parts: str | Column) -> Column:
    """Concatenates parts treating a null part as empty text.

    Plain strings are literals, Columns are values: ``join_text(first, " ", last)``.
    A null part leaves its separators in place, so a missing middle name gives
    two spaces, as in the source systems.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("", *cols)


def join_words(*cols: str | Column, sep: str = " ") -> Column:
    """Joins column values with ``sep``, a null value counting as empty text."""
    parts: list[str | Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(sep)
        parts.append(col_(c))
    return join_text(*parts)


# A word starts after any character that is neither a letter nor a digit.
_WORD_START_SPLIT = r"(?<=[^\p{L}\p{N}])"


def initcap_words(c: str | Column) -> Column:
    """Capitalises each word: upper-cases a letter that starts the text or follows
    a character that is not a letter or digit, and lower-cases every other letter.

    Spark's ``initcap`` starts words only after a space (``O'neil``); this one
    gives ``O'Neil`` and ``Ana-Luz``. Null stays null.
    """
    pieces = F.split(F.lower(col_(c)), _WORD_START_SPLIT, -1)
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.array_join(capped, "")


def fit(c: str | Column, width: int, fill: str = " ", right: bool = False) -> Column:
    """Pads to ``width`` (left-padding unless ``right``) and cuts longer text."""
    c = col_(c)
    return F.rpad(c, width, fill) if right else F.lpad(c, width, fill)


def ellipsis(c: str | Column, width: int = 30, mark: str = "...") -> Column:
    """Cuts text to ``width`` characters and appends ``mark`` when it was longer."""
    c = col_(c)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit(mark))).otherwise(c)


def after_first(c: str | Column, marker: str) -> Column:
    """Text after the first ``marker``; null when the marker is absent."""
    c = col_(c)
    pos = F.instr(c, marker)
    return F.when(pos > 0, F.substr(c, pos + len(marker))).otherwise(F.lit(None).cast("string"))


def char_from_end(c: str | Column, k: int) -> Column:
    """The k-th character from the end (k=1 is the last); empty when too short."""
    c = col_(c)
    return F.when(F.length(c) >= k, F.substring(c, -k, 1)).otherwise(F.lit(""))


def rut_text(run: str | Column = "run", dv: str | Column = "dv") -> Column:
    """National id as ``run-dv``, a null part counting as empty."""
    return join_text(col_(run).cast("string"), "-", col_(dv))


def national_id_key(c: str | Column) -> Column:
    """One form for all spellings of a national id: its digits and check letter K in
    upper case, without dots, dashes, spaces and leading zeros."""
    kept = F.regexp_replace(F.translate(col_(c), "k", "K"), "[^0-9K]", "")
    return F.regexp_replace(kept, "^0+", "")
