"""String expressions for splitting lines into tokens and fields.

Two split conventions are in use:

* **Dropping trailing empties** (the JVM ``String.split`` convention): every
  separator cuts, adjacent separators give empty pieces, and empty pieces at
  the end are removed. ``""`` gives one empty piece and a line made only of
  separators gives none.
* **Keeping every piece** (SQL ``split`` with no limit): ``"a "`` gives
  ``"a"`` and ``""``.

All helpers build Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_all(s: Column | str, sep: str = " ") -> Column:
    """Every piece between separators, trailing empty pieces included."""
    return F.split(_as_col(s), re.escape(sep), -1)


def split_drop_trailing(s: Column | str, sep: str = " ") -> Column:
    """Pieces between separators with trailing empty pieces removed.

    ``"a,,a,"`` gives ``["a", "", "a"]``, ``""`` gives ``[""]`` and ``",,"``
    gives ``[]``.
    """
    s = _as_col(s)
    if sep == " ":
        # rtrim removes trailing U+0020 only, so tabs stay inside tokens.
        stripped = F.rtrim(s)
    elif len(sep) == 1:
        stripped = F.regexp_replace(s, rf"(?:{re.escape(sep)})+\z", "")
    else:
        pieces = split_keep_all(s, sep)
        last = F.array_max(
            F.transform(pieces, lambda x, i: F.when(x != "", i + 1).otherwise(0))
        )
        return F.when(s == "", pieces).otherwise(F.slice(pieces, 1, last))
    only_separators = (s != "") & (stripped == "")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(stripped, re.escape(sep), -1)
    )


def field(pieces: Column, index: int) -> Column:
    """Zero-based element of a split array, null when the line is too short."""
    return F.get(pieces, index)


def text_before(s: Column | str, sep: str) -> Column:
    """Text before the first ``sep``; the whole value when ``sep`` is absent."""
    return F.substring_index(_as_col(s), sep, 1)


# These end in \z, since $ also matches before a line end.
# An optional sign followed by ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An optional sign and a decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strict_bigint(s: Column | str) -> Column:
    """The 64-bit integer written as sign and ASCII digits; null for anything else."""
    s = _as_col(s)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def strict_decimal(s: Column | str, precision: int = 38, scale: int = 10) -> Column:
    """A signed decimal number as an exact DECIMAL; null for anything else."""
    s = _as_col(s)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(f"decimal({precision},{scale})"))
