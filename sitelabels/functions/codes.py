"""Normalisation of code columns and delimited parameter lists.

Site databases hand over codes in mixed case and with trailing blanks.
Every comparison in the reports ignores both, so codes are normalised once
when the tables are read: upper case without trailing blanks, and units in
lower case without trailing blanks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """Upper case without trailing blanks; NULL stays NULL."""
    return F.upper(F.rtrim(_col(c)))


def unit(c: str | Column) -> Column:
    """Lower case without trailing blanks; NULL stays NULL."""
    return F.lower(F.rtrim(_col(c)))


def fold_fraction(c: str | Column) -> Column:
    """Read the not-applicable fraction ``N`` as total ``T``."""
    return F.translate(code(c), "N", "T")


def split_list(c: str | Column) -> Column:
    """Split a pipe-delimited list column into trimmed, non-empty, upper-case items.

    A NULL list gives NULL (and so no rows once exploded).
    """
    items = F.transform(F.split(_col(c), "[|]"), lambda x: F.upper(F.trim(x)))
    return F.filter(items, lambda x: x != F.lit(""))


def parse_list(text: str | None) -> list[str] | None:
    """Python-side twin of :func:`split_list` for report parameters."""
    if text is None:
        return None
    items = [item.strip().upper() for item in text.split("|")]
    return sorted({item for item in items if item})


def norm_text(text: str | None) -> str | None:
    """Python-side twin of :func:`code` for report parameters."""
    return None if text is None else text.rstrip(" ").upper()


def norm_unit(text: str | None) -> str | None:
    """Python-side twin of :func:`unit` for report parameters."""
    return None if text is None else text.rstrip(" ").lower()
