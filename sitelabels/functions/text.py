"""Label text: numbers, qualifiers, depth intervals, dates and padding.

Numbers are formatted from decimals, never from doubles, so that a value
prints exactly as stored: no exponent, no rounding, no trailing zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.functions.codes import _col


def plain_decimal(c: str | Column) -> Column:
    """Decimal as plain text without trailing zeros or a trailing point.

    ``1200.000000`` gives ``1200``, ``0.500000`` gives ``0.5``. NULL stays NULL.
    """
    s = _col(c).cast("string")
    return F.when(F.instr(s, ".") > 0, F.rtrim(F.rtrim(s, F.lit("0")), F.lit("."))).otherwise(s)


def group_thousands(plain: str | Column) -> Column:
    """Insert ``,`` between groups of three integer digits of plain decimal text.

    The integer part is grouped by ``format_number`` on a decimal, which is
    exact; the sign and the fraction digits are the text's own, so ``-0.5``
    keeps its minus.
    """
    s = _col(plain)
    sign = F.when(F.startswith(s, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    integer = F.ltrim(F.substring_index(s, ".", 1), F.lit("-"))
    fraction = F.when(F.instr(s, ".") > 0, F.concat(F.lit("."), F.substring_index(s, ".", -1))).otherwise(F.lit(""))
    return F.concat(sign, F.format_number(integer.cast("decimal(38,0)"), 0), fraction)


def thousands(c: str | Column) -> Column:
    """Plain decimal text with ``,`` between groups of three integer digits.

    ``1234567.25`` gives ``1,234,567.25``; ``0.005`` stays ``0.005``.
    """
    return group_thousands(plain_decimal(c))


def clean_qualifier(c: str | Column) -> Column:
    """Reporting qualifier without ``+`` and ``-`` (``J+`` gives ``J``)."""
    return F.translate(_col(c), "+-", "")


def _nonempty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def _label_from_number(
    number: Column, value: Column, detect_flag: Column, interpreted: Column, reporting: Column
) -> Column:
    sign = F.when(detect_flag == F.lit("N"), F.lit("<"))
    qualifier = F.coalesce(_nonempty(interpreted), _nonempty(clean_qualifier(reporting)))
    label = F.concat_ws(" ", sign, _nonempty(number), qualifier)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(label)


def result_label(
    value: str | Column,
    detect_flag: str | Column = "detect_flag",
    interpreted: str | Column = "interpreted_qualifiers",
    reporting: str | Column = "reporting_qualifier",
) -> Column:
    """Fill the label template ``< # Q``.

    ``<`` marks a non-detect, ``#`` is the number with thousands separators
    and ``Q`` the interpreted qualifier when present, else the reporting
    qualifier without signs. Missing parts are dropped with their space; a
    NULL value gives a NULL label. :func:`with_result_label` computes the
    same label with the number text evaluated once per row.
    """
    v = _col(value)
    return _label_from_number(thousands(v), v, _col(detect_flag), _col(interpreted), _col(reporting))


def with_result_label(
    df: DataFrame,
    value: str,
    out: str = "result_label",
    detect_flag: str = "detect_flag",
    interpreted: str = "interpreted_qualifiers",
    reporting: str = "reporting_qualifier",
) -> DataFrame:
    """Add :func:`result_label` as ``out``, staging the number text in its own
    projection so it is evaluated once per row rather than once per use."""
    staged = df.withColumn("_plain", plain_decimal(value)).withColumn("_number", group_thousands("_plain"))
    label = _label_from_number(F.col("_number"), F.col(value), F.col(detect_flag), F.col(interpreted), F.col(reporting))
    return staged.withColumn(out, label).drop("_plain", "_number")


def depth_label(start: str | Column = "start_depth", end: str | Column = "end_depth") -> Column:
    """``start-end``, whichever end exists, or NULL."""
    return F.nullif(F.concat_ws("-", plain_decimal(start), plain_decimal(end)), F.lit(""))


def date_text(c: str | Column = "sample_date") -> Column:
    """``MM/dd/yyyy``; the time of day is dropped."""
    return F.date_format(_col(c), "MM/dd/yyyy")


def pad(c: str | Column, width: str | Column, extra: int = 0) -> Column:
    """Right-pad with spaces to ``width + extra`` after removing trailing blanks.

    A NULL width or a NULL text leaves the text as it is.
    """
    text = _col(c)
    w = _col(width)
    trimmed = F.rtrim(text)
    target = F.greatest(w + F.lit(extra), F.length(trimmed))
    return F.when(w.isNull() | text.isNull(), text).otherwise(F.rpad(trimmed, target, " "))


def bold(c: str | Column, flag: str | Column) -> Column:
    """Wrap a label in ``<bol>``/``</bol>`` when ``flag`` is ``'1'``."""
    text = _col(c)
    return F.when(_col(flag) == F.lit("1"), F.concat(F.lit("<bol>"), text, F.lit("</bol>"))).otherwise(text)


def cut(c: str | Column, n: int = 30) -> Column:
    """First ``n`` characters (not bytes); NULL stays NULL."""
    return F.substring(_col(c), 1, n)
