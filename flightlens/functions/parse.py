"""Delay-text parsing and calendar labels as native Spark expressions.

All of these stay inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month labels, January to December.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# English weekday names, Monday (1) to Sunday (7).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Optional sign and digits, then an optional '.' with digits that is dropped.
_INT_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_text(c: Column | str) -> Column:
    """Whole minutes from delivered delay text, or NULL.

    Blanks are trimmed and a trailing ``.`` with digits is dropped, so
    ``" 12"`` and ``"12.0"`` both read 12. ``NA``, empty text, NULL and any
    other text (``"?"``) give NULL, as does a value outside the int range.
    Never raises under ANSI mode.
    """
    digits = F.regexp_extract(F.trim(_col(c).cast("string")), _INT_TEXT, 1)
    return digits.try_cast("int")


def is_bad_int_text(c: Column | str) -> Column:
    """True where delay text is present but unusable: NULL, empty or unparsable.

    ``NA`` is the agreed spelling of a missing value and is not bad.
    """
    text = _col(c).cast("string")
    return text.isNull() | ((text != F.lit("NA")) & parse_int_text(text).isNull())


def month_name(c: Column | str) -> Column:
    """``'Jan'`` .. ``'Dec'`` for 1..12, NULL otherwise (locale independent)."""
    labels = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    m = _col(c)
    return F.when((m >= 1) & (m <= 12), F.get(labels, m - 1))


def weekday_name(c: Column | str) -> Column:
    """``'Monday'`` for 1 .. ``'Sunday'`` for 7, NULL otherwise."""
    labels = F.array(*[F.lit(d) for d in WEEKDAY_NAMES])
    d = _col(c)
    return F.when((d >= 1) & (d <= 7), F.get(labels, d - 1))


def hhmm_hour(c: Column | str) -> Column:
    """Hour 0..23 of an ``hhmm`` clock time; 2400 counts as hour 0."""
    return (F.floor(_col(c) / 100) % 24).cast("int")
