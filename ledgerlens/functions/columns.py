"""Column helpers.  Every function returns a ``Column`` built from built-in
Spark expressions, so it stays inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Whitespace as Python's str.split() sees it: Unicode separators (\p{Z}),
# ASCII controls \t..\r and \x1c..\x1f, and NEL.  Java's \s alone misses
# the no-break spaces.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
WHITESPACE_RUN = r"[\p{Z}\t-\r\x1c-\x1f\x85]+"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: ColumnOrName, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero (SQL ``ROUND``), as a double.

    The value is first fixed to 8 decimals, so a mean such as 59.005 that a
    floating-point sum left at 59.00499999999999 still rounds up to 59.01.
    Values too large for that decimal fall back to rounding the double.
    """
    x = _col(c)
    fixed = F.round(x.try_cast("decimal(38,8)"), scale).cast("double")
    return F.coalesce(fixed, F.round(x.cast("double"), scale))


def round_half_even(c: ColumnOrName, scale: int = 2) -> Column:
    """Round the way NumPy and pandas do: scale, round to even, unscale.

    The scaling happens in floating point, so 1.015 gives 1.01.
    """
    factor = float(10 ** scale)
    return F.rint(_col(c).cast("double") * F.lit(factor)) / F.lit(factor)


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))


def int_quotient(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Integer division truncated toward zero; NULL when ``den`` is 0 or NULL."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != 0, (n / d).cast("bigint"))


def exact_mean(c: ColumnOrName) -> Column:
    """Mean as a double, summing exactly first (decimals keep every cent)."""
    x = _col(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def normalize_text(c: ColumnOrName) -> Column:
    """Lower-case, turn every whitespace run into one space, trim; NULL stays NULL."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), WHITESPACE_RUN, " "))


def contains_ci(c: ColumnOrName, phrase: str) -> Column:
    """Case-insensitive substring test; NULL input is False."""
    return F.coalesce(F.lower(_col(c)).contains(phrase.lower()), F.lit(False))


def parse_number(c: ColumnOrName) -> Column:
    """Text to double; anything but a plain decimal number becomes NULL."""
    return F.when(_col(c).rlike(DECIMAL_NUMBER), _col(c).try_cast("double"))


def text_number(c: ColumnOrName, to: str = "bigint") -> Column:
    """Text holding a whole number, possibly written ``12.0``, as an integer type.

    Values that are not whole numbers become NULL.
    """
    d = parse_number(c)
    return F.when(d == F.floor(d), d.cast(to))


def parse_flag(c: ColumnOrName) -> Column:
    """Text ``0``/``1`` (or ``0.0``/``1.0``) as int; anything else NULL."""
    d = parse_number(c)
    return F.when(d.isin(0.0, 1.0), d.cast("int"))


def weekday_number(c: ColumnOrName) -> Column:
    """Weekday with Sunday as 0 and Saturday as 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def weekday_name(c: ColumnOrName) -> Column:
    """Full English weekday name, such as ``Sunday``."""
    return F.date_format(_col(c), "EEEE")


def month_start(c: ColumnOrName) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_col(c), "month")


def band(bands: Sequence[tuple[str, Column]], default: str | None = None) -> Column:
    """Label rows by the first matching condition; ``default`` otherwise.

    ``bands`` is an ordered list of ``(label, condition)`` pairs.  With no
    default, unmatched rows get NULL.
    """
    expr = None
    for label, cond in bands:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def band_order(bands: Sequence[tuple[str, Column]], label: ColumnOrName) -> Column:
    """Ordinal of a band label in ``bands`` (NULL for an unknown label)."""
    expr = None
    lab = _col(label)
    for i, (name, _) in enumerate(bands):
        expr = F.when(lab == name, F.lit(i)) if expr is None else expr.when(lab == name, F.lit(i))
    return expr


def first_non_null(c: ColumnOrName, order: Sequence[ColumnOrName]) -> Column:
    """Aggregate: the first non-NULL value of ``c`` by ``order`` (NULL when
    the group has none), like pandas ``first`` in a grouped ``agg``."""
    pos = F.struct(*[_col(o) for o in order])
    return F.min_by(_col(c), F.when(_col(c).isNotNull(), pos))
