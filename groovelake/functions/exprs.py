"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never call into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Four ASCII digits, then up to two "-NN" groups, and nothing else (\z also
# refuses a trailing newline, which Java's $ would accept).
PARTIAL_DATE_PATTERN = r"^[0-9]{4}(-[0-9]{2}){0,2}\z"
# One or more ASCII digits and nothing else.
DIGITS_PATTERN = r"^[0-9]+\z"


def is_partial_date(col: Column | str) -> Column:
    """True for YYYY, YYYY-MM and YYYY-MM-DD text; false for NULL."""
    return F.coalesce(_c(col).rlike(PARTIAL_DATE_PATTERN), F.lit(False))


def is_digits(col: Column | str) -> Column:
    """True when the text is solely ASCII digits; false for NULL."""
    return F.coalesce(_c(col).rlike(DIGITS_PATTERN), F.lit(False))


def complete_date(col: Column | str) -> Column:
    """The date a partial date stands for: YYYY is 1 January, YYYY-MM the 1st.

    NULL when the text is not a partial date or names no real Gregorian day
    (2011-02-30, 1987-13, year 0000).
    """
    # Spark reads a partial date as its first day; the shape check keeps out
    # the other notations that it would accept.
    as_date = F.when(is_partial_date(col), _c(col).try_cast("date"))
    return F.when(F.year(as_date) >= 1, as_date)


# Sign, whole digits, fraction digits and exponent of a decimal number.
NUMBER_PATTERN = r"^\s*([+-]?)(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]{1,4}))?\s*\z"


def to_integral(col: Column | str, spark_type: str = "int") -> Column:
    """Decimal text to an integer type, fraction truncated ('42.0' is 42).

    NULL when the text is not a decimal number or its integer part overflows
    the type. Anything but a plain integer is cut at its decimal point in the
    text itself, after the exponent has moved the point, so nothing rounds.
    """
    c = _c(col)
    sign, whole, fraction, exponent = (F.regexp_extract(c, NUMBER_PATTERN, i) for i in range(1, 5))
    point = F.length(whole) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    # No integer type holds 40 digits.
    digits = F.rpad(F.concat(whole, fraction), F.least(point, F.lit(40)), "0")
    cut = F.when(point > 0, F.concat(sign, digits)).otherwise("0")
    return F.coalesce(c.try_cast(spark_type), F.when(c.rlike(NUMBER_PATTERN), cut.try_cast(spark_type)))


def to_double(col: Column | str) -> Column:
    """Text to double; 'NaN' reads as NaN, anything else unreadable as NULL,
    including numbers with a type suffix such as 0.5f."""
    c = _c(col)
    suffixed = ~F.substring(c, -1, 1).between("0", "9") & c.rlike(r"[0-9.][fFdD]\s*\z")
    return F.when(~suffixed, c.try_cast("double"))


def cast_failed(raw: Column, typed: Column) -> Column:
    """A conversion fails when non-NULL input becomes NULL."""
    return raw.isNotNull() & typed.isNull()


def release_year(col: Column | str) -> Column:
    return F.year(_c(col))


def floor_to(col: Column | str, width: int = 10) -> Column:
    """Round down to a multiple of `width`, as bigint (decades for width 10)."""
    return (F.floor(_c(col) / width) * width).cast("bigint")


def to_minutes(col: Column | str) -> Column:
    """Milliseconds to minutes, true division, unrounded."""
    return _c(col) / F.lit(60000.0)


def rounded(col: Column | str, scale: int) -> Column:
    """Round half away from zero after settling the value to 9 places, so a
    mean that is a tie in exact arithmetic rounds the same way whatever the
    summation order."""
    return F.round(F.round(_c(col), 9), scale)


def rounded_mean(col: Column | str, scale: int = 2) -> Column:
    """Mean of the non-NULL values, rounded as `rounded`."""
    return rounded(F.avg(_c(col)), scale)


def percentage(part: Column | str, total: Column | str, scale: int = 2) -> Column:
    """part / total in double arithmetic, times 100, rounded half up.

    Dividing before multiplying matters: 23 of 160 gives 14.37.
    """
    return F.round(F.try_divide(_c(part).cast("double"), _c(total).cast("double")) * 100, scale)


def is_number(col: Column | str) -> Column:
    """Non-NULL and not NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


# Items of a bracketed list literal such as ['a', "b's"]: each item is quoted
# with ' or " and taken between its quotes, unchanged.
LIST_ITEM_PATTERN = r"""'[^']*'|"[^"]*\""""


def parse_list_literal(col: Column | str) -> Column:
    """Array of the items of a list literal; empty for '[]', '' and NULL."""
    c = F.coalesce(_c(col), F.lit(""))
    quoted = F.regexp_extract_all(c, F.lit(LIST_ITEM_PATTERN), 0)
    return F.transform(quoted, lambda item: F.substring(item, 2, F.length(item) - 2))


def first_list_item(col: Column | str) -> Column:
    """The first item of a list literal (the main artist), NULL when none."""
    return F.get(parse_list_literal(col), 0)

