"""Typed parsing of raw sales text as built-in Spark expressions.

Every function returns a Column that stays inside whole-stage codegen and
gives the same answer whatever the session's ANSI mode, time-parser policy or
time zone: invalid text becomes NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schema import PARSED_DECIMAL

# Month/day/year with 1-2 digit month and day and a 4-digit year, nothing else (not even a line end).
DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# A plain decimal number after trimming: optional sign, digits with an optional
# point, or a point followed by digits.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# Leading and trailing white space.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text_parts(c: Column | str) -> Column:
    """[month, day, year] texts of a month-first date, or NULL if the text has another form."""
    s = _col(c)
    return F.when(s.rlike(DATE_PATTERN), F.split(s, "/"))


def date_from_parts(parts: Column) -> Column:
    """The date of [month, day, year] texts, NULL when it is not a calendar day.

    The calendar check is plain arithmetic, so no date parser or session
    setting is involved and ANSI mode never raises.
    """
    m = parts[0].try_cast("int")
    d = parts[1].try_cast("int")
    y = parts[2].try_cast("int")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_days = (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    valid = m.between(1, 12) & d.between(F.lit(1), month_days)
    return F.when(valid, F.make_date(y, m, d))


def parse_date(c: Column | str) -> Column:
    """Parse month-first text such as ``1/5/2021`` or ``01/05/2021`` to a date.

    Impossible days (``2/30/2023``), ISO dates, two-digit years and text with
    spaces give NULL.
    """
    return date_from_parts(date_text_parts(c))


def number_text(c: Column | str) -> Column:
    """Trimmed text when it is a plain decimal number, else NULL."""
    t = F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")
    return F.when(t.rlike(NUMBER_PATTERN), t)


def decimal_from_text(t: Column) -> Column:
    """decimal(18,6) of a plain number text, rounded half up; NULL past 12 integer digits."""
    return t.try_cast(PARSED_DECIMAL)


def int_from_text(t: Column) -> Column:
    """Sign and integer part of a plain number text as an int; NULL outside the range."""
    whole = F.split(t, "[.]", 2)[0]
    return F.when(whole.rlike("^[+-]?$"), F.lit("0")).otherwise(whole).try_cast("int")


def parse_decimal(c: Column | str) -> Column:
    """Parse a number to decimal(18,6), rounding half up past six decimals.

    Text that is not a plain number, or whose value needs more than twelve
    integer digits, gives NULL.
    """
    return decimal_from_text(number_text(c))


def parse_int(c: Column | str) -> Column:
    """Parse a number to its sign and integer part as an int.

    ``'3.9'`` gives 3 and ``'.5'`` gives 0; values outside the int range and
    text that is not a plain number give NULL.
    """
    return int_from_text(number_text(c))


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times the unrounded unit price, rounded half up once to cents."""
    q = _col(quantity).cast("decimal(10,0)")
    p = _col(unit_price)
    return F.round(q * p, 2).try_cast("decimal(10,2)")
