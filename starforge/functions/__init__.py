"""Column functions shared by the loads: time decoding, calendar parts, casts and keys.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAS_EPOCH = "1960-01-01"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts) -> Column:
    """Epoch milliseconds to a timestamp that keeps the milliseconds."""
    return F.timestamp_millis(col_of(ts))


def epoch_seconds(ts) -> Column:
    """Epoch milliseconds to a timestamp of whole seconds: floor(ts / 1000)."""
    ts = col_of(ts)
    return F.timestamp_seconds(F.floor(ts / F.lit(1000)))


def calendar_parts(t) -> dict[str, Column]:
    """Hour, day of month, ISO week, month and calendar year of a timestamp."""
    t = col_of(t)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
    }


def weekday_monday0(t) -> Column:
    """Weekday as one digit of text, Monday '0' to Sunday '6'."""
    return F.weekday(col_of(t)).cast("string")


def weekday_sunday0(t) -> Column:
    """Weekday as an int, Sunday 0 to Saturday 6."""
    return (F.dayofweek(col_of(t)) - 1).cast("int")


def weekday_short(t) -> Column:
    """English three-letter weekday name, 'Mon' to 'Sun'."""
    return F.date_format(col_of(t), "E")


def sas_date(days) -> Column:
    """SAS day number (days since 1960-01-01) to a date; fractions drop, NULL stays NULL."""
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), col_of(days).cast("int"))


def truncate_int(c) -> Column:
    """A double to int, truncated toward zero."""
    return col_of(c).cast("int")


def lenient_int(c) -> Column:
    """Text to int, ignoring surrounding spaces; empty or malformed text gives NULL."""
    return F.trim(col_of(c)).try_cast("int")


def lenient_double(c) -> Column:
    """Text to double, ignoring surrounding spaces; empty or malformed text gives NULL."""
    return F.trim(col_of(c)).try_cast("double")


def whole_number_user(c) -> Column:
    """A user id given as text to int; empty or non-whole-number text gives NULL."""
    c = col_of(c)
    return F.when(c.rlike(r"^\s*-?[0-9]+\s*$"), c.try_cast("int"))


def whole_decimal(c) -> Column:
    """Store a number with no fraction, rounding halves away from zero (numeric(18,0))."""
    return col_of(c).cast("decimal(18,0)")


def whole_number_text(c) -> Column:
    """Decimal text of a number's whole part: 101.0 gives '101'."""
    return col_of(c).cast("bigint").cast("string")


def value_length(c, numeric: bool = False) -> Column:
    """Characters of a text value, or digits of a number's whole part."""
    c = col_of(c)
    return F.length(whole_number_text(c) if numeric else c).cast("int")


def key_md5(session_id, start_time) -> Column:
    """md5 of the session id's decimal text followed by start_time as 'yyyy-MM-dd HH:mm:ss'."""
    return F.md5(F.concat(col_of(session_id).cast("string"),
                          F.date_format(col_of(start_time), "yyyy-MM-dd HH:mm:ss")))


def percent_ratio(numerator, denominator) -> Column:
    """100 * a / b rounded half up to two decimals on the exact value; NULL when b is 0 or NULL."""
    a = col_of(numerator).cast("decimal(20,0)")
    b = col_of(denominator).cast("decimal(20,0)")
    return F.when(b != 0, F.round(a * F.lit(100) / b, 2)).cast("double")


def parse_date(c) -> Column:
    """'yyyy-MM-dd' text (or a timestamp) to a date."""
    return F.to_date(col_of(c))
