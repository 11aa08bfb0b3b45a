"""Column expressions used across the warehouse, all built from Spark's JVM functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_fixed(c: str | Column, precision: int, scale: int, what: str = "value") -> Column:
    """Round half away from zero to `scale` decimals and fit decimal(precision, scale).

    A value whose rounded magnitude does not fit raises an error instead of becoming
    null, whatever the session's ANSI setting is.
    """
    c = col_(c)
    rounded = F.round(c, scale)
    limit = F.lit(10 ** (precision - scale)).cast(T.DecimalType(38, 0))
    return (
        F.when(c.isNull(), F.lit(None).cast(T.DecimalType(precision, scale)))
        .when(
            F.abs(rounded) >= limit,
            F.raise_error(
                F.concat(
                    F.lit(f"{what} does not fit decimal({precision},{scale}): "),
                    c.cast("string"),
                )
            ).cast(T.DecimalType(precision, scale)),
        )
        .otherwise(rounded.cast(T.DecimalType(precision, scale)))
    )


def money(c: str | Column, what: str = "amount") -> Column:
    """Amount at warehouse precision: decimal(10,2), rounded half away from zero."""
    return to_fixed(c, 10, 2, what)


def rating(c: str | Column) -> Column:
    """Product rating at warehouse precision: decimal(3,1), rounded half away from zero."""
    return to_fixed(c, 3, 1, "rating")


def exact_mean(total: str, n: str, in_scale: int = 2, out_scale: int = 6) -> Column:
    """Mean of values from their exact decimal sum and count, rounded half up, as double.

    `total` is the name of a decimal sum with `in_scale` decimals and `n` the name of
    the count of summed values. The rounding is done in integer arithmetic (`div`), so
    it is exact for any count; decimal division would round twice on large groups.
    Null when the count is zero or the sum is null.
    """
    shift = 10 ** (out_scale - in_scale)
    units = f"CAST(`{total}` * {10 ** in_scale} AS DECIMAL(38,0))"
    quotient = f"((ABS({units}) * {2 * shift} + `{n}`) div (2 * `{n}`))"
    scaled = F.expr(f"CASE WHEN `{n}` > 0 THEN SIGN({units}) * {quotient} END")
    return (scaled.cast(T.DecimalType(38, 0)) / F.lit(10 ** out_scale)).cast(
        T.DecimalType(38, out_scale)
    ).cast("double")


# White space as Unicode defines it, which is more than \\s matches.
_SPACES = r"[\x09-\x0D\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


def trimmed(c: str | Column) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(col_(c), f"^{_SPACES}+|{_SPACES}+$", "")


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; nulls skipped, '' when both are null."""
    return F.concat_ws(" ", col_(first), col_(last))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / F.lit(86400)).cast("int"))


def month_name(d: str | Column) -> Column:
    """Full English month name ('January')."""
    return F.date_format(col_(d), "MMMM")


def day_name(d: str | Column) -> Column:
    """Full English weekday name ('Sunday')."""
    return F.date_format(col_(d), "EEEE")


def calendar_attributes(d: str | Column) -> dict[str, Column]:
    """Calendar columns of a date; weekday counts Sunday as 1 and Saturday as 7."""
    d = col_(d)
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month_name": month_name(d),
        "day_of_week": F.dayofweek(d),
    }


def row_fingerprint(cols: list[str]) -> Column:
    """64-bit hash of a row's values; null-aware and exact for equal values of one type."""
    return F.xxhash64(*[F.col(c) for c in cols])


def parse_date_text(s: str | Column) -> Column:
    """Parse 'M/d/yyyy' (leading zeros optional) or 'yyyy-MM-dd' text into a date.

    Returns null for null input, for other layouts and for days that do not exist
    (2/30/2024): Spark's pattern parser resolves dates strictly.
    """
    s = col_(s)
    return F.coalesce(
        F.when(s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(s, "M/d/yyyy")),
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(s, "yyyy-MM-dd")),
    )


def parse_int_text(s: str | Column) -> Column:
    """Parse plain integer text ('-12') into int; null when malformed or out of range."""
    s = col_(s)
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("int"))


def parse_decimal_text(s: str | Column, dtype: T.DecimalType) -> Column:
    """Parse plain decimal text ('12.5', '-.5', '3') into `dtype`; null when malformed."""
    s = col_(s)
    return F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), s.try_cast(dtype))
