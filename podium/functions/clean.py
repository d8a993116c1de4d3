"""Column expressions shared by the jobs: cleaning rules, time arithmetic and
stable hashing. All are built from Spark's own functions, so they stay inside
generated code and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five activity actions that count, in the order used for wide outputs.
ACTIONS = ["view", "cart", "buy", "return", "login"]

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Years of birth that are treated as plausible; others are data errors.
BIRTH_YEAR_MIN, BIRTH_YEAR_MAX = 1901, 2015
AGE_REFERENCE_YEAR = 2026


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters counted as white space when trimming: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\u000b\f\r"


def strip(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def norm_text(c) -> Column:
    """Trimmed and lower-cased."""
    return F.lower(strip(c))


def clean_action(c="action") -> Column:
    """Trimmed, lower-cased action; null unless it is one of the five actions."""
    a = norm_text(c)
    return F.when(a.isin(ACTIONS), a)


def clean_country(c="country") -> Column:
    """Trimmed, lower-cased country; null when empty or the unknown marker '??'."""
    v = norm_text(c)
    return F.when((v != "") & (v != "??"), v)


def clean_income(c="income") -> Column:
    """Income with the negative sentinels turned into null."""
    return F.when(col(c) >= 0, col(c))


def clean_birth_year(c="birth_year") -> Column:
    return F.when(col(c).between(BIRTH_YEAR_MIN, BIRTH_YEAR_MAX), col(c))


def age(c="birth_year") -> Column:
    """Age in whole years at the reference year; null for implausible birth years."""
    return (F.lit(AGE_REFERENCE_YEAR) - clean_birth_year(c)).cast("int")


def micros(c) -> Column:
    """Microseconds since 1970 of a ``timestamp_ntz`` column.

    Built from the calendar fields (days since 1970, then hour, minute and
    seconds with their fraction), which for ``timestamp_ntz`` never depend on
    the session time zone, so daylight-saving changes cannot shift it.
    """
    t = col(c)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01")).cast("long")
    secs = F.expr("date_part('SECOND', {})".format(c)) if isinstance(c, str) else F.date_part(F.lit("SECOND"), t)
    frac_us = (secs * F.lit(1_000_000)).cast("long")
    return (days * F.lit(86_400_000_000) + F.hour(t).cast("long") * F.lit(3_600_000_000)
            + F.minute(t).cast("long") * F.lit(60_000_000) + frac_us)


DAY_MICROS = 86_400_000_000


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with microsecond precision."""
    return (micros(end) - micros(start)) / F.lit(1_000_000.0)


def days_between(start, end) -> Column:
    """``end - start`` in days (fractional)."""
    return (micros(end) - micros(start)) / F.lit(86_400_000_000.0)


def ts_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal such as ``'2026-06-24'``."""
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def md5_bucket(text: Column, k: int) -> Column:
    """First 8 hex digits of MD5(text) as an unsigned integer, modulo ``k``.

    Depends on the text alone, so it is the same on every run, partitioning
    and data size.
    """
    head = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(k)).cast("int")


def md5_prefix_value(text: Column) -> Column:
    """First 8 hex digits of MD5(text) read as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def money(c) -> Column:
    """Amount as exact decimal(18,2), the type all money sums use."""
    return col(c).cast("decimal(18,2)")


def sum_money(c) -> Column:
    """Exact sum of money amounts, kept at decimal(18,2)."""
    return F.sum(money(c)).cast("decimal(18,2)")
