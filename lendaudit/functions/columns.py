"""Column expressions shared by the operators.

All money stays in exact decimals: literals are ``Decimal`` values, never
floats, so that sums keep their scale and print with two decimals.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendaudit.sources.schemas import MONEY

ZERO = Decimal("0.00")
CENT = Decimal("0.01")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast to ``decimal(14,2)``; a wider value rounds half away from zero."""
    return col(c).cast(MONEY)


def wide_money(c: str | Column, precision: int = 24) -> Column:
    """Cast to a wide money type, as used for totals (``decimal(24,2)``)."""
    return col(c).cast(T.DecimalType(precision, 2))


def zero_money() -> Column:
    return F.lit(ZERO).cast(MONEY)


def canon(c: str | Column) -> Column:
    """ENUM text as compared: white space trimmed, upper case."""
    return F.upper(F.trim(col(c)))


def monthly_interest(balance: str | Column, annual_rate: str | Column) -> Column:
    """One month's simple interest, ``round(balance * rate / 12, 2)``.

    Spark keeps the quotient exact to nine decimals before the rounding, and
    since a product of cents and basis points divided by 12 is never within
    1e-9 of a half cent without being on it, the result is the exact
    half-away-from-zero rounding.
    """
    return F.round(col(balance) * col(annual_rate) / F.lit(12), 2)


def money_text(c: str | Column) -> Column:
    """A decimal as text with its two decimals, no grouping, leading minus."""
    return col(c).cast(T.DecimalType(38, 2)).cast("string")


def date_text(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd")


def month_start(c: str | Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col(c), "month")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def parse_utc(value: str | dt.datetime) -> dt.datetime:
    """A timestamp given as text or datetime, read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace(" UTC", "").replace("Z", ""))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def timestamp_lit(value: str | dt.datetime) -> Column:
    """A UTC instant as a timestamp literal, independent of the session zone."""
    seconds = parse_utc(value).timestamp()
    return F.timestamp_seconds(F.lit(int(seconds)))


def day_shift(c: str | Column, days: int | Column) -> Column:
    return F.date_add(col(c), days if isinstance(days, Column) else F.lit(days))


def typed_null(data_type: T.DataType) -> Column:
    return F.lit(None).cast(data_type)


def interest_sql(balance: str, rate: str) -> str:
    """SQL (DuckDB) for ``round(balance * rate / 12, 2)`` half away from zero, in exact integers.

    Reference SQL engines that divide decimals into floating point would be a
    cent off now and then, so the reference queries compute in cents and
    basis points: ``(|cents * bp| + 60000) div 120000`` with the sign put back.
    """
    prod = f"(CAST(round({balance} * 100) AS HUGEINT) * CAST(round({rate} * 10000) AS HUGEINT))"
    return (f"CAST(CAST(sign({prod}) * ((abs({prod}) + 60000) // 120000) AS DECIMAL(38,0)) * 0.01 "
            f"AS DECIMAL(14,2))")
