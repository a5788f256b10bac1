"""Column expressions: money, ENUM text, interest, dates and formatting."""

from lendaudit.functions.columns import (
    CENT, ZERO, canon, date_lit, date_text, money, money_text, month_start,
    monthly_interest, parse_utc, timestamp_lit, typed_null, utc_date, wide_money,
    zero_money,
)

__all__ = [
    "CENT", "ZERO", "canon", "date_lit", "date_text", "money", "money_text",
    "month_start", "monthly_interest", "parse_utc", "timestamp_lit", "typed_null",
    "utc_date", "wide_money", "zero_money",
]
