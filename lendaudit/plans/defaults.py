"""Default parameters of the standard jobs.

The audit window is the one the original audit exporter used by default; the
other dates follow the ledger extract, which was taken at 2026-07-01 00:00 UTC.
"""

import datetime as dt

AUDIT_START = dt.date(2025, 10, 1)
AUDIT_END = dt.date(2026, 1, 31)
RESTATED_AS_OF = "2026-02-05 00:00:00"
AUDIT_RUN_TS = "2026-07-01 00:00:00"
ACCRUAL_DATE = dt.date(2026, 6, 15)
RANGE_FIRST = dt.date(2026, 1, 1)
RANGE_LAST = dt.date(2026, 12, 1)
AS_OF = dt.date(2026, 6, 30)
POSTING_RUN_TS = "2026-07-15 00:00:00"
CLOSE_MONTH = dt.date(2026, 7, 1)
CLOSE_START = dt.date(2026, 7, 1)
CLOSE_END = dt.date(2026, 7, 14)
INCREMENTAL_SINCE = "2026-06-01 00:00:00"
DIFF_PREVIOUS_DAY = dt.date(2026, 6, 22)
DIFF_CURRENT_DAY = dt.date(2026, 6, 29)
DUES_FROM = dt.date(2026, 7, 1)
DUES_TO = dt.date(2026, 9, 30)
ROLL_FIRST_MONTH_END = dt.date(2025, 1, 31)
ROLL_LAST_MONTH_END = dt.date(2026, 6, 30)
SAMPLE_PER_RULE = 50
SAMPLE_SEED = 20260701
ARCHIVE_CUT = dt.date(2025, 6, 30)
VINTAGE_LAST_MONTH = dt.date(2026, 6, 1)
