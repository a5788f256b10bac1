"""Ordering by loan and day before a join instead of after it.

A report that pairs a loan's rows may have many times the rows of its tables.
Sorting it at the end shuffles all of them.  ``LoanRanges`` cuts the loans,
and the days of a loan that holds many rows, into ranges of about equal size;
every table is dealt to them once, in the order of the ranges.  Joins on
``RANGE`` and ``loan_id`` then need no shuffle, and sorting each range alone puts
the whole report in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendaudit.functions import canon
from lendaudit.operators.skew import tasks_for

RANGE = "_range"
_DAYS = 100_000  # days from 1970 to 2243; earlier and later ones count as the first and last


def _place(day: Column | int) -> Column:
    """Grows with the loan and, within it, the day; loans far apart may share a place, but never change order."""
    number = F.greatest(F.lit(0), F.least(F.lit(_DAYS - 1), F.unix_date(day) if isinstance(day, Column) else F.lit(day)))
    return F.col("loan_id").cast("double") * _DAYS + number


class LoanRanges:
    """Ranges of loan and day that hold about equal numbers of these tables' rows.

    ``tables`` pairs each table with its column of days.
    """

    def __init__(self, *tables: tuple[DataFrame, str], ranges: int | None = None):
        count = ranges or tasks_for(*[table for table, _ in tables])
        places = reduce(DataFrame.unionByName, [table.select(_place(F.col(day)).alias("place")) for table, day in tables])
        shares = [i / count for i in range(1, count)]
        cuts = places.agg(F.percentile_approx("place", shares, max(10_000, 20 * count))).first()[0] if shares else None
        self.cuts = sorted(set(cuts or []))

    def _range_of(self, day: Column | int) -> Column:
        """The number of cuts up to the loan and day, by binary search."""
        if not self.cuts:
            return F.lit(0)
        cuts, place = F.array(*[F.lit(c) for c in self.cuts]), _place(day)
        steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(self.cuts).bit_length()))])
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) <= place, at + step).otherwise(at))

    def deal(self, rows: DataFrame, day: str) -> DataFrame:
        """Send each row to the range of its loan and day."""
        return rows.withColumn(RANGE, self._range_of(F.col(day))).repartitionById(len(self.cuts) + 1, RANGE)

    def deal_from(self, rows: DataFrame, day: str | None = None) -> DataFrame:
        """Send each row to every range that holds days of its loan, from ``day`` on if given."""
        first = self._range_of(F.col(day) if day else 0)
        return (rows.withColumn(RANGE, F.explode(F.sequence(first, self._range_of(_DAYS - 1))))
                .repartitionById(len(self.cuts) + 1, RANGE))

    def ledger(self, txns: DataFrame, types: list[str]) -> DataFrame:
        """Each transaction of these types once, in its range, with its loan, day, type and amount."""
        rows = (txns.select("txn_id", "loan_id", "txn_date", canon("txn_type").alias("txn_type"), "amount")
                .filter(F.col("txn_type").isin(*types)))
        if len(types) == 1:
            rows = rows.drop("txn_type")
        return self.deal(rows, "txn_date").dropDuplicates([RANGE, "txn_id"])
