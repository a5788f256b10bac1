"""lendaudit: audit and reconcile three-party loan ledgers with Spark DataFrames.

A lender disburses to a borrower, the borrower passes the money on to an
intermediary, and the intermediary repays the lender.  The package loads the
ledger tables with declared schemas, validates and posts transaction feeds,
accrues monthly interest, runs five audit rules, and produces cash-flow,
schedule and findings reports.  Every operator is a function from DataFrames to
DataFrames; only the jobs in ``lendaudit.plans`` write anything.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
