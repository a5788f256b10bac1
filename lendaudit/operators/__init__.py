"""DataFrame-to-DataFrame operators of the loan-ledger audit."""
