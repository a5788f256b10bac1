"""Structured Streaming jobs over the ledger and the posting feed."""
