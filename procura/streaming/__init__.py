"""Structured Streaming jobs over the ledger extract."""
