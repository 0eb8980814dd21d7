"""Reusable building blocks: the current ledger, its row classes, and the
aggregates that the three-way-match reports are assembled from."""
