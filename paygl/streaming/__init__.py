"""Incremental ledger totals over a stream of costs."""
