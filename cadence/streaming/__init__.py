"""Structured Streaming loads: log files folded into the keyed star, and CSV
files upserted into the session lookup table, both restartable."""
