"""Incremental loads that keep tables up to date without a full rebuild."""
