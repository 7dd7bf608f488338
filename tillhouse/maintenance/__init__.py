"""Incremental table maintenance: merges, backfills and history tracking."""
