"""Incremental table maintenance: upserts, merges and backfills."""
