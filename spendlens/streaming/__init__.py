"""Structured Streaming jobs: ledger ingest, upload ingest and daily totals with late rows."""
