"""End-to-end jobs that load, clean and write ledger tables, idempotently and restartably."""
