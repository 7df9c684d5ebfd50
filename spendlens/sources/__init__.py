"""Readers: stored tables, uploaded statement files, stored note pages and memo lines."""
