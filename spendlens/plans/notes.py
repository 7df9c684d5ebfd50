"""Notes typed by users, one line per row: parsing, dating and loading into a ledger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import load_rules
from ..operators.extract import carry_date_headers, dated_line_rows, note_categories, parse_ledger_lines, valid_row
from ..sources.tables import read_table
from .storage import append_missing, source_table_path

NOTE_KEY = ("note_id", "line_no")


def distinct_lines(memo: DataFrame) -> DataFrame:
    """One row per (note_id, line_no); repeated lines are identical copies, so a distinct
    (a hash aggregate) keeps one of each."""
    return memo.select("note_id", "line_no", "ledger_id", "line").distinct()


def run_parse_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ledger_lines(distinct_lines(read_table(spark, data_dir, "memo_lines")))


def run_carry_date_headers(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    return carry_date_headers(distinct_lines(read_table(spark, data_dir, "memo_lines")), as_of)


NOTE_COLUMNS = ("note_id", "line_no", "ledger_id", "date", "amount", "description", "category")


def memo_transactions(memo: DataFrame, rules: DataFrame, as_of: str) -> DataFrame:
    """Ledger rows of note lines that parse, dated from headers and categorised."""
    rows = dated_line_rows(distinct_lines(memo), as_of, extra=["ledger_id"])
    return note_categories(rows, load_rules(rules)).select(*NOTE_COLUMNS)


def ingest_memo_lines(memo: DataFrame, rules: DataFrame, target: str, as_of: str = "2026-01-01") -> DataFrame:
    """Append the note transactions not yet in the table at ``target`` (keyed by note and line)."""
    append_missing(memo_transactions(memo, rules, as_of), target, NOTE_KEY)
    return memo.sparkSession.read.parquet(target)


def run_ingest_memo_lines(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    return ingest_memo_lines(read_table(spark, data_dir, "memo_lines"), read_table(spark, data_dir, "category_rules"),
                             source_table_path(spark, data_dir, f"notes-{as_of}"), as_of)
