"""Jobs that maintain ledger tables: loading uploads, merging later imports, exporting CSV, and
keeping current pages and budgets."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.rules import load_rules
from ..operators.budgets import resolve_budgets
from ..operators.cleaning import CLEAN_COLUMNS, clean_records, has, with_roles
from ..sources.uploads import parse_uploads, raw_cells, records
from ..sources.tables import read_table
from ..sources.workbooks import parse_workbooks
from .csv_folders import read_ledger_folders, write_ledger_folders
from .storage import append_missing, latest_run, new_run_folder, read_if_exists, source_table_path, upsert_latest

UPLOAD_KEY = ("file_id", "row_no")


def ingest_uploads(uploads: DataFrame, rules: DataFrame, root: str, as_of: str = "2026-01-01",
                   parse: Callable[[DataFrame], DataFrame] = parse_uploads, formats: Sequence[str] = ("csv", "json")) -> DataFrame:
    """Load every upload not yet loaded into the ledger table under ``root``; return all loaded rows.

    Writes, in order: cleaned rows (``ledger``), dropped records with their reason and raw cells
    (``quarantine``), files that give no rows with the reason (``rejected``), and last the
    ids of the files handled (``loaded_files``).  A rerun skips files already in
    ``loaded_files``; a restart after a stop re-handles the unfinished files, and key-guarded
    appends keep every (file_id, row_no) once.  ``parse`` reads files of the given ``formats``.
    """
    spark = uploads.sparkSession
    paths = {n: os.path.join(root, n) for n in ("ledger", "quarantine", "rejected", "loaded_files")}
    loaded = read_if_exists(spark, paths["loaded_files"])
    pending = uploads if loaded is None else uploads.join(loaded.select("file_id"), "file_id", "left_anti")
    parsed = parse(pending.where(F.col("file_format").isin(*formats))).persist()
    cleaned = clean_records(with_roles(records(parsed)), load_rules(rules), as_of).persist()
    files = pending.select("file_id")
    append_missing(cleaned.where(F.col("_reason").isNull()).select(*CLEAN_COLUMNS), paths["ledger"], UPLOAD_KEY, within=files)
    quarantine = cleaned.where(F.col("_reason").isNotNull()).select(
        "file_id", "row_no", "ledger_id", F.col("_reason").alias("reason"),
        raw_cells().alias("cells"))
    append_missing(quarantine, paths["quarantine"], UPLOAD_KEY, within=files)
    cleaned.unpersist()
    append_missing(rejected_files(pending, parsed, formats), paths["rejected"], ["file_id"], within=files)
    parsed.unpersist()
    append_missing(pending.select("file_id", F.current_timestamp().alias("loaded_at")), paths["loaded_files"], ["file_id"])
    return spark.read.parquet(paths["ledger"])


def rejected_files(uploads: DataFrame, parsed: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Files that cannot give ledger rows, with the reason: format, missing header or missing columns."""
    lacks = F.concat_ws(" and ", F.array_compact(F.array(
        F.when(~has("amount"), F.lit("no amount column")), F.when(~has("description"), F.lit("no description column")))))
    heads = with_roles(parsed.where((F.col("row_no") == -1) & (F.size("headers") > 0))).select("file_id", lacks.alias("_lacks"))
    known = F.coalesce(F.col("file_format").isin(*formats), F.lit(False))
    reason = F.when(~known, "unknown format").otherwise(F.coalesce("_lacks", F.lit("no readable header")))
    return (uploads.join(heads, "file_id", "left").select("file_id", "ledger_id", "file_name", reason.alias("reason"))
            .where(F.col("reason") != ""))


def run_ingest_uploads(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    root = source_table_path(spark, data_dir, f"uploads-{as_of}")
    return ingest_uploads(read_table(spark, data_dir, "upload_files"), read_table(spark, data_dir, "category_rules"),
                          root, as_of)


def run_ingest_workbooks(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """Load every uploaded Excel workbook, as :func:`ingest_uploads` loads CSV and JSON files."""
    root = source_table_path(spark, data_dir, f"workbooks-{as_of}")
    return ingest_uploads(read_table(spark, data_dir, "workbook_uploads"), read_table(spark, data_dir, "category_rules"),
                          root, as_of, parse_workbooks, ("xlsx",)).drop("txn_id")


LEDGER_COLUMNS = ("txn_id", "ledger_id", "date", "amount", "description", "category", "account", "type", "source", "loaded_at")


def ledger_merge(txn: DataFrame, target: str, cutoff: str) -> DataFrame:
    """Create the ledger table from rows loaded before ``cutoff``, then merge later rows on txn_id.

    Both steps are key-guarded appends: a known txn_id is left as it is, a new one is inserted,
    and rerunning or resuming after a stop changes nothing.
    """
    spark = txn.sparkSession
    cut = F.lit(cutoff).cast("timestamp_ntz")
    rows = txn.select(*LEDGER_COLUMNS)
    # Rows sharing a txn_id are identical copies, so a distinct keeps one per txn_id.
    append_missing(rows.where(F.col("loaded_at") < cut).distinct(), target, ["txn_id"])
    later = rows.where(F.col("loaded_at") >= cut).distinct()
    append_missing(later, target, ["txn_id"])
    return spark.read.parquet(target)


LEDGER_MERGE_SQL = """
SELECT DISTINCT ON (txn_id) txn_id, ledger_id, date, amount, description, category, account, type, source, loaded_at
FROM ledger_txn
"""


def run_ledger_merge(spark: SparkSession, data_dir: str, cutoff: str = "2025-07-01") -> DataFrame:
    target = source_table_path(spark, data_dir, f"ledger-merge-{cutoff}")
    return ledger_merge(read_table(spark, data_dir, "ledger_txn"), target, cutoff)


EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in
                              ("date", "amount", "description", "category", "account", "type")])


def export_ledger_csv(txn: DataFrame, target: str) -> DataFrame:
    """Write each ledger as CSV with a header under ``<run>/ledger_id=<id>``, rows by date then txn_id.

    Rows are range-partitioned on (ledger, date, txn_id), so a very large ledger is written by
    several tasks as consecutive files.  Each run writes a new ``run=<stamp>`` folder under
    ``target`` whose ledger folders replace those of earlier runs for readers
    (:func:`latest_export`); nothing earlier is deleted.  Text is kept exactly: no trimming,
    RFC 4180 quoting, null as an empty field.
    """
    out = (txn.repartitionByRange("ledger_id", "date", "txn_id").sortWithinPartitions("ledger_id", "date", "txn_id")
           .select("ledger_id", F.date_format("date", "yyyy-MM-dd HH:mm:ss").alias("date"),
                   F.col("amount").cast("string").alias("amount"), "description", "category", "account", "type"))
    run = new_run_folder(target)
    write_ledger_folders(out, run)
    return read_exported(txn.sparkSession, run)


def latest_export(spark: SparkSession, target: str) -> DataFrame | None:
    """The rows of the latest complete export run under ``target``."""
    run = latest_run(spark, target)
    return None if run is None else read_exported(spark, run)


def read_exported(spark: SparkSession, target: str) -> DataFrame:
    return read_ledger_folders(spark, target, EXPORT_SCHEMA).select("ledger_id", *EXPORT_SCHEMA.names)


EXPORT_LEDGER_CSV_SQL = """
SELECT ledger_id, strftime(date, '%Y-%m-%d %H:%M:%S') AS date, amount::VARCHAR AS amount, description, category, account, type
FROM ledger_txn
"""


def run_export_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_ledger_csv(read_table(spark, data_dir, "ledger_txn"), source_table_path(spark, data_dir, "export-csv"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of each url (ties to the larger page_id), as one aggregate per url."""
    pick = F.max_by(F.struct("page_id", "ledger_id", "fetched_at", "html"), F.struct("fetched_at", "page_id"))
    return pages.groupBy("url").agg(pick.alias("_p")).select("url", "_p.page_id", "_p.ledger_id", "_p.fetched_at", "_p.html")


LATEST_PAGES_SQL = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, arg_max(ledger_id, (fetched_at, page_id)) AS ledger_id,
       max(fetched_at) AS fetched_at, arg_max(html, (fetched_at, page_id)) AS html
FROM stored_pages GROUP BY url
"""


def run_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest fetch per url into the current-pages table and return that table."""
    current = latest_pages(read_table(spark, data_dir, "stored_pages"))
    return upsert_latest(current, source_table_path(spark, data_dir, "current-pages"), ["url"], ["fetched_at", "page_id"])


def run_budget_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the budget in force per (ledger, category) into the current-budgets table."""
    current = resolve_budgets(read_table(spark, data_dir, "budgets"), read_table(spark, data_dir, "ledgers"))
    ordered = current.withColumn("_own", ~F.col("is_default"))
    merged = upsert_latest(ordered, source_table_path(spark, data_dir, "current-budgets"), ["ledger_id", "category"],
                           ["_own", "set_at", "budget_id"])
    return merged.drop("_own")
