"""One ledger from every origin: uploaded files, stored pages and typed notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ledger_tables import run_ingest_uploads
from .notes import run_ingest_memo_lines
from .pages import run_ingest_pages
from .storage import append_missing, source_table_path

UNIFIED_KEY = ("origin", "source_id", "table_no", "seq")
UNIFIED_COLUMNS = ("origin", "source_id", "table_no", "seq", "ledger_id", "date", "amount", "description", "category",
                   "account", "type")
DEFAULT_ACCOUNT = "Main Account"
DEFAULT_TYPE = "Expense"


def unify(uploads: DataFrame, pages: DataFrame, notes: DataFrame) -> DataFrame:
    """Rows of the three loaded tables with their origin; nothing is de-duplicated across origins."""
    u = uploads.select(F.lit("upload").alias("origin"), F.col("file_id").alias("source_id"),
                       F.lit(None).cast("int").alias("table_no"), F.col("row_no").cast("int").alias("seq"),
                       "ledger_id", "date", "amount", "description", "category", "account", "type")
    p = pages.select(F.lit("page").alias("origin"), F.col("page_id").alias("source_id"), F.col("table_no").cast("int"),
                     F.col("seq").cast("int"), "ledger_id", "date", "amount", "description", "category",
                     F.lit(DEFAULT_ACCOUNT).alias("account"), F.lit(DEFAULT_TYPE).alias("type"))
    n = notes.select(F.lit("note").alias("origin"), F.col("note_id").alias("source_id"), F.lit(None).cast("int").alias("table_no"),
                     F.col("line_no").cast("int").alias("seq"), "ledger_id", "date", "amount", "description", "category",
                     F.lit(DEFAULT_ACCOUNT).alias("account"), F.lit(DEFAULT_TYPE).alias("type"))
    return u.unionByName(p).unionByName(n)


def run_unified_ledger(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """Load all three origins, then append their rows to one table partitioned by origin."""
    rows = unify(run_ingest_uploads(spark, data_dir, as_of), run_ingest_pages(spark, data_dir, as_of),
                 run_ingest_memo_lines(spark, data_dir, as_of))
    target = source_table_path(spark, data_dir, f"unified-{as_of}")
    append_missing(rows, target, UNIFIED_KEY, partition_by=["origin"])
    return spark.read.parquet(target).select(*UNIFIED_COLUMNS)
