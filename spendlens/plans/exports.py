"""CSV exports for people: a filtered view of each ledger, and the standard reports.

Each export is a new ``run=<stamp>`` folder, and the latest complete one is the export: nothing of an earlier
one shows in it, and a run that stops halfway leaves the one before in force.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import summaries
from ..operators.filters import category_predicate, in_days, search_predicate
from ..sources.tables import ledger, prepare_ledger, read_table
from .csv_folders import CSV, read_ledger_folders, write_ledger_folders
from .ledger_tables import EXPORT_SCHEMA
from .storage import latest_run, new_run_folder, source_table_path


# ---------------------------------------------------------------- filtered view
def export_filtered_csv(txn: DataFrame, target: str, start: str, end: str, categories: Sequence[str] | None, low: float, high: float,
                        term: str | None, column: str = "date", ascending: bool = False) -> DataFrame:
    """Write the rows of each ledger that pass all filters, in the order of ``column``, and read them back.

    ``txn`` is the stored ledger; the filters take a null category as Other, the files keep it empty.  Ties
    go to the smaller txn_id.  The rows are range-partitioned in their final order, so a large ledger is written by
    several tasks as consecutive files.
    """
    if column not in ("date", "amount", "description", "category"):
        raise ValueError(f"cannot sort by {column!r}")
    rows = prepare_ledger(txn.withColumn("_stored", F.col("category"))).where(
        in_days(start, end) & category_predicate(categories) & F.col("amount").between(low, high) & search_predicate(term))
    order = [F.col("ledger_id"), F.col(column).asc() if ascending else F.col(column).desc(), F.col("txn_id")]
    out = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "ledger_id", F.date_format("date", "yyyy-MM-dd HH:mm:ss").alias("date"), F.col("amount").cast("string").alias("amount"),
        "description", F.col("_stored").alias("category"), "account", "type")
    run = new_run_folder(target)
    write_ledger_folders(out, run)
    return read_in_order(txn.sparkSession, run)


def read_in_order(spark: SparkSession, run: str) -> DataFrame:
    """The rows of a filtered export with their ``position`` in their ledger, counted over its files.

    Rows are numbered within their file, which one task wrote; the rows of the files before it are added.
    """
    name = F.col("_metadata.file_name")
    # Files are named after the task that wrote them and, within a task, counted.
    number = F.regexp_extract(name, r"part-(\d+)", 1).cast("long") * 1_000_000 + F.coalesce(F.regexp_extract(name, r"\.c(\d+)", 1).try_cast("long"), F.lit(0))
    rows = read_ledger_folders(spark, run, EXPORT_SCHEMA).withColumns({"_file": number, "_at": F.monotonically_increasing_id()})
    files = rows.groupBy("ledger_id", "_file").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("ledger_id").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("ledger_id", "_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    placed = rows.withColumn("_row", F.row_number().over(Window.partitionBy("ledger_id", "_file").orderBy("_at")))
    return placed.join(before, ["ledger_id", "_file"]).select(
        "ledger_id", (F.col("_before") + F.col("_row")).alias("position"), *EXPORT_SCHEMA.names)


def latest_filtered_export(spark: SparkSession, target: str) -> DataFrame | None:
    """The rows of the export in force under ``target``."""
    run = latest_run(spark, target)
    return None if run is None else read_in_order(spark, run)


def run_export_filtered_csv(spark: SparkSession, data_dir: str, start="2024-01-01", end="2025-12-31", categories=None, low=0, high=100,
                            term="market", column="date", ascending=False) -> DataFrame:
    return export_filtered_csv(read_table(spark, data_dir, "ledger_txn"), source_table_path(spark, data_dir, "export-filtered"),
                               start, end, categories, low, high, term, column, ascending)


EXPORT_FILTERED_CSV_SQL = """
SELECT ledger_id, row_number() OVER (PARTITION BY ledger_id ORDER BY date DESC, txn_id) AS position,
       strftime(date, '%Y-%m-%d %H:%M:%S') AS date, amount::VARCHAR AS amount, description, category, account, type
FROM ledger_txn WHERE date >= TIMESTAMP '2024-01-01' AND date < TIMESTAMP '2026-01-01' AND amount BETWEEN 0 AND 100
  AND regexp_matches(description, '(?i)market')
"""


# ---------------------------------------------------------------- reports
# Each report's query, and the column that tells its lines apart within a ledger.
REPORTS = {
    "monthly_summary_report": (summaries.monthly_summary, "month"),
    "category_analysis_report": (summaries.category_summary, "category"),
    "yearly_report_report": (summaries.yearly_summary, "year"),
    "custom_analysis_report": (summaries.ledger_report, None),
}


def plain_number(c: Column, kind: T.DataType) -> Column:
    """A number as plain digits: no exponent, no separators, no needless zeros."""
    if not isinstance(kind, (T.DoubleType, T.FloatType)):
        return c.cast("string")
    return F.when(c.isNotNull(), F.regexp_replace(F.format_string("%.15f", c), r"\.?0+$", ""))


def export_report_csv(txn: DataFrame, target: str) -> DataFrame:
    """Write the reports over all ledgers, each below ``target`` in a folder of its name, and read their cells back."""
    spark, cells = txn.sparkSession, []
    for name, (report, key) in REPORTS.items():
        lines = report(txn)
        columns = ["ledger_id", *[c for c in lines.columns if c != "ledger_id"]]
        kinds = {f.name: f.dataType for f in lines.schema.fields}
        text = [plain_number(F.col(c), kinds[c]).alias(c) if isinstance(kinds[c], T.NumericType) else F.col(c).cast("string").alias(c) for c in columns]
        run = new_run_folder(os.path.join(target, name))
        lines.select(*text).write.mode("errorifexists").options(**CSV).csv(run)
        numeric = {c for c in columns if isinstance(kinds[c], T.NumericType)}
        cells.append(read_cells(spark, run, name, columns, numeric, key))
    out = cells[0]
    for more in cells[1:]:
        out = out.unionByName(more)
    return out


def read_cells(spark: SparkSession, run: str, report: str, columns: Sequence[str], numeric: set[str], key: str | None) -> DataFrame:
    """One row per cell of a report's files: report, ledger_id, line_key, field, text, number."""
    lines = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns])).option("multiLine", True).options(**CSV).csv(run)
    none = F.lit(None).cast("string")
    cell = [F.struct(F.lit(c).alias("field"), (none if c in numeric else F.col(c)).alias("text"),
                     (F.col(c) if c in numeric else none).cast("double").alias("number")) for c in columns if c not in ("ledger_id", key)]
    return lines.select(F.lit(report).alias("report"), F.col("ledger_id").cast("long").alias("ledger_id"),
                        (F.col(key) if key else F.lit("")).alias("line_key"), F.inline(F.array(*cell)))


def run_export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_report_csv(ledger(spark, data_dir), source_table_path(spark, data_dir, "export-reports"))
