"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads new files in arrival order, keeps its progress and state in a checkpoint folder,
and writes every micro-batch with ``foreachBatch`` into ``batch_id=<n>/attempt=<id>``.  A batch
replayed after a stop is recomputed from the same offsets and state version; if an earlier
attempt of it completed, the replay writes nothing, and readers take one complete attempt per
batch, so a restart at any point neither loses nor doubles rows and nothing is overwritten.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.calendar import day_of
from ..functions.money import money
from ..functions.rules import load_rules
from ..operators.cleaning import clean_records, with_roles
from ..plans.ledger_tables import rejected_files
from ..plans.storage import full_path, read_batches, write_batch_once
from ..session import checkpoint_dir
from ..sources.uploads import parse_uploads, raw_cells, records

LEDGER_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()), T.StructField("ledger_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("description", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("account", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType()),
])
UPLOAD_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("ledger_id", T.LongType()),
    T.StructField("file_name", T.StringType()), T.StructField("file_format", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()), T.StructField("content", T.StringType()),
])


def stream_checkpoint(spark: SparkSession, target: str) -> str:
    """A checkpoint folder for the stream writing ``target``, inside ``spark.checkpoint.dir``."""
    tag = hashlib.sha1(full_path(target).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_dir(spark), "streams", tag)


def read_landing(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(builder) -> StreamingQuery:
    """Process everything available now, in as many batches as the source limits allow, then stop."""
    query = builder.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_stream_output(spark: SparkSession, target: str) -> DataFrame | None:
    """All rows written by a stream (one complete attempt per batch), without the batch column."""
    out = read_batches(spark, target)
    return None if out is None else out.drop("batch_id")


# ---------------------------------------------------------------- ledger ingest
def start_ledger_ingest(spark: SparkSession, landing: str, target: str, files_per_batch: int | None = None,
                        checkpoint: str | None = None) -> StreamingQuery:
    """Stream ledger rows from ``landing`` into ``target`` with repeated txn_ids dropped.

    ``dropDuplicates`` keeps the seen txn_ids in the checkpointed state store, so a repeat in the
    same or any later batch adds nothing.  Runs until the landing folder is drained.
    """
    rows = read_landing(spark, landing, LEDGER_SCHEMA, files_per_batch).dropDuplicates(["txn_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, target, batch_id)

    builder = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint or stream_checkpoint(spark, target))
    return _run(builder)


def ingested_ledger(spark: SparkSession, target: str) -> DataFrame:
    return read_stream_output(spark, target).select(*[f.name for f in LEDGER_SCHEMA.fields])


# ---------------------------------------------------------------- daily totals
def start_daily_totals(spark: SparkSession, landing: str, target: str, files_per_batch: int | None = None,
                       checkpoint: str | None = None) -> StreamingQuery:
    """Maintain (ledger, day) totals over distinct txn_ids; late rows update their day.

    A streaming aggregation in update mode keeps one state row per (ledger, day) and emits the
    days a batch changed; each batch's updates are written to their own folder and the newest
    update of a day wins on read (:func:`daily_totals_table`).
    """
    rows = read_landing(spark, landing, LEDGER_SCHEMA, files_per_batch).dropDuplicates(["txn_id"])
    totals = rows.groupBy("ledger_id", day_of("date").alias("day")).agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("txn_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, target, batch_id)

    builder = (totals.writeStream.outputMode("update").foreachBatch(write)
               .option("checkpointLocation", checkpoint or stream_checkpoint(spark, target)))
    return _run(builder)


def daily_totals_table(spark: SparkSession, target: str) -> DataFrame:
    """Current totals: the latest written update of each (ledger, day)."""
    updates = read_batches(spark, target)
    latest = updates.groupBy("ledger_id", "day").agg(
        F.max_by(F.struct("total", "txn_count"), F.col("batch_id")).alias("_u"))
    return latest.select("ledger_id", "day", money("_u.total").alias("total_amount"), F.col("_u.txn_count").alias("txn_count"))


# ---------------------------------------------------------------- upload ingest
def start_upload_ingest(spark: SparkSession, landing: str, root: str, rules: DataFrame, as_of: str = "2026-01-01",
                        files_per_batch: int | None = None, checkpoint: str | None = None) -> StreamingQuery:
    """Clean each arriving upload file once into ``root/ledger``, with ``root/quarantine`` for
    dropped records and ``root/rejected`` for files that cannot give rows, as in ``ingest_uploads``."""
    compiled = load_rules(rules)
    files = read_landing(spark, landing, UPLOAD_SCHEMA, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_uploads(batch).persist()
        cleaned = clean_records(with_roles(records(parsed)), compiled, as_of).persist()
        write_batch_once(cleaned.where(F.col("_reason").isNull()).select(
            "file_id", "row_no", "ledger_id", "date", "amount", "description", "category", "account", "type",
        ), os.path.join(root, "ledger"), batch_id)
        write_batch_once(cleaned.where(F.col("_reason").isNotNull()).select(
            "file_id", "row_no", "ledger_id", F.col("_reason").alias("reason"),
            raw_cells().alias("cells"),
        ), os.path.join(root, "quarantine"), batch_id)
        cleaned.unpersist()
        write_batch_once(rejected_files(batch, parsed, ("csv", "json")), os.path.join(root, "rejected"), batch_id)
        parsed.unpersist()

    builder = files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint or stream_checkpoint(spark, root))
    return _run(builder)


def ingested_uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_stream_output(spark, os.path.join(root, "ledger"))
