"""Writing ledger tables so that reruns and restarts never double a row, and nothing is deleted.

Tables are plain Parquet folders and jobs only ever add folders or files: they never overwrite
or remove what an earlier run wrote.

* Appends are guarded by an anti join on the table's key, so a job that stopped after writing
  part of its output only adds what is still missing when it runs again.
* Tables that hold one current row per key are written as numbered snapshots
  (``version=<n>``); readers take the highest complete one, so an interrupted write leaves the
  previous snapshot in force.
* Outputs that a rerun replaces as a whole (exports, statements, findings) go to a new
  ``run=<stamp>`` folder; readers take the latest complete run.
* Streaming micro-batches go to ``batch_id=<n>/attempt=<id>``; a replayed batch is
  written again, and readers take one complete attempt per batch.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import tables_dir


def full_path(path: str) -> str:
    """``path`` independent of the working folder; URIs such as ``s3a://...`` stay as they are."""
    return path if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path) else os.path.abspath(path)


def source_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of table ``name`` derived from the data set at ``data_dir``.

    Tables of different source data sets live apart, so loading one never marks rows of
    another as already loaded.
    """
    tag = hashlib.sha1(full_path(data_dir).encode()).hexdigest()[:12]
    return os.path.join(tables_dir(spark), f"source-{tag}", name)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder yet, or an empty one
            return None
        raise


def append_missing(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = (),
                   within: DataFrame | None = None) -> None:
    """Append the rows of ``df`` whose key is not yet in the table at ``path`` (nulls compare equal).

    ``within`` (optional) holds values of some key columns that bound where ``df``'s keys can
    occur, such as the ids of the files being loaded; existing keys are first cut down to those,
    so an incremental load does not shuffle the whole table's keys.
    """
    existing = read_if_exists(df.sparkSession, path)
    if existing is None:
        new = df
    else:
        old = existing.select(*keys)
        if within is not None:
            old = old.join(within.distinct(), within.columns, "left_semi")
        old = old.select(*[F.col(k).alias(f"_old_{k}") for k in keys])
        cond = [df[k].eqNullSafe(old[f"_old_{k}"]) for k in keys]
        new = df.join(old, cond, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark job finished writing ``path`` (its ``_SUCCESS`` marker exists)."""
    fs, p, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[tuple[str, bool]]:
    """(name, complete) of the folders in ``path`` whose name starts with ``prefix``, sorted."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append((name, fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))))
    return sorted(out)


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n, done in subfolders(spark, path, "version=") if done)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The highest complete snapshot of a snapshot table, or None."""
    versions = _versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(path, f"version={versions[-1]}"))


def upsert_latest(df: DataFrame, path: str, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Merge ``df`` into the snapshot table at ``path``: per key the row greatest in ``order`` wins.

    Writes the merged rows as the next snapshot and returns that snapshot.  Running it again with
    the same input writes an identical snapshot.
    """
    spark = df.sparkSession
    current = read_snapshot(spark, path)
    merged = df if current is None else current.select(*df.columns).unionByName(df)
    cols = df.columns
    order_key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    latest = (merged.groupBy(*keys).agg(F.max_by(F.struct(*cols), order_key).alias("_row")).select("_row.*"))
    taken = [int(n.split("=", 1)[1]) for n, _ in subfolders(spark, path, "version=")]
    target = os.path.join(path, f"version={max(taken) + 1 if taken else 0}")
    latest.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def new_run_folder(base: str) -> str:
    """A fresh ``run=<stamp>-<id>`` folder under ``base``; later runs sort after earlier ones."""
    return os.path.join(base, f"run={time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")


def latest_run(spark: SparkSession, base: str) -> str | None:
    runs = [n for n, done in subfolders(spark, base, "run=") if done]
    return os.path.join(base, runs[-1]) if runs else None


def write_batch_once(df: DataFrame, target: str, batch_id: int) -> str:
    """Write a micro-batch as a new attempt and return its folder; readers take one complete attempt per batch.

    A replayed batch is written again, as the stream's state is only committed by reading it all.
    """
    folder = os.path.join(target, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(folder)
    return folder


def read_batches(spark: SparkSession, target: str) -> DataFrame | None:
    """One complete attempt per micro-batch (the first in name order), with a ``batch_id`` column."""
    paths = []
    for batch, _ in subfolders(spark, target, "batch_id="):
        done = [n for n, ok in subfolders(spark, os.path.join(target, batch), "attempt=") if ok]
        if done:
            paths.append(os.path.join(target, batch, done[0]))
    if not paths:
        return None
    return spark.read.option("basePath", target).parquet(*paths).drop("attempt")
