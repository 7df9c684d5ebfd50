"""Order-dependent steps over whole groups that stay spread over many tasks.

A window partitioned by a group key sorts each group inside one task, which stalls when one
ledger or note holds a large share of all rows.  These helpers range-partition on (group, order)
instead, so a large group spans several partitions, do the per-row work inside each
(partition, group) piece, and carry what a piece needs from earlier pieces of its group through
a table with at most one row per partition boundary, small enough to broadcast.

The range-partitioned rows are checkpointed to the cluster's checkpoint folder with their
partition number, so the per-piece work and the per-partition summary read the very same
partitioning (two separate range shuffles could be sampled or coalesced differently), and a
lost executor is recovered from the checkpoint rather than by re-running the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _pieces(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Rows range-partitioned on ``keys`` with their partition number ``_pid``, checkpointed."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)


def number_within_groups(df: DataFrame, by: Sequence[str], order: list[Column], name: str = "position") -> DataFrame:
    """Number every row 1..n within its group in ``order`` without sorting a group in one task.

    Rows are range-partitioned on (group, order) so a large group spans several partitions.  Each
    row gets its index within (partition, group); a group that continues from earlier partitions
    adds the row count it had there.  Only groups cut by a partition boundary need an offset,
    so the offset table has at most one row per partition and is broadcast.
    """
    sort_keys = [F.col(c) for c in by] + order
    ranged = _pieces(df, sort_keys)
    local = F.row_number().over(Window.partitionBy("_pid", *by).orderBy(*order))
    parts = ranged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_c"))
    before = F.sum("_c").over(Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.withColumn("_offset", before).where(F.col("_offset") > 0).select("_pid", *by, "_offset")
    numbered = ranged.withColumn("_local", local).join(F.broadcast(offsets), ["_pid", *by], "left")
    return numbered.withColumn(name, (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("long")).drop(
        "_pid", "_local", "_offset")


def carry_forward(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """For each row, the last non-null ``value`` at or before it within its group in ``order``.

    The same range-partitioned pieces as :func:`number_within_groups`: inside a piece a window
    carries the value down; a piece whose first rows have none takes the last value of the
    nearest earlier piece of the same group.
    """
    keys = [F.col(c) for c in by] + [F.col(c) for c in order]
    ranged = _pieces(df, keys)
    local_w = Window.partitionBy("_pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.last(value, ignorenulls=True).over(local_w))
    pieces = ranged.groupBy("_pid", *by).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last"))
    prior_w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = (pieces.withColumn("_prior", F.last("_last", ignorenulls=True).over(prior_w))
               .where(F.col("_prior").isNotNull()).select("_pid", *by, "_prior"))
    out = local.join(F.broadcast(carried), ["_pid", *by], "left")
    return out.withColumn(name, F.coalesce("_local", "_prior")).drop("_pid", "_local", "_prior")
