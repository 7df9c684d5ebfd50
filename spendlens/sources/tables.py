"""Access to the stored tables of a data set folder (one Parquet dataset per table)."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_key


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded ledger with a null category read as ``Other`` and a ``month`` key.

    Repeated rows are kept: each analytic counts a re-imported row each time, as stored.
    """
    txn = read_table(spark, data_dir, "ledger_txn")
    return prepare_ledger(txn)


def prepare_ledger(txn: DataFrame) -> DataFrame:
    return txn.withColumns({
        "category": F.coalesce(F.col("category"), F.lit("Other")),
        "month": month_key("date"),
    })


def spread_files(df: DataFrame, key: str) -> DataFrame:
    """Spread rows that each hold a whole document (an uploaded file, a page) over the cluster.

    A small table of large documents is often one Parquet split, which would parse every document in
    one task.
    """
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), key)


def in_pieces(rows: Iterator[tuple], names: Sequence[str], size: int = 10_000) -> Iterator[pd.DataFrame]:
    """``rows`` as data frames of bounded size, so that the rows of many documents never stand in memory together."""
    rows = iter(rows)
    while piece := list(islice(rows, size)):
        yield pd.DataFrame(piece, columns=list(names))
