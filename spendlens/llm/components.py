"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .storage import stored


def _find(parent: dict, x: int) -> int:
    while (up := parent.setdefault(x, x)) != x:
        parent[x] = parent[up]
        x = up
    return x


def _unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one batch of links after the other: each node linked to its group's least."""
    for batch in batches:
        parent: dict[int, int] = {}
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = _find(parent, a), _find(parent, b)
            parent[max(a, b)] = min(a, b)
        nodes = [x for x in parent if _find(parent, x) != x]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([_find(parent, x) for x in nodes], pa.int64())], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """The nodes of ``links`` (a, b) with the least node they reach: id, component.

    Links are first reduced by union-find within batches, then rounds of two steps follow until
    nothing changes: every node's larger neighbours, then its smaller ones, are linked to the least
    of its neighbourhood.  Each round halves the distances at least, and no node's neighbours are
    gathered in one place.
    """
    ship_package(links.sparkSession)
    links = stored(links.where("a != b").mapInArrow(_unite, "a long, b long").distinct(), "component-links")

    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = None
    while (now := state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        linked = large.join(small, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b")))
        links = stored(linked.where("a != b").distinct(), "component-links")
    least = links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
    return least
