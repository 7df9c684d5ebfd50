"""CSV files in one folder per ledger: ``<run>/ledger_id=<id>/part-<n>.csv``, each with a header."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .storage import _fs

# RFC 4180: quotes are doubled, text is kept as it is, null is an empty field.
FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV = {"header": "true", **FORMAT}
NO_LEDGER = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of a null


def write_ledger_folders(rows: DataFrame, run: str) -> None:
    """Write ``rows``, whose partitions are sorted by ledger, below the new folder ``run`` in their order.

    On a mounted folder Spark's writer starts several processes for every file and folder it makes, to set their
    permissions.  With a folder for each ledger that takes far longer than writing the rows, so there the tasks
    write the lines themselves.
    """
    spark = rows.sparkSession
    fs, path, jvm = _fs(spark, run)
    if fs.getUri().getScheme() != "file":
        rows.write.mode("errorifexists").partitionBy("ledger_id").options(**CSV).csv(run)
        return
    ship_package(spark)
    folder, columns = fs.makeQualified(path).toUri().getPath(), [c for c in rows.columns if c != "ledger_id"]
    lines = rows.select("ledger_id", F.concat(F.to_csv(F.struct(*columns), FORMAT), F.lit("\n")).alias("line"))
    header = (",".join(columns) + "\n").encode()
    written = lines.mapInArrow(lambda batches: _write_lines(batches, folder, header), "files long")
    written.agg(F.sum("files")).collect()
    fs.create(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")).close()


def _write_lines(batches: Iterator[pa.RecordBatch], folder: str, header: bytes) -> Iterator[pa.RecordBatch]:
    """Write each run of lines of one ledger as a file, and return the number of files.

    A file gets its name when it is whole.  The name is that of the partition, so a task that runs again replaces
    its own files.
    """
    name, hidden = f"part-{TaskContext.get().partitionId():05d}.csv", f".{uuid.uuid4().hex}"
    at, out, files = None, None, 0

    def finish() -> None:
        if out is not None:
            out.close()
            os.replace(os.path.join(at, hidden), os.path.join(at, name))

    for batch in batches:
        text = batch.column("line").cast(pa.large_binary())
        _, offsets, data = text.buffers()
        offsets, start = np.frombuffer(offsets, np.int64)[text.offset:], 0
        runs = pc.run_end_encode(batch.column("ledger_id"))
        for ledger, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            to = os.path.join(folder, f"ledger_id={NO_LEDGER if ledger is None else ledger}")
            if to != at:
                finish()
                os.makedirs(to, exist_ok=True)
                at, out, files = to, open(os.path.join(to, hidden), "wb"), files + 1
                out.write(header)
            out.write(memoryview(data)[offsets[start]:offsets[end]])
            start = end
    finish()
    yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})


def read_ledger_folders(spark: SparkSession, run: str, columns: T.StructType) -> DataFrame:
    """The rows below ``run`` as text, with ``ledger_id`` from the folder.

    The ledger is taken from each file's path: the time that Spark needs to find out partition columns by itself grows
    with the square of the number of folders.
    """
    # Most files are small, so a small buffer is quicker to set up for each.
    rows = spark.read.schema(columns).options(**CSV, multiLine=True, recursiveFileLookup=True, inputBufferSize=65536).csv(run)
    return rows.withColumn("ledger_id", F.regexp_extract("_metadata.file_path", r"/ledger_id=([^/]+)/[^/]+$", 1).try_cast("long"))
