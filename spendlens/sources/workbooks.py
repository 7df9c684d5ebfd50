"""Uploaded ``.xlsx`` workbooks: the first sheet, its first row as header, cells as text.

Workbooks are binary, so each is decoded by :mod:`spendlens.functions.workbook` inside
``mapInPandas``, one workbook at a time.  The input is any DataFrame of ``(file_id, content)`` with
``content`` the workbook bytes, such as ``spark.read.format("binaryFile")`` output with an id column.
"""

from __future__ import annotations

import struct
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree.ElementTree import ParseError

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.workbook import first_sheet_rows
from ..session import ship_package
from .tables import in_pieces, read_table, spread_files
from .uploads import FILE_COLUMNS, PARSED_SCHEMA

# What reading a file raises that is cut short, damaged or no workbook.
UNREADABLE = (zipfile.BadZipFile, zlib.error, struct.error, ParseError, LookupError, ValueError, ArithmeticError, AttributeError,
              EOFError, NotImplementedError, RuntimeError)


def _sheet_rows(files: pd.DataFrame) -> Iterator[tuple]:
    for *file, content in files.itertuples(index=False, name=None):
        try:
            rows = list(first_sheet_rows(bytes(content or b"")))
        except UNREADABLE:
            continue
        if rows and rows[0][0] == 1:
            names = rows[0][1]
            columns = range(max(names) + 1)
            header = [names.get(c, "") for c in columns]
            yield *file, header, -1, None
            for number, cells in rows[1:]:
                yield *file, header, number - 2, [cells.get(c) for c in columns]


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Header row (row_no -1) and records of the first sheet of each workbook; ``row_no`` 0 is sheet row 2.

    The columns are those of parsed uploads as far as ``workbooks`` has them.  A file that is no readable
    workbook, or has no first row, gives no rows.
    """
    ship_package(workbooks.sparkSession)
    kept = [c for c in FILE_COLUMNS if c in workbooks.columns]
    schema = T.StructType([f for f in PARSED_SCHEMA if f.name in (*kept, "headers", "row_no", "values")])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            yield from in_pieces(_sheet_rows(files), schema.names)

    return spread_files(workbooks.select(*kept, "content"), "file_id").mapInPandas(read, schema)


def read_excel(workbooks: DataFrame) -> DataFrame:
    """One row per cell of the first sheet: file_id, row_no, header and value text (blank as null)."""
    rows = parse_workbooks(workbooks).where(F.col("row_no") >= 0)
    cells = rows.select("file_id", "row_no", "headers", F.posexplode("values").alias("_pos", "value"))
    return cells.where(F.col("_pos") < F.size("headers")).select(
        "file_id", "row_no", F.element_at("headers", F.col("_pos") + 1).alias("header"),
        F.when(F.col("value") != "", F.col("value")).alias("value"))


def run_read_excel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_excel(read_table(spark, data_dir, "workbook_uploads"))
