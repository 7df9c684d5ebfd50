"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes what the one before it kept and returns rows with the columns of ``documents``,
except the last, which returns where each document stands in the token files.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendlens.llm import decontaminate, mixing, near_dedup, quality, token_files
from spendlens.llm.storage import new_folder
from spendlens.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.keep_one(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that the tokens of low-quality and toxic ones keep to their target weights.

    No document is repeated: the stages before leave few of some domains, and those are not wanted more.
    """
    return mixing.mix(docs, read_table(spark, data_dir, "labels"), repeat=False)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the documents, read back as one row per document."""
    return token_files.encode_and_read_back(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", filter_quality),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("mixing", mix_domains),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        folder = new_folder(spark, f"pipeline-{k}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
