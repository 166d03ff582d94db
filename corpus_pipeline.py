"""Preparation of a training corpus: from raw documents to packed sequences.

Each stage is one operator of ``lodestar.llm`` applied to all documents that the stage before it kept. Its
result is written as Parquet and read again, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodestar.llm.decontamination import drop_contaminated
from lodestar.llm.language import drop_unknown
from lodestar.llm.packing import pack
from lodestar.llm.simhash import first_of_each_group
from lodestar.llm.toxicity import drop_toxic
from lodestar.session import work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Toxic documents go; the classifier learns from the table of labels."""
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def remove_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in no language go."""
    return drop_unknown(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return first_of_each_group(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with passages of the benchmark go."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """What is left, as token sequences of one length; the vocabulary's folder is in TOKENIZER_DIR."""
    return pack(docs, os.environ["TOKENIZER_DIR"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("language", remove_unknown_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``, each written to the shared folder and read again."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
