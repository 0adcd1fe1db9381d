"""From raw documents to token files: one pass through the stages that clean a corpus.

Each stage takes the documents that the stage before it kept and returns those that
stay, with the columns of ``documents``; the last writes token files and returns what
they hold. Results between stages are written as Parquet, so a stage can be looked at
or run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontaminate import without_benchmark
from ledgerline.llm.jaccard_join import one_of_each
from ledgerline.llm.mixing import mixed_documents
from ledgerline.llm.quality import good_documents
from ledgerline.llm.shared import stored
from ledgerline.llm.token_files import encode_and_check


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents whose text the model of trusted text finds unlikely."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of similar ones."""
    return one_of_each(docs)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that share a passage with the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents, some of them several times, until the sources have their target weights."""
    return mixed_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes token files and returns the digest of what they hold."""
    return encode_and_check(docs)


STAGES = [
    ("quality", quality),
    ("near copies", near_copies),
    ("benchmark", benchmark),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
