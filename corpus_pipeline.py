"""Prepare a training corpus: five stages from raw documents to token files.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; it is
written as Parquet, and the next stage reads what was written.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicebay.llm import decontaminate, near_dedup, quality, source_mix, token_files
from servicebay.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.good_documents(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_dedup.one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources reach their target shares; some come twice."""
    return source_mix.mixed_documents(spark, docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files and describe each document in them."""
    return token_files.document_token_files(spark, data_dir, docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
