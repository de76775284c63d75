"""Turn raw documents into training batches, stage by stage.

Each stage takes the documents that the one before it kept. Its result is
written to the cluster's shared folder, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.llm.common import staged
from millwright.llm.lines import drop_repeated_lines
from millwright.llm.mixing import take_mix
from millwright.llm.packing import pack_documents
from millwright.llm.quality import keep_fit
from millwright.llm.simhash import keep_one_of_each


def reject_unfit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds unfit to train on."""
    return keep_fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents that this empties."""
    return drop_repeated_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs, shingle_words=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Form batches of documents of similar length."""
    return pack_documents(docs)


STAGES = [
    ("quality", reject_unfit),
    ("lines", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the place of each document in the batches."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
