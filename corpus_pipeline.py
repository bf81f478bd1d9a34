"""Turns raw documents into a training mix: toxic texts, near copies, repeated passages and benchmark texts go.

Each stage takes ``(spark, docs, folder)`` and returns documents; :func:`run` stores
the result of each and hands it to the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, mixing, passages, simhash, toxicity
from tidemark.llm.queries import table
from tidemark.llm.text import freeing_shuffles
from tidemark.session import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learnt from all labels, does not reject."""
    return toxicity.drop_toxic(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones already have."""
    return passages.drop_repeats(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passages to speak of."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The manifest of the mix: how many words training reads from each document that it reads at all."""
    return mixing.mix(docs).where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_benchmark_texts),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; every stage's result stays in the shared folder."""
    docs, workspace = table(spark, folder, "documents"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        path = f"{workspace}/{name}"
        with freeing_shuffles(spark):
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
