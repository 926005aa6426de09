"""Preparing a training corpus: five stages from raw documents to a weighted mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
keeps, with all their columns. ``run`` writes each stage's result once as Parquet
in the shared checkpoint folder and starts the next stage from there; what a stage
saved for itself is removed once its result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.llm import decontamination, language, mixing, near_duplicates, substring_dedup
from storepulse.session import materialize, temporary_copies
from storepulse.sources import tables


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name the language of documents that lack it; drop those in no language: null texts and texts without a letter."""
    return language.keep_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return substring_dedup.cut_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.decontaminate(docs, tables.load(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose the documents of the mix and how often each is used (``copies``)."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = tables.load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        with temporary_copies(spark):
            docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"), keep=True)
    return docs
