"""Prepares a corpus for training, stage by stage: language, copies, near copies, mix, tokens.

Each stage is a function of (spark, docs, folder) that returns a DataFrame.
Its result is written as Parquet and read again as the next stage's ``docs``,
so a stage starts from stored rows and a lost executor repeats no earlier stage.
All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.documents import read_documents
from ledgerline.llm.exact_duplicates import drop_exact_duplicates
from ledgerline.llm.language_mixture import keep_identified
from ledgerline.llm.piece_tokens import read_model, token_digests
from ledgerline.llm.simhash_duplicates import drop_near_duplicates
from ledgerline.llm.source_mixing import mix_sources
from ledgerline.session import configure, run_folder


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those in which no language prevails."""
    configure(spark)
    return keep_identified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source's documents as often as its target weight asks."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of what is left."""
    return token_digests(docs, read_model(spark, f"file://{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"))


STAGES = [
    ("language identification", identified),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mixing", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_documents(spark, folder)
    place = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
