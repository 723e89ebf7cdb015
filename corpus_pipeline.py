"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (session, documents, folder of tables) and sees all that the one
before it kept. Its result is written as Parquet to the session's shared folder and read
again, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrangle.llm.exact_dedup import drop_exact_duplicates
from quadrangle.llm.language_id import keep_identified
from quadrangle.llm.near_dedup import drop_near_duplicates
from quadrangle.llm.packing import pack_documents
from quadrangle.session import staged


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language: those without text or letters."""
    return keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every token of the documents that are left in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"stage-{name}")
    return docs
