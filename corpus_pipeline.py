"""Turn raw documents into the tokens of a training mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with all their columns; the last returns token ids. :func:`run` writes
each stage's result to the shared checkpoint folder, from where the next reads it.

A null text counts as an empty one. Repeated rows and equal texts are copies: one is
left after the second stage, which the mix may then repeat. Without documents, the
result is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsehouse.llm.exact_duplicates import without_exact_duplicates
from lapsehouse.llm.mixing import mixed_documents
from lapsehouse.llm.near_duplicates import without_near_duplicates
from lapsehouse.llm.quality import good_documents
from lapsehouse.llm.queries import encoded_documents, piece_model
from lapsehouse.operators.materialize import materialize
from lapsehouse.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that don't read like those labelled good."""
    return good_documents(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles are at least 80% alike."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents until each source has its share of the words."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the mix to token ids, and decode these again."""
    return encoded_documents(docs, piece_model())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
