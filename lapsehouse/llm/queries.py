"""The training-text jobs over a folder of Parquet tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsehouse.llm import sentencepiece_fst
from lapsehouse.llm.exact_duplicates import exact_duplicates
from lapsehouse.llm.fingerprints import compare_with_edits
from lapsehouse.llm.html_text import extract_main_text
from lapsehouse.llm.language_model import score_documents
from lapsehouse.llm.mixing import mix_plan
from lapsehouse.llm.near_duplicates import near_duplicates
from lapsehouse.llm.quality import select_good_documents
from lapsehouse.llm.secret_scan import scan_secrets
from lapsehouse.llm.sharding import place_documents
from lapsehouse.llm.text_search import length_stratified_index, search
from lapsehouse.llm.url_filter import judge_urls
from lapsehouse.llm.whitening import whiten
from lapsehouse.sources.tables import table_path

#: The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a version of it that is half the next document."""
    return compare_with_edits(_read(spark, tables_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents with equal texts, white space aside, and the one of each group that stays."""
    return exact_duplicates(_read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan how often each document is repeated so that sources reach their target weights."""
    return mix_plan(_read(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find credentials and other secrets in every document."""
    return scan_secrets(_read(spark, tables_dir, "documents"))


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the documents that resemble those labelled good."""
    return select_good_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def piece_model() -> bytes:
    """The SentencePiece model that the jobs use."""
    return sentencepiece_fst.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, token_ids, n_tokens, decoded)`` of each row of ``docs(doc_id, text, ...)``."""
    coded = docs.select("doc_id", sentencepiece_fst.encode_and_decode(F.col("text"), model).alias("t"))
    return coded.select("doc_id", "t.token_ids", F.size("t.token_ids").alias("n_tokens"), "t.decoded")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to SentencePiece ids, and decode these again."""
    return encoded_documents(_read(spark, tables_dir, "documents"), piece_model())


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document on one of 64 shards."""
    return place_documents(_read(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of them."""
    return score_documents(_read(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of two-word shingles are at least 80% alike."""
    return near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=2, similarity=0.8)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(_read(spark, tables_dir, "pages"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page from its HTML."""
    return extract_main_text(_read(spark, tables_dir, "pages"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten every embedding along the four leading components."""
    return whiten(_read(spark, tables_dir, "embeddings"), components=4)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten documents that match each benchmark item best."""
    return search(length_stratified_index(_read(spark, tables_dir, "documents")), _read(spark, tables_dir, "benchmark"), top=10)
