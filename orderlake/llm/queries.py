"""The operators applied to whole tables of a folder, with production parameters.

Each function takes a Spark session and a folder that holds one Parquet table for each name.
Vocabulary files are read on the driver from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import bpe, copies, fertility, interactions, licenses, likelihood, lines, near_duplicates, neighbours, packing, passages, spelling, toxicity
from orderlake.llm.texts import read_table


def vocabulary(name: str) -> Path:
    """A file of the folder of public vocabularies."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents have."""
    return passages.digest_remaining(read_table(spark, sf_dir, "documents"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that equal or resemble an earlier line."""
    return lines.without_repeated_lines(read_table(spark, sf_dir, "documents")).select("doc_id", "text", "n_removed_lines")


def token_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics and tokeniser fertility of every document, and whether it is kept."""
    return fertility.judge_texts(read_table(spark, sf_dir, "documents"), vocabulary("piece_bpe_32k.model").read_bytes()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "chars_per_token", "byte_share", "entropy"
    )


def license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and licence texts in every document."""
    return licenses.scan_documents(read_table(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a network trained on all documents."""
    return likelihood.score_documents(read_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose vec_id is divisible by 20."""
    return neighbours.nearest_neighbours(read_table(spark, sf_dir, "embeddings"), every=20)


def near_duplicates_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicates.group_documents(read_table(spark, sf_dir, "documents")).drop("text_id")


def encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.digest_documents(read_table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json").read_text())


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A place in a sequence of at most 4096 tokens for every piece of every document."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), vocabulary("word_bpe_49k.json").read_text())


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a network trained on the labels that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    network = toxicity.train(docs, read_table(spark, sf_dir, "labels").where(~toxicity.held_out()))
    return toxicity.score_documents(docs, network).select("doc_id", toxicity.held_out().alias("held_out"), F.col("score"), F.col("predicted"))


def copies_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it is the one that stays."""
    return copies.group_copies(read_table(spark, sf_dir, "documents"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five document filters remove in every order, for each language."""
    return interactions.audit_filters(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every frequent word of all documents with its usual form."""
    return spelling.group_variants(read_table(spark, sf_dir, "documents"))
