"""The text and embedding operators as jobs over a folder of tables.

Each takes (spark, data_dir), reads whole tables and returns one row for each
document or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import (
    near_copies, packing, personal_data, piece_paths, quality_rules, secret_scan, site_quality, source_mix, spelling_variants,
    token_alignment, token_counts, toxicity, vector_copies,
)
from vaultline.sources.tables import read_table

#: Documents whose hash leaves this remainder by 4 are held out of toxicity training.
HELD_OUT = 2


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether the certified rules keep it."""
    judged = quality_rules.judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "n_lines", "n_capitals", "n_exclamations")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == HELD_OUT
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(documents, labels, usable=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, also inside encoded layers."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"))


def link_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings."""
    return vector_copies.link_vectors(read_table(spark, data_dir, "embeddings"))


def link_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents, by their five-word shingles."""
    return near_copies.link_texts(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links", "kept")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    mixed = source_mix.mix_sources(read_table(spark, data_dir, "documents"))
    taken = F.col("size") * F.col("copies")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "copies")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best segmentations of every document into vocabulary pieces."""
    encoded = piece_paths.encode_pieces(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "score", "lossless", "pieces", "others")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its source's language."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    judged = site_quality.classify_quality(documents, labels, host=F.col("source"), path=F.col("lang"))
    return judged.select("doc_id", "evidence", "prior", "quality", "kept")


def group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents.

    One in 31 distinct words of each document loses a letter first, so the
    variants include misspellings of known origin.
    """
    words = spelling_variants.count_words(read_table(spark, data_dir, "documents"), damaged=31)
    return spelling_variants.group_variants(words)


def align_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document."""
    return token_alignment.align_documents(read_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))
