"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
stored and read again as the next stage's documents.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import near_copies, piece_paths, secret_scan, site_quality, source_mix
from vaultline.session import materialize
from vaultline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return site_quality.keep_good(docs, read_table(spark, data_dir, "labels"), host=F.col("source"), path=F.col("lang"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their secrets masked, and their new lengths."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Vocabulary pieces of each document."""
    return piece_paths.encode_pieces(docs).select("doc_id", "pieces", "score", "lossless")


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
