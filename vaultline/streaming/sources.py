"""Stream sources: staged log files and CSV objects landing in a bucket folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.sources.csv_objects import escaped, with_split

LOG_SCHEMA = "group_id BIGINT, user_id BIGINT, user_id_from BIGINT, event STRING, datetime TIMESTAMP_NTZ"
#: Waiting objects that one micro-batch takes; a larger object has a batch of its own.
BATCH_BYTES = 256 << 20


def log_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Staged log rows from Parquet files in ``folder``, oldest files first."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def staged_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged log of a folder of tables, stored as one Parquet file or as a folder of them."""
    # As a pattern the path may name either; a plain path to a stream must be a folder.
    return log_stream(spark, f"{escaped(data_dir.rstrip('/'))}/group_log.parque[t]")


def object_line_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Text lines of CSV objects landing anywhere below ``landing``, with their file and split.

    A micro-batch takes the objects that wait, oldest first, up to ``max_files``
    if given and else up to ``BATCH_BYTES``, so that many small objects share
    the fixed cost of a batch.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return with_split(reader.load(landing))
