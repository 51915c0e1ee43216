"""The vault's tables, read from a folder of Parquet files.

Reads are lazy: Spark prunes columns and pushes filters into each scan, so a
job that needs two columns of a wide table reads only those two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

VAULT_TABLES = (
    "group_log",
    "group_log_file",
    "h_users",
    "h_groups",
    "h_dialogs",
    "l_groups_dialogs",
    "l_user_message",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Vault:
    """Handles on the staged log, the hubs and the message links."""

    group_log: DataFrame
    h_users: DataFrame
    h_groups: DataFrame
    h_dialogs: DataFrame
    l_groups_dialogs: DataFrame
    l_user_message: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "Vault":
        return cls(
            group_log=read_table(spark, data_dir, "group_log"),
            h_users=read_table(spark, data_dir, "h_users"),
            h_groups=read_table(spark, data_dir, "h_groups"),
            h_dialogs=read_table(spark, data_dir, "h_dialogs"),
            l_groups_dialogs=read_table(spark, data_dir, "l_groups_dialogs"),
            l_user_message=read_table(spark, data_dir, "l_user_message"),
        )
