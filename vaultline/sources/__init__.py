"""Readers: vault tables stored as Parquet, and CSV objects in a bucket."""

from vaultline.sources.tables import VAULT_TABLES, Vault, read_table

__all__ = ["VAULT_TABLES", "Vault", "read_table"]
