"""Propensity-model jobs: who will write, and which joins will churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans import models
from vaultline.sources.tables import Vault, read_table


def author_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per joiner: predicted chance of writing in the group, next to what happened."""
    scored = models.author_propensity(Vault.from_dir(spark, data_dir))
    return scored.predictions.select(
        "hk_group_id", "hk_user_id", "split", "label", "p_author", F.lit(scored.holdout_auc).alias("holdout_auc")
    )


def churn_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per join: predicted chance that the user leaves the group within 30 days."""
    scored = models.churn_propensity(read_table(spark, data_dir, "group_log"))
    return scored.predictions.select(
        "group_id", "user_id", "datetime", "split", "label", "p_churn", F.lit(scored.holdout_auc).alias("holdout_auc")
    )
