"""Joiners and conversion of groups while membership events are added and withdrawn.

Every change carries a number of copies: positive for added rows, negative for
withdrawn ones.  A row counts as long as its copies sum to more than zero, and
a user is a joiner as long as one ``'add'`` row of theirs counts, so withdrawing
one of several joins changes nothing and withdrawing the last one does.

Each batch compares only the pairs of group and user that it touches with what
is stored, and keeps those that begin or cease to be joiners.  Sums of these are
the current report, and neither order nor division into batches matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.arithmetic import ratio
from vaultline.operators.vault_joins import group_keys, user_keys
from vaultline.plans.ledger import CommittedTables
from vaultline.plans.reports import ADD, author_counts
from vaultline.sources.tables import Vault

PAIR = ("group_id", "user_id")
ROW = (*PAIR, "user_id_from", "datetime")
CHANGES = "group_id BIGINT, user_id BIGINT, user_id_from BIGINT, datetime TIMESTAMP_NTZ, copies BIGINT, attempt STRING"
JOINERS = "group_id BIGINT, user_id BIGINT, change INT, first BOOLEAN, attempt STRING"


def corrections(log: DataFrame, recovered: DataFrame) -> DataFrame:
    """Recovered rows as changes to the log: known rows are withdrawn, others added.

    Returns the log's columns and ``copies``; rows equal in all columns are one.
    """
    columns = log.columns
    both = log.select("*", F.lit(1).alias("held"), F.lit(0).alias("came")).unionByName(
        recovered.select(*columns, F.lit(0).alias("held"), F.lit(1).alias("came"))
    )
    counted = both.groupBy(*columns).agg(F.sum("held").alias("held"), F.sum("came").alias("came")).where("came > 0")
    return counted.select(*columns, F.when(F.col("held") > 0, -F.col("came")).otherwise(F.col("came")).alias("copies"))


class CorrectedJoiners(CommittedTables):
    """Stored changes to the log's joins, and the joiners that follow from them."""

    def apply(self, load_id: str, changes: DataFrame, first: bool = False) -> None:
        """Apply changes (log columns and ``copies``) once, however often it is called.

        ``first`` marks the log itself, which later changes are reported against.
        """
        if self.ledger.is_committed(load_id):
            return
        joins = changes.where((F.col("event") == ADD) & F.col("group_id").isNotNull() & F.col("user_id").isNotNull())
        attempt = self.ledger.new_attempt()
        self._append("changes", joins.groupBy(*ROW).agg(F.sum("copies").alias("copies")), attempt)
        new = self.spark.read.schema(CHANGES).parquet(f"{self.root}/changes").where(F.col("attempt") == attempt)
        held = self._dataset("changes", CHANGES).join(new.select(*PAIR).distinct(), list(PAIR), "left_semi")
        rows = held.select(*ROW, "copies", F.col("copies").alias("before")).unionByName(
            new.select(*ROW, "copies", F.lit(0).cast("long").alias("before"))
        )
        rows = rows.groupBy(*ROW).agg((F.sum("before") > 0).alias("before"), (F.sum("copies") > 0).alias("after"))
        pairs = rows.groupBy(*PAIR).agg((F.max("after").cast("int") - F.max("before").cast("int")).alias("change"))
        self._append("joiners", pairs.where("change != 0").withColumn("first", F.lit(first)), attempt)
        self.ledger.commit(load_id, attempt)

    def report(self, vault: Vault) -> DataFrame:
        """Groups that gained or lost joiners since the log was loaded, with their conversion before and now."""
        stored = self._dataset("joiners", JOINERS)
        # A pair's changes alternate, so its later ones sum to -1, 0 or 1.
        pairs = stored.groupBy(*PAIR).agg(
            F.sum(F.when(F.col("first"), F.col("change")).otherwise(0)).alias("before"),
            F.sum(F.when(F.col("first"), 0).otherwise(F.col("change"))).alias("later"),
        )
        known = pairs.join(group_keys(vault.h_groups), "group_id").join(user_keys(vault.h_users), "user_id")
        counts = known.groupBy("hk_group_id").agg(
            F.count_if(F.col("later") > 0).alias("n_gained"),
            F.count_if(F.col("later") < 0).alias("n_lost"),
            F.sum("before").alias("joiners_before"),
            F.sum(F.col("before") + F.col("later")).alias("joiners_after"),
        )
        changed = counts.where("n_gained + n_lost > 0").join(author_counts(vault), "hk_group_id", "left")
        authors = "cnt_users_in_group_with_messages"
        return changed.select(
            *counts.columns,
            ratio(authors, "joiners_before").alias("conversion_before"),
            ratio(authors, "joiners_after").alias("conversion_after"),
        )
