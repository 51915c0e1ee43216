"""Conversion reports: from joining a group to writing in it.

*Joiners* of a group are the distinct hub users with at least one staged row of
the group whose event is exactly ``'add'``.  *Authors* are the distinct
non-NULL authors (as stored in the user-message link) of messages posted in the
group.  Conversion is authors / joiners: a ratio of two independent counts, so
authors need not have joined and it can exceed 1.  A group with joiners but no
message has NULL authors and NULL conversion; a group whose messages all lack
an author row has 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.arithmetic import ratio
from vaultline.operators.ranking import oldest_groups
from vaultline.operators.vault_joins import group_keys, link_traverse, user_keys
from vaultline.sources.tables import Vault

ADD = "add"


def joiner_pairs(vault: Vault, cohort: DataFrame | None = None) -> DataFrame:
    """Distinct (hk_group_id, hk_user_id) of hub users with an ``'add'`` row of the group.

    Rows are first cut to the cohort (a bounded broadcast) or resolved against
    the group hub, then reduced to distinct pairs before the user hub is
    joined, so the large join sees each pair once.
    """
    adds = vault.group_log.where(F.col("event") == ADD).select("group_id", "user_id")
    groups = F.broadcast(cohort.select("group_id", "hk_group_id")) if cohort is not None else group_keys(vault.h_groups)
    pairs = adds.join(groups, "group_id").select("hk_group_id", "user_id").distinct()
    return pairs.join(user_keys(vault.h_users), "user_id").select("hk_group_id", "hk_user_id")


def joiner_counts(vault: Vault, cohort: DataFrame | None = None) -> DataFrame:
    """``cnt_added_users`` per group that has at least one joiner."""
    return joiner_pairs(vault, cohort).groupBy("hk_group_id").agg(F.count(F.lit(1)).alias("cnt_added_users"))


def message_authors(vault: Vault, cohort: DataFrame | None = None) -> DataFrame:
    """(hk_group_id, hk_message_id, hk_user_id) of group messages; NULL author kept."""
    gd = vault.l_groups_dialogs
    if cohort is not None:
        gd = gd.join(F.broadcast(cohort.select("hk_group_id")), "hk_group_id", "left_semi")
    return link_traverse(gd, vault.l_user_message)


def author_counts(vault: Vault, cohort: DataFrame | None = None) -> DataFrame:
    """``cnt_users_in_group_with_messages`` per group with at least one message (0 if authorless)."""
    return (
        message_authors(vault, cohort)
        .groupBy("hk_group_id")
        .agg(F.count_distinct("hk_user_id").alias("cnt_users_in_group_with_messages"))
    )


def join_metrics(vault: Vault, cohort: DataFrame | None = None) -> DataFrame:
    """Joiners next to authors for every group with joiners (authors NULL if no message)."""
    return joiner_counts(vault, cohort).join(author_counts(vault, cohort), "hk_group_id", "left").select(
        "hk_group_id", "cnt_added_users", "cnt_users_in_group_with_messages"
    )


def conversion(metrics: DataFrame) -> DataFrame:
    """Add ``group_conversion`` and order by it, descending with NULLs last, then by key."""
    return metrics.withColumn(
        "group_conversion", ratio("cnt_users_in_group_with_messages", "cnt_added_users")
    ).orderBy(F.desc_nulls_last("group_conversion"), F.asc("hk_group_id"))


def group_conversion(vault: Vault, n: int = 10) -> DataFrame:
    """Conversion of the ``n`` oldest groups: the flagship marketing report."""
    cohort = oldest_groups(vault.h_groups, n)
    return conversion(join_metrics(vault, cohort))


def group_conversion_all_groups(vault: Vault) -> DataFrame:
    """Conversion of every group with joiners."""
    return conversion(join_metrics(vault))


def user_group_messages(vault: Vault, n: int = 10) -> DataFrame:
    """The ``n`` groups with the fewest distinct authors, over all groups, ascending."""
    return author_counts(vault).orderBy("cnt_users_in_group_with_messages", "hk_group_id").limit(n)


def user_group_log(vault: Vault, n: int = 10) -> DataFrame:
    """Joiners of the ``n`` oldest groups, ascending by count then key."""
    cohort = oldest_groups(vault.h_groups, n)
    return joiner_counts(vault, cohort).orderBy("cnt_added_users", "hk_group_id").limit(n)
