"""Joins that walk the vault: hub lookups, link lookups and link traversals.

Hubs are unique on their business keys, so every lookup here is a left join
that neither drops nor multiplies rows.  No hub is broadcast by force: a user
hub grows with the data, so Spark picks the join strategy from the sizes it
measures (adaptive execution turns a join into a broadcast at run time when a
side turns out small, and splits skewed partitions otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_key

LOG_COLUMNS = ("group_id", "user_id", "user_id_from", "event", "datetime")
LINK_KEY = "hk_l_user_group_activity"


def user_keys(h_users: DataFrame) -> DataFrame:
    return h_users.select("user_id", "hk_user_id")


def group_keys(h_groups: DataFrame) -> DataFrame:
    return h_groups.select("group_id", "hk_group_id")


def hub_lookup(log: DataFrame, h_users: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Add ``hk_user_id`` and ``hk_group_id`` to each row; NULL where no hub row matches."""
    cols = log.columns
    return (
        log.join(user_keys(h_users), "user_id", "left")
        .join(group_keys(h_groups), "group_id", "left")
        .select(*cols, "hk_user_id", "hk_group_id")
    )


def link_key(user_col: str = "hk_user_id", group_col: str = "hk_group_id"):
    """The user-group link key: a hash of the two hub keys, user key first."""
    return hash_key(user_col, group_col)


def link_lookup(resolved: DataFrame, link: DataFrame) -> DataFrame:
    """Attach the link key of each row's (hk_user_id, hk_group_id) pair; NULL if unresolved."""
    keys = link.select(LINK_KEY, "hk_user_id", "hk_group_id")
    cols = resolved.columns
    return resolved.join(keys, ["hk_user_id", "hk_group_id"], "left").select(*cols, LINK_KEY)


def link_traverse(l_groups_dialogs: DataFrame, l_user_message: DataFrame) -> DataFrame:
    """Group -> message -> author; messages with no author row keep a NULL author."""
    gd = l_groups_dialogs.select("hk_group_id", "hk_message_id")
    um = l_user_message.select("hk_message_id", "hk_user_id")
    return gd.join(um, "hk_message_id", "left").select("hk_group_id", "hk_message_id", "hk_user_id")


def link_history(link: DataFrame, satellite: DataFrame) -> DataFrame:
    """Every link row with each of its satellite events (1:n)."""
    sat = satellite.select(LINK_KEY, "user_id_from", "event", "event_dt")
    return link.select(LINK_KEY, "hk_user_id", "hk_group_id").join(sat, LINK_KEY, "inner")


def cohort_semi_join(log: DataFrame, cohort: DataFrame) -> DataFrame:
    """Keep rows of the cohort's groups, adding the group's hash key.

    The cohort is a top-n list, so its size is bounded by n and it is
    broadcast; the log side is never shuffled for this step.
    """
    keys = F.broadcast(cohort.select("group_id", "hk_group_id"))
    return log.join(keys, "group_id", "inner").select(*log.columns, "hk_group_id")
