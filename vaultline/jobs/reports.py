"""Conversion and group-ranking reports over the vault."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import ranking
from vaultline.plans import reports
from vaultline.sources.tables import Vault, read_table

# The 10 oldest groups; undated groups last, ties to the smaller group_id.
_COHORT_SQL = """
cohort AS (
    SELECT hk_group_id, group_id FROM h_groups
    ORDER BY registration_dt ASC NULLS LAST, group_id LIMIT 10
)"""

_JOINERS_SQL = """
joiners AS (
    SELECT c.hk_group_id, count(DISTINCT u.hk_user_id) AS cnt_added_users
    FROM group_log g
    JOIN {groups} c ON g.group_id = c.group_id
    JOIN h_users u ON g.user_id = u.user_id
    WHERE g.event = 'add'
    GROUP BY c.hk_group_id
)"""

_AUTHORS_SQL = """
authors AS (
    SELECT d.hk_group_id, count(DISTINCT m.hk_user_id) AS cnt_users_in_group_with_messages
    FROM l_groups_dialogs d
    LEFT JOIN l_user_message m ON d.hk_message_id = m.hk_message_id
    {where}
    GROUP BY d.hk_group_id
)"""

_CONVERSION_SELECT = """
SELECT j.hk_group_id, j.cnt_added_users, a.cnt_users_in_group_with_messages,
       a.cnt_users_in_group_with_messages::DOUBLE / j.cnt_added_users AS group_conversion
FROM joiners j LEFT JOIN authors a ON j.hk_group_id = a.hk_group_id
ORDER BY group_conversion DESC NULLS LAST, j.hk_group_id"""

GROUP_CONVERSION_SQL = (
    "WITH" + _COHORT_SQL + "," + _JOINERS_SQL.format(groups="cohort") + ","
    + _AUTHORS_SQL.format(where="WHERE d.hk_group_id IN (SELECT hk_group_id FROM cohort)")
    + _CONVERSION_SELECT
)

GROUP_CONVERSION_ALL_GROUPS_SQL = (
    "WITH" + _JOINERS_SQL.format(groups="h_groups") + "," + _AUTHORS_SQL.format(where="") + _CONVERSION_SELECT
)

JOIN_METRICS_SQL = (
    "WITH" + _JOINERS_SQL.format(groups="h_groups") + "," + _AUTHORS_SQL.format(where="")
    + """
SELECT j.hk_group_id, j.cnt_added_users, a.cnt_users_in_group_with_messages
FROM joiners j LEFT JOIN authors a ON j.hk_group_id = a.hk_group_id"""
)

USER_GROUP_MESSAGES_SQL = (
    "WITH" + _AUTHORS_SQL.format(where="")
    + """
SELECT hk_group_id, cnt_users_in_group_with_messages FROM authors
ORDER BY cnt_users_in_group_with_messages, hk_group_id LIMIT 10"""
)

USER_GROUP_LOG_SQL = (
    "WITH" + _COHORT_SQL + "," + _JOINERS_SQL.format(groups="cohort")
    + """
SELECT hk_group_id, cnt_added_users FROM joiners ORDER BY cnt_added_users, hk_group_id LIMIT 10"""
)

OLDEST_GROUPS_SQL = """
SELECT hk_group_id, group_id, registration_dt,
       row_number() OVER (ORDER BY registration_dt ASC NULLS LAST, group_id) AS rank
FROM h_groups
ORDER BY registration_dt ASC NULLS LAST, group_id LIMIT 10"""

BOTTOM_N_SQL = (
    "WITH" + _JOINERS_SQL.format(groups="h_groups")
    + """
SELECT hk_group_id, cnt_added_users,
       row_number() OVER (ORDER BY cnt_added_users, hk_group_id) AS rank
FROM joiners ORDER BY cnt_added_users, hk_group_id LIMIT 10"""
)

SORT_DESC_SQL = """
SELECT group_id, count(*) AS n_events,
       row_number() OVER (ORDER BY count(*) DESC, group_id) AS rank
FROM group_log WHERE group_id IS NOT NULL GROUP BY group_id"""


def group_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors / joiners for the 10 oldest groups, highest conversion first."""
    return reports.group_conversion(Vault.from_dir(spark, data_dir))


def group_conversion_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors / joiners for every group with joiners."""
    return reports.group_conversion_all_groups(Vault.from_dir(spark, data_dir))


def join_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joiners next to authors, per group with joiners."""
    return reports.join_metrics(Vault.from_dir(spark, data_dir))


def user_group_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 groups with the fewest distinct message authors."""
    return reports.user_group_messages(Vault.from_dir(spark, data_dir))


def user_group_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct joiners of the 10 oldest groups, ascending."""
    return reports.user_group_log(Vault.from_dir(spark, data_dir))


def oldest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 earliest registered groups: the cohort of the conversion reports."""
    return ranking.oldest_groups(read_table(spark, data_dir, "h_groups"))


def bottom_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 groups with the fewest distinct joiners, ranked."""
    counts = reports.joiner_counts(Vault.from_dir(spark, data_dir))
    return ranking.bottom_n(counts, "cnt_added_users", "hk_group_id", 10)


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group ranked by its number of staged events, largest first."""
    log = read_table(spark, data_dir, "group_log")
    counts = log.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(F.count(F.lit(1)).alias("n_events"))
    ranked = ranking.global_row_number(counts, [F.desc("n_events"), F.asc("group_id")], "rank")
    return ranked.select("group_id", "n_events", "rank").orderBy("rank")
