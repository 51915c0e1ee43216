"""Jobs on what members do in their groups: whose messages fill them, newcomers, and groups to join next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.jobs.membership import _SPANS_SQL
from vaultline.plans import recommend, talk
from vaultline.sources.tables import Vault, read_table

#: Recommendations use only what was known before this moment.
KNOWN_UNTIL = "2022-06-01 00:00:00"

_MESSAGES_SQL = """
messages AS (
    SELECT DISTINCT g.hk_group_id, g.hk_message_id, m.hk_user_id, d.message_ts, hg.group_id, hu.user_id
    FROM l_groups_dialogs g JOIN l_user_message m USING (hk_message_id) JOIN h_dialogs d USING (hk_message_id)
    LEFT JOIN h_groups hg ON g.hk_group_id = hg.hk_group_id LEFT JOIN h_users hu ON m.hk_user_id = hu.hk_user_id
    WHERE g.hk_group_id IS NOT NULL AND m.hk_user_id IS NOT NULL)"""

MESSAGES_BY_MEMBERSHIP_SQL = (
    _SPANS_SQL
    + ","
    + _MESSAGES_SQL
    + """,
judged AS (
    SELECT m.hk_group_id, m.hk_message_id, m.hk_user_id,
           coalesce(bool_or(s.joined_at <= m.message_ts AND (s.left_at > m.message_ts OR s.left_at IS NULL)), FALSE) AS inside,
           coalesce(bool_or(s.left_at <= m.message_ts), FALSE) AS after_leaving, coalesce(bool_or(s.joined_at > m.message_ts), FALSE) AS before_joining
    FROM messages m LEFT JOIN spans s ON s.group_id = m.group_id AND s.user_id = m.user_id
    GROUP BY ALL)
SELECT hk_group_id, count(*) AS n_messages, count(*) FILTER (WHERE inside) AS n_by_member,
       count(*) FILTER (WHERE NOT inside AND after_leaving) AS n_after_leaving,
       count(*) FILTER (WHERE NOT inside AND NOT after_leaving AND before_joining) AS n_before_joining,
       count(*) FILTER (WHERE NOT inside AND NOT after_leaving AND NOT before_joining) AS n_by_outsider
FROM judged GROUP BY hk_group_id"""
)

NEWCOMER_FUNNEL_SQL = (
    "WITH"
    + _MESSAGES_SQL
    + """,
joins AS (SELECT DISTINCT group_id, user_id, datetime FROM group_log WHERE event = 'add'),
wrote AS (
    SELECT j.group_id, j.user_id, j.datetime, min(m.message_ts) AS first_message
    FROM joins j JOIN messages m ON m.group_id = j.group_id AND m.user_id = j.user_id
     AND m.message_ts BETWEEN j.datetime AND j.datetime + INTERVAL 30 DAY
    GROUP BY ALL),
gone AS (
    SELECT DISTINCT w.group_id, w.user_id
    FROM wrote w JOIN group_log l ON l.group_id = w.group_id AND l.user_id = w.user_id AND l.event = 'leave'
     AND l.datetime > w.first_message AND l.datetime <= w.datetime + INTERVAL 30 DAY),
writers AS (SELECT DISTINCT group_id, user_id FROM wrote)
SELECT j.group_id, count(DISTINCT j.user_id) AS n_joined, count(DISTINCT w.user_id) AS n_wrote, count(DISTINCT g.user_id) AS n_left
FROM joins j LEFT JOIN writers w ON w.group_id = j.group_id AND w.user_id = j.user_id
LEFT JOIN gone g ON g.group_id = j.group_id AND g.user_id = j.user_id
GROUP BY j.group_id"""
)


def messages_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, how many messages came from members, former members, later members and outsiders."""
    return talk.messages_by_membership(Vault.from_dir(spark, data_dir))


def newcomer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, newcomers, those who wrote within 30 days, and those who then left within them."""
    return talk.newcomer_funnel(Vault.from_dir(spark, data_dir))


def group_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten groups for every user who has joined one, likeliest first."""
    return recommend.recommend_groups(read_table(spark, data_dir, "group_log"), KNOWN_UNTIL)
