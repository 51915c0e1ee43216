"""Membership replay and engagement jobs over the staged log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import membership as ms
from vaultline.plans import engagement
from vaultline.plans.reach import current_members, reach_plan
from vaultline.sources.tables import Vault, read_table

# Moment at which membership_as_of counts members.
MEMBERSHIP_AS_OF = "2022-01-01 00:00:00"
CHURN_DAYS = 30

_EVENTS_SQL = """
e AS (
    SELECT DISTINCT group_id, user_id, datetime, event = 'leave' AS is_leave FROM group_log
    WHERE event IN ('add', 'create', 'leave') AND datetime IS NOT NULL
      AND group_id IS NOT NULL AND user_id IS NOT NULL {extra}
)"""

MEMBERSHIP_AS_OF_SQL = (
    "WITH" + _EVENTS_SQL.format(extra=f"AND datetime <= TIMESTAMP '{MEMBERSHIP_AS_OF}'")
    + """,
last AS (
    SELECT *, row_number() OVER (PARTITION BY group_id, user_id ORDER BY datetime DESC, is_leave DESC) AS r FROM e
)
SELECT group_id, count(*) AS n_members FROM last WHERE r = 1 AND NOT is_leave GROUP BY group_id"""
)

_SPANS_SQL = (
    "WITH" + _EVENTS_SQL.format(extra="")
    + """,
m AS (
    SELECT *,
           lag(is_leave) OVER (PARTITION BY group_id, user_id ORDER BY datetime, is_leave DESC) AS prev_leave,
           min(CASE WHEN is_leave THEN datetime END) OVER (
               PARTITION BY group_id, user_id ORDER BY datetime, is_leave DESC
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_leave
    FROM e
),
spans AS (
    SELECT group_id, user_id, datetime AS joined_at, next_leave AS left_at
    FROM m WHERE NOT is_leave AND (prev_leave IS NULL OR prev_leave)
)"""
)

MEMBERSHIP_SPANS_SQL = _SPANS_SQL + "\nSELECT * FROM spans"

REJOIN_COUNTS_SQL = (
    _SPANS_SQL
    + """,
per_user AS (SELECT group_id, user_id, count(*) AS n FROM spans GROUP BY group_id, user_id)
SELECT group_id, count(*) AS n_members_ever, count(*) FILTER (WHERE n >= 2) AS n_rejoined
FROM per_user GROUP BY group_id"""
)

INVITATION_STATS_SQL = """
SELECT user_id_from, count(DISTINCT user_id) AS n_invited_users, count(DISTINCT group_id) AS n_groups,
       count(DISTINCT (group_id, user_id)) AS n_invitations, min(datetime) AS first_invite, max(datetime) AS last_invite
FROM group_log WHERE event = 'add' AND user_id_from IS NOT NULL GROUP BY user_id_from"""

DAILY_GROUP_ACTIVITY_SQL = """
SELECT group_id, CAST(datetime AS DATE) AS event_date,
       count(*) FILTER (WHERE event = 'add') AS n_add,
       count(*) FILTER (WHERE event = 'leave') AS n_leave,
       count(*) FILTER (WHERE event = 'create') AS n_create
FROM group_log GROUP BY 1, 2"""

CHURN_AFTER_JOIN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM group_log),
j AS (
    SELECT j.group_id,
           EXISTS (SELECT 1 FROM d l WHERE l.group_id = j.group_id AND l.user_id = j.user_id AND l.event = 'leave'
                   AND l.datetime > j.datetime AND l.datetime <= j.datetime + INTERVAL {CHURN_DAYS} DAY) AS churned
    FROM d j WHERE j.event = 'add' AND j.datetime IS NOT NULL
)
SELECT group_id, count(*) AS n_joins, count(*) FILTER (WHERE churned) AS n_churned,
       (count(*) FILTER (WHERE churned))::DOUBLE / count(*) AS churn_share
FROM j GROUP BY group_id"""

EVENT_ORDER_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT group_id, user_id, user_id_from, event, datetime FROM group_log)
SELECT d.group_id, d.user_id, d.user_id_from, d.event, d.datetime, 'leave_without_join' AS kind
FROM d WHERE d.event = 'leave' AND NOT EXISTS (
    SELECT 1 FROM d j WHERE j.group_id = d.group_id AND j.user_id = d.user_id
      AND j.event IN ('add', 'create') AND j.datetime <= d.datetime)
UNION ALL
SELECT d.group_id, d.user_id, d.user_id_from, d.event, d.datetime, 'join_before_registration'
FROM d JOIN h_groups g ON d.group_id = g.group_id
WHERE d.event = 'add' AND d.datetime < g.registration_dt"""

DUPLICATE_EVENTS_SQL = """
SELECT group_id, user_id, user_id_from, event, datetime, count(*) AS n_copies
FROM group_log GROUP BY ALL HAVING count(*) > 1"""

_COHORT_JOINERS_SQL = """
cohort AS (SELECT hk_group_id, group_id FROM h_groups ORDER BY registration_dt ASC NULLS LAST, group_id LIMIT 10),
joiners AS (
    SELECT c.hk_group_id, u.hk_user_id, min(g.datetime) AS first_add,
           bool_or(g.user_id_from IS NOT NULL) AS invited
    FROM group_log g JOIN cohort c ON g.group_id = c.group_id JOIN h_users u ON g.user_id = u.user_id
    WHERE g.event = 'add' GROUP BY 1, 2
),
msgs AS (
    SELECT d.hk_group_id, m.hk_user_id, h.message_ts
    FROM l_groups_dialogs d JOIN l_user_message m ON d.hk_message_id = m.hk_message_id
    JOIN h_dialogs h ON d.hk_message_id = h.hk_message_id
    WHERE d.hk_group_id IN (SELECT hk_group_id FROM cohort)
),
authors AS (
    SELECT DISTINCT d.hk_group_id, m.hk_user_id
    FROM l_groups_dialogs d JOIN l_user_message m ON d.hk_message_id = m.hk_message_id
    WHERE d.hk_group_id IN (SELECT hk_group_id FROM cohort) AND m.hk_user_id IS NOT NULL
)"""

TIME_TO_FIRST_MESSAGE_SQL = (
    "WITH" + _COHORT_JOINERS_SQL
    + """,
delays AS (
    SELECT j.hk_group_id, j.hk_user_id,
           date_diff('second', j.first_add, min(m.message_ts)) AS delay
    FROM joiners j JOIN msgs m ON j.hk_group_id = m.hk_group_id AND j.hk_user_id = m.hk_user_id
    WHERE m.message_ts >= j.first_add GROUP BY 1, 2, j.first_add
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hk_group_id ORDER BY delay) AS r,
           count(*) OVER (PARTITION BY hk_group_id) AS n FROM delays
)
SELECT hk_group_id, max(n) AS n_writers, min(delay) FILTER (WHERE r = ceil(n / 2)) AS median_seconds,
       max(delay) AS max_seconds
FROM ranked GROUP BY hk_group_id"""
)

STRICT_FIRST_MESSAGE_CONVERSION_SQL = (
    "WITH" + _COHORT_JOINERS_SQL
    + """,
conv AS (
    SELECT j.hk_group_id, j.hk_user_id,
           EXISTS (SELECT 1 FROM msgs m WHERE m.hk_group_id = j.hk_group_id AND m.hk_user_id = j.hk_user_id
                   AND m.message_ts >= j.first_add) AS converted
    FROM joiners j
)
SELECT hk_group_id, count(*) AS cnt_added_users, count(*) FILTER (WHERE converted) AS cnt_converted,
       (count(*) FILTER (WHERE converted))::DOUBLE / count(*) AS strict_conversion
FROM conv GROUP BY hk_group_id ORDER BY strict_conversion DESC, hk_group_id"""
)

AUTHOR_WITHOUT_JOIN_SQL = (
    "WITH" + _COHORT_JOINERS_SQL
    + """,
groups AS (SELECT DISTINCT hk_group_id FROM l_groups_dialogs WHERE hk_group_id IN (SELECT hk_group_id FROM cohort))
SELECT g.hk_group_id,
       (SELECT count(*) FROM authors a WHERE a.hk_group_id = g.hk_group_id) AS n_authors,
       (SELECT count(*) FROM authors a WHERE a.hk_group_id = g.hk_group_id
          AND NOT EXISTS (SELECT 1 FROM joiners j WHERE j.hk_group_id = a.hk_group_id AND j.hk_user_id = a.hk_user_id))
           AS n_never_joined
FROM groups g"""
)

INVITED_VS_SELF_CONVERSION_SQL = (
    "WITH" + _COHORT_JOINERS_SQL
    + """
SELECT j.hk_group_id, CASE WHEN j.invited THEN 'invited' ELSE 'self' END AS join_type,
       count(*) AS n_joiners, count(a.hk_user_id) AS n_authors,
       count(a.hk_user_id)::DOUBLE / count(*) AS conversion
FROM joiners j LEFT JOIN authors a ON j.hk_group_id = a.hk_group_id AND j.hk_user_id = a.hk_user_id
GROUP BY 1, 2"""
)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "group_log")


def membership_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each group at the start of 2022, replaying joins and leaves."""
    return ms.members_as_of(_log(spark, data_dir), MEMBERSHIP_AS_OF)


def membership_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every interval a user belonged to a group, from a join to the next leave."""
    return ms.membership_spans(_log(spark, data_dir))


def rejoin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: users who ever belonged and users who came back after leaving."""
    return ms.rejoin_counts(ms.membership_spans(_log(spark, data_dir)))


def invitation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inviter: distinct invitees, groups, invitations, first and last invitation."""
    adds = _log(spark, data_dir).where((F.col("event") == "add") & F.col("user_id_from").isNotNull())
    return adds.groupBy("user_id_from").agg(
        F.count_distinct("user_id").alias("n_invited_users"),
        F.count_distinct("group_id").alias("n_groups"),
        F.count_distinct("group_id", "user_id").alias("n_invitations"),
        F.min("datetime").alias("first_invite"),
        F.max("datetime").alias("last_invite"),
    )


def daily_group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joins, leaves and creations per group and day."""
    log = _log(spark, data_dir)
    return log.groupBy("group_id", F.to_date("datetime").alias("event_date")).agg(
        F.count_if(F.col("event") == "add").alias("n_add"),
        F.count_if(F.col("event") == "leave").alias("n_leave"),
        F.count_if(F.col("event") == "create").alias("n_create"),
    )


def churn_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: the share of joins followed by a leave of the same user within 30 days."""
    return ms.churn_after_join(_log(spark, data_dir), CHURN_DAYS)


def event_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves with no earlier join and joins before the group's registration."""
    return ms.order_anomalies(_log(spark, data_dir), read_table(spark, data_dir, "h_groups"))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events stored more than once, with their number of copies."""
    return ms.duplicate_events(_log(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored after rows stamped more than an hour later, with how late they are."""
    return ms.late_rows(_log(spark, data_dir))


def time_to_first_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the 10 oldest groups: how long writing joiners took to write after joining."""
    return engagement.time_to_first_message(Vault.from_dir(spark, data_dir))


def strict_first_message_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the 10 oldest groups: the share of joiners who wrote at or after their first join."""
    return engagement.strict_first_message_conversion(Vault.from_dir(spark, data_dir))


def author_without_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the 10 oldest groups: authors, and authors who never joined the group."""
    return engagement.author_without_join(Vault.from_dir(spark, data_dir))


def invited_vs_self_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the 10 oldest groups: conversion of invited joiners versus self-joined ones."""
    return engagement.invited_vs_self_conversion(Vault.from_dir(spark, data_dir))


GROUP_RETENTION_SQL = (
    _SPANS_SQL
    + """,
firsts AS (SELECT group_id, user_id, min(joined_at) AS first_join FROM spans GROUP BY 1, 2),
per_user AS (
    SELECT s.group_id, s.user_id,
           max(CASE WHEN s.joined_at <= f.first_join + INTERVAL 7 DAY
                     AND (s.left_at IS NULL OR s.left_at > f.first_join + INTERVAL 7 DAY) THEN 1 ELSE 0 END) AS m7,
           max(CASE WHEN s.joined_at <= f.first_join + INTERVAL 30 DAY
                     AND (s.left_at IS NULL OR s.left_at > f.first_join + INTERVAL 30 DAY) THEN 1 ELSE 0 END) AS m30,
           max(CASE WHEN s.joined_at <= f.first_join + INTERVAL 90 DAY
                     AND (s.left_at IS NULL OR s.left_at > f.first_join + INTERVAL 90 DAY) THEN 1 ELSE 0 END) AS m90,
           max(f.first_join) AS first_join
    FROM spans s JOIN firsts f ON s.group_id = f.group_id AND s.user_id = f.user_id GROUP BY 1, 2
),
lim AS (SELECT max(datetime) AS end_ts FROM group_log)
SELECT group_id, count(*) AS n_joiners,
       count(*) FILTER (WHERE first_join + INTERVAL 7 DAY <= end_ts) AS n_eligible_7d,
       (count(*) FILTER (WHERE first_join + INTERVAL 7 DAY <= end_ts AND m7 = 1))::DOUBLE
           / nullif(count(*) FILTER (WHERE first_join + INTERVAL 7 DAY <= end_ts), 0) AS retained_7d,
       count(*) FILTER (WHERE first_join + INTERVAL 30 DAY <= end_ts) AS n_eligible_30d,
       (count(*) FILTER (WHERE first_join + INTERVAL 30 DAY <= end_ts AND m30 = 1))::DOUBLE
           / nullif(count(*) FILTER (WHERE first_join + INTERVAL 30 DAY <= end_ts), 0) AS retained_30d,
       count(*) FILTER (WHERE first_join + INTERVAL 90 DAY <= end_ts) AS n_eligible_90d,
       (count(*) FILTER (WHERE first_join + INTERVAL 90 DAY <= end_ts AND m90 = 1))::DOUBLE
           / nullif(count(*) FILTER (WHERE first_join + INTERVAL 90 DAY <= end_ts), 0) AS retained_90d
FROM per_user, lim GROUP BY group_id"""
)

INVITER_CONVERSION_SQL = """
WITH invited AS (
    SELECT DISTINCT g.user_id_from, h.hk_group_id, u.hk_user_id
    FROM group_log g JOIN h_users u ON g.user_id = u.user_id JOIN h_groups h ON g.group_id = h.group_id
    WHERE g.event = 'add' AND g.user_id_from IS NOT NULL
),
authors AS (
    SELECT DISTINCT d.hk_group_id, m.hk_user_id
    FROM l_groups_dialogs d JOIN l_user_message m ON d.hk_message_id = m.hk_message_id
    WHERE m.hk_user_id IS NOT NULL
)
SELECT i.user_id_from, count(*) AS n_invitations, count(a.hk_user_id) AS n_wrote,
       count(a.hk_user_id)::DOUBLE / count(*) AS conversion
FROM invited i LEFT JOIN authors a ON i.hk_group_id = a.hk_group_id AND i.hk_user_id = a.hk_user_id
GROUP BY i.user_id_from"""


def group_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each group's joiners still members 7, 30 and 90 days after their first join."""
    return engagement.retention_after_join(_log(spark, data_dir))


def inviter_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inviter: invitations, and how many invitees went on to write in the group."""
    return engagement.inviter_conversion(Vault.from_dir(spark, data_dir))


def ad_reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five groups that together reach the most members, chosen one after another."""
    return reach_plan(current_members(read_table(spark, data_dir, "group_log")))
