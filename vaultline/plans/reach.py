"""Choosing groups that together reach the most members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.session import materialize


def current_members(log: DataFrame) -> DataFrame:
    """(group_id, user_id) of users whose latest membership event in the group isn't a 'leave'.

    Of events at the same time a 'leave' counts as the latest.
    """
    events = log.where(F.col("event").isin("add", "create", "leave"))
    latest = F.max(F.struct("datetime", (F.col("event") == "leave").alias("left"))).alias("latest")
    return events.groupBy("group_id", "user_id").agg(latest).where("NOT latest.left").select("group_id", "user_id")


def reach_plan(members: DataFrame, steps: int = 5) -> DataFrame:
    """Up to ``steps`` groups, each the one that adds the most members to those chosen before.

    Only the chosen group's counts reach the driver.  Members who are reached
    are taken out of all groups, so every step reads less than the one before.
    """
    members = materialize(members, "group-members")
    left, plan, reached = members, [], 0
    for step in range(1, steps + 1):
        top = left.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "group_id").first()
        if top is None:
            break
        reached += top.n
        chosen = F.col("group_id") == top.group_id
        plan.append((step, top.group_id, members.where(chosen).count(), top.n, reached))
        left = materialize(left.join(left.where(chosen).select("user_id"), "user_id", "left_anti"), "members-left")
    return members.sparkSession.createDataFrame(plan, "step long, group_id long, n_members long, n_new long, n_reached long")
