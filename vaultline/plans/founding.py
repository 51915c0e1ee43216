"""When groups and writers began, and how that holds up later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.calendar import epoch_micros


def registration_gaps(log: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Groups whose first 'create' event is not at the time that the hub has.

    ``gap_seconds`` is negative if the log's is the earlier one, and NULL if the
    hub has none.  Groups without the event are left out.
    """
    founded = log.where(F.col("event") == "create").groupBy("group_id").agg(F.min("datetime").alias("first_create"))
    both = h_groups.select("hk_group_id", "group_id", "registration_dt").join(founded.where("first_create IS NOT NULL"), "group_id")
    micros = (epoch_micros("first_create") - epoch_micros("registration_dt")).alias("micros")
    return both.where(~F.col("registration_dt").eqNullSafe(F.col("first_create"))).select("*", micros).selectExpr(
        "hk_group_id", "group_id", "registration_dt", "first_create", "micros div 1000000 AS gap_seconds"
    )


def writer_cohorts(l_user_message: DataFrame, h_dialogs: DataFrame) -> DataFrame:
    """How many of the users who first wrote in a month write again in each later month."""
    written = l_user_message.select("hk_message_id", "hk_user_id").where("hk_user_id IS NOT NULL")
    sent = h_dialogs.where("message_ts IS NOT NULL").select("hk_message_id", F.trunc("message_ts", "month").alias("month"))
    active = written.join(sent, "hk_message_id").select("hk_user_id", "month").distinct()
    # A user has one row a month, so these windows stay small.
    since = active.select("month", F.min("month").over(Window.partitionBy("hk_user_id")).alias("cohort_month"))
    counts = since.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("long").alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_writers")
    )
    # All of a cohort write in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_writers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("share", F.col("n_writers") / size)
