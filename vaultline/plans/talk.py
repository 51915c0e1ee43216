"""Who talks in a group: messages set against their authors' membership at the time.

Events and messages of one user in one group are compared in periods of time.
A period only needs to know how the one before it ended, so even a user with a
very large share of all messages is spread over as many tasks as there are
periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.calendar import epoch_micros
from vaultline.operators.membership import LEAVE, PAIR, membership_events
from vaultline.sources.tables import Vault

DAY = 86_400_000_000  # microseconds
PERIOD = 90 * DAY
#: Events or messages that one task sorts, which takes it some 300 MB.
ROWS_IN_TASK = 500_000


def _parts(vault: Vault) -> int:
    """Tasks among which the log and the messages are dealt, so that none gets more as the tables grow."""
    return 1 + (vault.group_log.count() + vault.l_user_message.count()) // ROWS_IN_TASK


def _deal(rows: DataFrame, parts: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` into ``parts``, or as the session is set if that gives no fewer."""
    return rows.repartition(parts, *keys) if parts > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows


def authored_messages(vault: Vault) -> DataFrame:
    """Each message in a group once for each author, with the ids that the hubs give (NULL if none) and its time ``t``."""
    parts = _parts(vault)
    posted = _deal(vault.l_groups_dialogs.select("hk_group_id", "hk_message_id"), parts, "hk_message_id").join(vault.l_user_message.select("hk_message_id", "hk_user_id"), "hk_message_id")
    sent = vault.h_dialogs.select("hk_message_id", epoch_micros("message_ts").alias("t"))
    messages = posted.where("hk_group_id IS NOT NULL AND hk_user_id IS NOT NULL").join(sent, "hk_message_id")
    messages = _deal(messages, parts, "hk_group_id", "hk_message_id", "hk_user_id", "t").distinct()
    groups, users = vault.h_groups.select("hk_group_id", "group_id"), _deal(vault.h_users.select("hk_user_id", "user_id"), parts, "hk_user_id")
    return messages.join(groups, "hk_group_id", "left").join(users, "hk_user_id", "left").select("hk_group_id", *PAIR, "t")


def _period(t: str = "t"):
    return F.floor(F.col(t) / PERIOD).alias("period")


def messages_by_membership(vault: Vault) -> DataFrame:
    """Per hk_group_id: messages by members, by former, by later and by no members.

    A message is a member's if the author's last event up to its time is a join;
    of events at one time, a leave comes first.
    """
    parts = _parts(vault)
    events = membership_events(_deal(vault.group_log, parts, *PAIR, "datetime")).select(*PAIR, epoch_micros("datetime").alias("t"), (~F.col("is_leave")).alias("joined"))
    events = _deal(events.select("*", _period()), parts, *PAIR, "period")
    messages = authored_messages(vault).select("*", _period())
    placed = messages.where("group_id IS NOT NULL AND user_id IS NOT NULL")

    # How each period ended, and how the next one with messages therefore begins.
    ends = events.groupBy(*PAIR, "period").agg(F.max(F.struct("t", "joined")).alias("last"), F.min(F.when(F.col("joined"), F.col("t"))).alias("first_join"))
    asked = _deal(placed.select(*PAIR, "period"), parts, *PAIR, "period").distinct()
    asked = asked.select("*", F.lit(None).cast("boolean").alias("joined"), F.lit(None).cast("long").alias("first_join"))
    periods = ends.select(*PAIR, "period", "last.joined", "first_join").unionByName(asked)
    periods = _deal(periods, parts, *PAIR).groupBy(*PAIR, "period").agg(F.max("joined").alias("joined"), F.min("first_join").alias("first_join"))
    pair = Window.partitionBy(*PAIR)
    begin = periods.select(
        *PAIR, "period", F.last("joined", True).over(pair.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)).alias("joined"),
        F.min("first_join").over(pair).alias("first_join"),
    )

    rows = (
        begin.withColumn("step", F.lit(0))
        .unionByName(events.withColumn("step", F.when(F.col("joined"), 2).otherwise(1)), True)
        .unionByName(placed.withColumn("step", F.lit(3)), True)
    )
    so_far = Window.partitionBy(*PAIR, "period").orderBy(F.asc_nulls_first("t"), "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = _deal(rows, parts, *PAIR, "period").select("hk_group_id", "t", "step", F.last("joined", True).over(so_far).alias("joined"), F.last("first_join", True).over(so_far).alias("first_join"))
    strangers = messages.where("group_id IS NULL OR user_id IS NULL").select("hk_group_id", "t", F.lit(None).cast("boolean").alias("joined"), F.lit(None).cast("long").alias("first_join"))
    judged = known.where("step = 3").drop("step").unionByName(strangers)
    joined, first = F.coalesce("joined", F.lit(False)), F.col("first_join")
    return judged.groupBy("hk_group_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(joined).alias("n_by_member"),
        F.count_if(~joined & (first <= F.col("t"))).alias("n_after_leaving"),
        F.count_if(~joined & (first > F.col("t"))).alias("n_before_joining"),
        F.count_if(~joined & first.isNull()).alias("n_by_outsider"),
    )


def newcomer_funnel(vault: Vault, days: int = 30) -> DataFrame:
    """Per group_id: users who joined, who wrote within ``days`` of a join, and who then left within the same days.

    Every join of a user is tried.  Messages and leaves of a period's first days
    are also shown to the period before, whose last joins they can follow.
    """
    if days * DAY > PERIOD:
        raise ValueError(f"a window can't be longer than {PERIOD // DAY} days")
    events = vault.group_log.where(F.col("event").isin("add", LEAVE)).select(*PAIR, epoch_micros("datetime").alias("t"), F.col("event").alias("what"))
    messages = authored_messages(vault).where("group_id IS NOT NULL AND user_id IS NOT NULL").select(*PAIR, "t", F.lit("message").alias("what"))
    parts = _parts(vault)
    rows = _deal(events.unionByName(messages), parts, *PAIR, "t").distinct().select("*", _period())
    early = (F.col("what") != "add") & (F.col("t") - F.col("period") * PERIOD <= days * DAY)
    periods = F.when(early, F.array("period", F.col("period") - 1)).otherwise(F.array("period"))
    rows = _deal(rows.select(*PAIR, "t", "what", F.explode(periods).alias("period")), parts, *PAIR, "period")

    # Backwards in time, so that what follows a row comes before it.
    back = Window.partitionBy(*PAIR, "period").orderBy(F.desc("t"))
    leave = F.min(F.when(F.col("what") == LEAVE, F.col("t"))).over(back.rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("leave", leave)
    message = F.min(F.when(F.col("what") == "message", F.struct("t", "leave"))).over(back.rangeBetween(Window.unboundedPreceding, 0))
    joins = rows.withColumn("message", message).where("what = 'add'")
    end = F.col("t") + days * DAY
    users = joins.groupBy(*PAIR).agg(F.count_if(F.col("message.t") <= end).alias("wrote"), F.count_if(F.col("message.leave") <= end).alias("gone"))
    return users.groupBy("group_id").agg(F.count("user_id").alias("n_joined"), F.count_if(F.col("wrote") > 0).alias("n_wrote"), F.count_if(F.col("gone") > 0).alias("n_left"))
