"""Groups that users are likely to join next.

What people join after a group says what its latest joiners may join next.
For each group it is counted what its members joined right after it, so the
work grows with the number of joins and not with its square.  Where few followed
a group, its counts say little; they are therefore joined with the general
share of recent joins, as if PRIOR more had followed.  Recent joins count more
than old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.calendar import epoch_seconds
from vaultline.operators.ranking import global_row_number
from vaultline.session import materialize

#: Days after which a join counts half.
HALF_LIFE = 15
#: How many joins the general share is worth beside those that followed a group.
PRIOR = 1000


def known_joins(log: DataFrame, until: str) -> DataFrame:
    """The first 'add' of each user and group before ``until``, and its weight."""
    end = F.lit(until).cast("timestamp_ntz")
    adds = log.where((F.col("event") == "add") & (F.col("datetime") < end) & F.col("user_id").isNotNull() & F.col("group_id").isNotNull())
    joins = adds.groupBy("user_id", "group_id").agg(F.min("datetime").alias("at"))
    days = (epoch_seconds(end) - epoch_seconds("at")) / 86_400
    return joins.withColumn("weight", F.pow(F.lit(0.5), days / HALF_LIFE))


def recommend_groups(log: DataFrame, until: str, n: int = 10) -> DataFrame:
    """For every user who joined before ``until``, the ``n`` likeliest next groups: user_id, rank and group_id.

    Only groups with a join are suggested, and none that the user has joined.
    """
    joins = materialize(known_joins(log, until), "known-joins")
    groups = joins.groupBy("group_id").agg(F.sum("weight").alias("weight"))
    groups = materialize(global_row_number(groups, [F.desc("weight"), F.asc("group_id")]), "popular-groups")
    n_groups, total = groups.agg(F.count(F.lit(1)), F.sum("weight")).first()
    if not n_groups:
        return joins.select("user_id", F.lit(1).cast("long").alias("rank"), "group_id")
    share = F.col("weight") / (total or 1.0)
    # A user's list must reach so far that n groups are left without those joined already.
    reach = F.least(F.col("joined") + n, F.lit(n_groups))

    steps = joins.select("group_id", F.lead(F.struct("group_id", "weight")).over(Window.partitionBy("user_id").orderBy("at", "group_id")).alias("next"))
    followed = steps.where("next IS NOT NULL").groupBy(F.col("group_id").alias("last"), F.col("next.group_id").alias("group_id")).agg(F.sum("next.weight").alias("followers"))
    users = joins.groupBy("user_id").agg(F.max(F.struct("at", "group_id")).alias("latest"), F.count(F.lit(1)).alias("joined"))
    users = users.select("user_id", F.col("latest.group_id").alias("last"), reach.alias("reach"))

    # The best groups after each group: those that followed it, and as many popular ones as its users need.
    needed = users.groupBy("last").agg(F.max("reach").alias("reach"))
    popular = needed.select("last", F.explode(F.sequence(F.lit(1).cast("long"), "reach")).alias("rank")).join(groups.select("rank", "group_id"), "rank")
    both = popular.select("last", "group_id", F.lit(0.0).alias("followers")).unionByName(followed.join(needed.select("last"), "last", "left_semi"))
    both = both.groupBy("last", "group_id").agg(F.sum("followers").alias("followers")).join(groups.select("group_id", share.alias("share")), "group_id")
    place = F.row_number().over(Window.partitionBy("last").orderBy(F.desc(F.col("followers") + PRIOR * F.col("share")), "group_id"))
    listed = both.select("last", "group_id", place.cast("long").alias("place")).join(needed, "last").where("place <= reach")

    places = users.select("user_id", "last", F.explode(F.sequence(F.lit(1).cast("long"), "reach")).alias("place"))
    suggested = places.join(listed.select("last", "place", "group_id"), ["last", "place"]).join(joins.select("user_id", "group_id"), ["user_id", "group_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place")).cast("long")
    return suggested.select("user_id", rank.alias("rank"), "group_id").where(F.col("rank") <= n)


def held_out_share(log: DataFrame, suggested: DataFrame, until: str) -> tuple[int, float]:
    """How many first joins from ``until`` on could be foreseen, and the share of them that was suggested.

    Joins of users or groups without a join before ``until`` can't be foreseen.
    """
    first = log.where("event = 'add'").groupBy("user_id", "group_id").agg(F.min("datetime").alias("at"))
    known = known_joins(log, until)
    later = first.where(F.col("at") >= F.lit(until).cast("timestamp_ntz")).join(known.select("user_id").distinct(), "user_id", "left_semi")
    later = later.join(known.select("group_id").distinct(), "group_id", "left_semi")
    hits = later.join(suggested.select("user_id", "group_id", F.lit(1).alias("hit")), ["user_id", "group_id"], "left")
    count, share = hits.agg(F.count(F.lit(1)), F.count("hit") / F.count(F.lit(1))).first()
    return count, share or 0.0
