"""Replaying membership: who belonged to which group, when, and for how long.

Events are ``add`` and ``create`` (joins) and ``leave``.  A user's membership
of a group is a sequence of spans: a span opens at a join when none is open and
closes at the next leave; joins while open and leaves while closed change
nothing.  Where a join and a leave share a time, the leave comes first.

Per-pair replays use windows partitioned by (group_id, user_id): a pair's
events are few even when its group or user is very active, so no task sees a
hot group whole.  Whole-group questions use aggregations, which Spark
pre-reduces on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.calendar import epoch_micros, epoch_seconds
from vaultline.operators.ranking import ranged_rows

JOIN_EVENTS = ("add", "create")
LEAVE = "leave"
PAIR = ["group_id", "user_id"]


def membership_events(log: DataFrame) -> DataFrame:
    """Distinct (group, user, datetime, is_leave) of exact add/create/leave rows."""
    rows = log.where(F.col("event").isin(*JOIN_EVENTS, LEAVE) & F.col("datetime").isNotNull())
    rows = rows.where(F.col("group_id").isNotNull() & F.col("user_id").isNotNull())
    return rows.select(*PAIR, "datetime", (F.col("event") == LEAVE).alias("is_leave")).distinct()


def members_as_of(log: DataFrame, as_of: str) -> DataFrame:
    """Members per group at ``as_of``: the pair's latest event (leave winning ties) is a join."""
    events = membership_events(log.where(F.col("datetime") <= F.lit(as_of).cast("timestamp_ntz")))
    last = events.groupBy(*PAIR).agg(F.max(F.struct("datetime", "is_leave")).alias("last"))
    members = last.where(~F.col("last.is_leave"))
    return members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_members"))


def membership_spans(log: DataFrame) -> DataFrame:
    """One row per span: group_id, user_id, joined_at, left_at (NULL while still open).

    The state after an event is the event's own kind, so a join opens a span
    exactly when the event before it is a leave or there is none, and the span
    closes at the first leave after it.

    Events are range-partitioned in (group, user, time) order, so a pair with
    a very large number of events is cut into slices on several partitions.
    Each (partition, pair) slice is replayed locally; only pairs cut by a
    partition boundary (at most two per partition, a bounded table) need the
    last event before their slice and the first leave after it, taken from
    the neighbouring slices.
    """
    events = membership_events(log)
    order = [F.asc("group_id"), F.asc("user_id"), F.asc("datetime"), F.desc("is_leave")]
    tagged = ranged_rows(events, order, "membership-events")

    slice_ = Window.partitionBy("_part", *PAIR).orderBy("_seq")
    local = tagged.withColumns(
        {
            "_prev_leave": F.lag("is_leave").over(slice_),
            "_next_leave": F.min(F.when(F.col("is_leave"), F.col("datetime"))).over(
                slice_.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )

    ends = tagged.groupBy("_part").agg(
        F.min(F.struct(*PAIR)).alias("_first"), F.max(F.struct(*PAIR)).alias("_last")
    )
    edge_pairs = ends.select("_part", "_first.*").unionByName(ends.select("_part", "_last.*")).distinct()
    edge_rows = tagged.join(F.broadcast(edge_pairs), ["_part", *PAIR], "left_semi")
    slices = edge_rows.groupBy("_part", *PAIR).agg(
        F.max_by("is_leave", "_seq").alias("_last_leave"),
        F.min(F.when(F.col("is_leave"), F.col("datetime"))).alias("_first_leave"),
    )
    across = Window.partitionBy(*PAIR).orderBy("_part")
    fixes = slices.select(
        "_part", *PAIR,
        F.lag("_last_leave").over(across).alias("_prev_slice_leave"),
        F.min("_first_leave").over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_later_leave"),
    )
    fixed = local.join(F.broadcast(fixes), ["_part", *PAIR], "left").select(
        *PAIR,
        "datetime",
        "is_leave",
        F.coalesce("_prev_leave", "_prev_slice_leave").alias("_prev"),
        F.coalesce("_next_leave", "_later_leave").alias("_next"),
    )
    opening = fixed.where(~F.col("is_leave") & (F.col("_prev").isNull() | F.col("_prev")))
    return opening.select(*PAIR, F.col("datetime").alias("joined_at"), F.col("_next").alias("left_at"))


def rejoin_counts(spans: DataFrame) -> DataFrame:
    """Per group: users with a span, and users with two or more spans."""
    per_user = spans.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_spans"))
    return per_user.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_members_ever"), F.count_if(F.col("_spans") >= 2).alias("n_rejoined")
    )


def churn_after_join(log: DataFrame, days: int = 30) -> DataFrame:
    """Share of (distinct) joins followed by the same user's leave within ``days`` days.

    A range frame over the pair's events counts leaves in (t, t + days].
    """
    rows = log.distinct().where(F.col("event").isin("add", LEAVE) & F.col("datetime").isNotNull())
    rows = rows.withColumns({"_t": epoch_micros("datetime"), "_leave": (F.col("event") == LEAVE).cast("int")})
    horizon = days * 86_400_000_000
    ahead = Window.partitionBy(*PAIR).orderBy("_t").rangeBetween(1, horizon)
    flagged = rows.withColumn("_leaves_ahead", F.sum("_leave").over(ahead))
    joins = flagged.where(F.col("event") == "add")
    per_group = joins.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_joins"),
        F.count_if(F.coalesce(F.col("_leaves_ahead"), F.lit(0)) > 0).alias("n_churned"),
    )
    return per_group.withColumn("churn_share", F.col("n_churned") / F.col("n_joins"))


def order_anomalies(log: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Distinct rows contradicting the membership story, with their kind.

    ``leave_without_join``: a leave with no add/create of the pair at or before
    it.  ``join_before_registration``: an add earlier than the group's
    registration time.
    """
    cols = log.columns
    rows = log.distinct()
    first_join = (
        rows.where(F.col("event").isin(*JOIN_EVENTS))
        .groupBy(*PAIR)
        .agg(F.min("datetime").alias("_first_join"))
    )
    leaves = rows.where(F.col("event") == LEAVE).join(first_join, PAIR, "left")
    orphan = leaves.where(F.col("_first_join").isNull() | (F.col("_first_join") > F.col("datetime")))
    orphan = orphan.select(*cols, F.lit("leave_without_join").alias("kind"))
    reg = h_groups.select("group_id", "registration_dt").where(F.col("registration_dt").isNotNull())
    early = rows.where(F.col("event") == "add").join(reg, "group_id").where(F.col("datetime") < F.col("registration_dt"))
    early = early.select(*cols, F.lit("join_before_registration").alias("kind"))
    return orphan.unionByName(early)


def duplicate_events(log: DataFrame) -> DataFrame:
    """Rows occurring more than once (NULL equal to NULL), with their number of copies."""
    counts = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return counts.where(F.col("n_copies") > 1)


def stored_positions(log: DataFrame) -> DataFrame:
    """Each row's 1-based position in storage order (file order, then row order within a file).

    Positions come from the Parquet scan's row index and per-file row counts
    (one small row per file), so no shuffle of the rows is needed.
    """
    rows = log.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_idx"))
    files = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    placed = rows.join(F.broadcast(offsets.select("_file", "_offset")), "_file")
    return placed.withColumn("row_number", (F.col("_offset") + F.col("_idx") + 1).cast("long")).drop(
        "_file", "_idx", "_offset"
    )


def late_rows(log: DataFrame, tolerance_seconds: int = 3600, chunk_rows: int = 1 << 20) -> DataFrame:
    """Rows stamped more than ``tolerance_seconds`` before the latest stamp stored ahead of them.

    A prefix maximum over the whole table in storage order, computed in
    chunks of ``chunk_rows``: each chunk's maximum (one row per chunk) gives
    the running maximum before the chunk, and a window inside the chunk
    finishes it.  No step puts the whole table in one partition.
    """
    cols = log.columns
    placed = stored_positions(log).withColumn("_chunk", F.floor((F.col("row_number") - 1) / chunk_rows))
    chunk_max = placed.groupBy("_chunk").agg(F.max("datetime").alias("_cmax"))
    before_chunk = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_max = chunk_max.withColumn("_before_chunk", F.max("_cmax").over(before_chunk))
    inside = Window.partitionBy("_chunk").orderBy("row_number").rowsBetween(Window.unboundedPreceding, -1)
    running = placed.withColumn("_before_in_chunk", F.max("datetime").over(inside))
    joined = running.join(chunk_max.select("_chunk", "_before_chunk"), "_chunk")
    latest = F.greatest("_before_chunk", "_before_in_chunk")
    lag = epoch_seconds(latest) - epoch_seconds("datetime")
    late = joined.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > tolerance_seconds)
    return late.select("row_number", *cols, "lag_seconds")
