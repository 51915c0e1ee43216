"""How joiners of a group go on to write in it: timing, strict conversion, join types.

A joiner's ``first_add`` is the earliest ``'add'`` of the user in the group.
A message counts for a joiner when it was posted in the group (group-message
link), written by the joiner (user-message link) and sent (message hub time)
at or after ``first_add``.  Joins between joiners and messages are on the
(group, user) pair, so each joiner meets only its own messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.arithmetic import ratio
from vaultline.functions.calendar import epoch_seconds
from vaultline.operators.ranking import global_row_number, oldest_groups
from vaultline.operators.vault_joins import user_keys
from vaultline.plans.reports import joiner_pairs, message_authors
from vaultline.sources.tables import Vault


def first_adds(vault: Vault, cohort: DataFrame) -> DataFrame:
    """(hk_group_id, hk_user_id, first_add, invited) of every joiner of the cohort's groups."""
    adds = vault.group_log.where(F.col("event") == "add").join(
        F.broadcast(cohort.select("group_id", "hk_group_id")), "group_id"
    )
    per_pair = adds.groupBy("hk_group_id", "user_id").agg(
        F.min("datetime").alias("first_add"), F.max(F.col("user_id_from").isNotNull()).alias("invited")
    )
    return per_pair.join(user_keys(vault.h_users), "user_id").select("hk_group_id", "hk_user_id", "first_add", "invited")


def authored_messages(vault: Vault, cohort: DataFrame) -> DataFrame:
    """(hk_group_id, hk_user_id, message_ts) of authored messages in the cohort's groups."""
    msgs = message_authors(vault, cohort).where(F.col("hk_user_id").isNotNull())
    times = vault.h_dialogs.select("hk_message_id", "message_ts")
    return msgs.join(times, "hk_message_id").select("hk_group_id", "hk_user_id", "message_ts")


def first_message_delays(vault: Vault, n: int = 10) -> DataFrame:
    """Per writing joiner of the ``n`` oldest groups: whole seconds from first add to first message after it."""
    cohort = oldest_groups(vault.h_groups, n)
    joiners = first_adds(vault, cohort)
    msgs = authored_messages(vault, cohort)
    after = joiners.join(msgs, ["hk_group_id", "hk_user_id"]).where(F.col("message_ts") >= F.col("first_add"))
    first = after.groupBy("hk_group_id", "hk_user_id", "first_add").agg(F.min("message_ts").alias("first_msg"))
    return first.withColumn("delay", epoch_seconds("first_msg") - epoch_seconds("first_add"))


def time_to_first_message(vault: Vault, n: int = 10) -> DataFrame:
    """Per cohort group: writers, lower median delay and maximum delay, in seconds.

    The lower median is the ceil(n/2)-th smallest delay.  It is found without
    collecting a group's delays in one task: delays are numbered in one
    global (group, delay) order, and each group's median is the row at its
    first position plus ceil(n/2) - 1.
    """
    delays = first_message_delays(vault, n).select("hk_group_id", "delay", "hk_user_id")
    numbered = global_row_number(delays, [F.asc("hk_group_id"), F.asc("delay"), F.asc("hk_user_id")], "_pos")
    stats = numbered.groupBy("hk_group_id").agg(
        F.count(F.lit(1)).alias("n_writers"), F.max("delay").alias("max_seconds"), F.min("_pos").alias("_start")
    )
    target = stats.withColumn("_pos", F.col("_start") + F.ceil(F.col("n_writers") / 2) - 1)
    median = numbered.join(target, ["hk_group_id", "_pos"]).select(
        "hk_group_id", "n_writers", F.col("delay").alias("median_seconds"), "max_seconds"
    )
    return median.select("hk_group_id", "n_writers", F.col("median_seconds").cast("long"), F.col("max_seconds").cast("long"))


def strict_first_message_conversion(vault: Vault, n: int = 10) -> DataFrame:
    """Share of each cohort group's joiners who wrote in it at or after their first add."""
    cohort = oldest_groups(vault.h_groups, n)
    joiners = first_adds(vault, cohort)
    msgs = authored_messages(vault, cohort)
    converted = (
        joiners.join(msgs, ["hk_group_id", "hk_user_id"])
        .where(F.col("message_ts") >= F.col("first_add"))
        .select("hk_group_id", "hk_user_id")
        .distinct()
        .withColumn("_converted", F.lit(1))
    )
    flagged = joiners.join(converted, ["hk_group_id", "hk_user_id"], "left")
    per_group = flagged.groupBy("hk_group_id").agg(
        F.count(F.lit(1)).alias("cnt_added_users"), F.count("_converted").alias("cnt_converted")
    )
    return per_group.withColumn("strict_conversion", ratio("cnt_converted", "cnt_added_users")).orderBy(
        F.desc("strict_conversion"), F.asc("hk_group_id")
    )


def author_without_join(vault: Vault, n: int = 10) -> DataFrame:
    """Per cohort group with messages: distinct authors and those who never added themselves."""
    cohort = oldest_groups(vault.h_groups, n)
    msgs = message_authors(vault, cohort)
    groups = msgs.select("hk_group_id").distinct()
    authors = msgs.where(F.col("hk_user_id").isNotNull()).select("hk_group_id", "hk_user_id").distinct()
    joined = joiner_pairs(vault, cohort).withColumn("_joined", F.lit(1))
    flagged = authors.join(joined, ["hk_group_id", "hk_user_id"], "left")
    counts = flagged.groupBy("hk_group_id").agg(
        F.count(F.lit(1)).alias("n_authors"), F.count_if(F.col("_joined").isNull()).alias("n_never_joined")
    )
    return groups.join(counts, "hk_group_id", "left").select(
        "hk_group_id",
        F.coalesce("n_authors", F.lit(0)).alias("n_authors"),
        F.coalesce("n_never_joined", F.lit(0)).alias("n_never_joined"),
    )


def invited_vs_self_conversion(vault: Vault, n: int = 10) -> DataFrame:
    """Conversion of invited joiners and of self-joined ones, per cohort group."""
    cohort = oldest_groups(vault.h_groups, n)
    joiners = first_adds(vault, cohort).withColumn("join_type", F.when(F.col("invited"), "invited").otherwise("self"))
    authors = (
        message_authors(vault, cohort)
        .where(F.col("hk_user_id").isNotNull())
        .select("hk_group_id", "hk_user_id")
        .distinct()
        .withColumn("_author", F.lit(1))
    )
    flagged = joiners.join(authors, ["hk_group_id", "hk_user_id"], "left")
    per = flagged.groupBy("hk_group_id", "join_type").agg(
        F.count(F.lit(1)).alias("n_joiners"), F.count("_author").alias("n_authors")
    )
    return per.withColumn("conversion", ratio("n_authors", "n_joiners"))


def retention_after_join(log: DataFrame, horizons: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Share of a group's joiners still members ``d`` days after their first join.

    Membership comes from the replayed spans.  A joiner counts for horizon
    ``d`` only when first join + ``d`` days lies within the log (at or before
    its latest event), so recent joiners do not look like leavers.
    """
    from vaultline.operators.membership import membership_spans

    spans = membership_spans(log)
    end = log.agg(F.max("datetime")).first()[0]
    first = spans.groupBy("group_id", "user_id").agg(F.min("joined_at").alias("first_join"))
    flags = spans.join(first, ["group_id", "user_id"])
    cols = []
    for d in horizons:
        at = F.col("first_join") + F.expr(f"INTERVAL {d} DAYS")
        member = (F.col("joined_at") <= at) & (F.col("left_at").isNull() | (F.col("left_at") > at))
        cols += [F.max(member.cast("int")).alias(f"_m{d}"), F.max((at <= F.lit(end)).cast("int")).alias(f"_e{d}")]
    per_user = flags.groupBy("group_id", "user_id").agg(*cols)
    aggs = []
    for d in horizons:
        eligible = F.col(f"_e{d}") == 1
        aggs += [
            F.count_if(eligible).alias(f"n_eligible_{d}d"),
            F.try_divide(F.count_if(eligible & (F.col(f"_m{d}") == 1)).cast("double"), F.count_if(eligible).cast("double")).alias(f"retained_{d}d"),
        ]
    return per_user.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_joiners"), *aggs)


def inviter_conversion(vault: Vault) -> DataFrame:
    """Per inviter: distinct (group, user) invitations and how many invitees wrote in that group."""
    invited = (
        vault.group_log.where((F.col("event") == "add") & F.col("user_id_from").isNotNull())
        .select("user_id_from", "group_id", "user_id")
        .distinct()
        .join(user_keys(vault.h_users), "user_id")
        .join(vault.h_groups.select("group_id", "hk_group_id"), "group_id")
    )
    authors = (
        message_authors(vault).where(F.col("hk_user_id").isNotNull()).select("hk_group_id", "hk_user_id").distinct()
        .withColumn("_wrote", F.lit(1))
    )
    flagged = invited.join(authors, ["hk_group_id", "hk_user_id"], "left")
    per = flagged.groupBy("user_id_from").agg(
        F.count(F.lit(1)).alias("n_invitations"), F.count("_wrote").alias("n_wrote")
    )
    return per.withColumn("conversion", ratio("n_wrote", "n_invitations"))
