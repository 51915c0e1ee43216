"""Streaming jobs over the staged log and the bucket.

Each function starts a query and returns it; ``run_to_end`` drives a query
over everything available and waits, which is how the batch-style entry
points use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.functions.arithmetic import ratio
from vaultline.operators.ranking import oldest_groups
from vaultline.plans import reports, staging
from vaultline.functions.audit import DEFAULT_LOAD_SRC
from vaultline.operators.quality import missing_hub_keys
from vaultline.operators.vault_joins import LINK_KEY, hub_lookup, link_key
from vaultline.sources.csv_objects import read_records, relative_key
from vaultline.sources.tables import Vault
from vaultline.streaming.sinks import BatchDataset

LOG_COLUMNS = ["group_id", "user_id", "user_id_from", "event", "datetime"]
LOG_SCHEMA = "group_id BIGINT, user_id BIGINT, user_id_from BIGINT, event STRING, datetime TIMESTAMP_NTZ"


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _writer(stream: DataFrame, checkpoint: str, available_now: bool, interval: str | None):
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval or "0 seconds")


def dedup_events(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct event once, however late or out of order it arrives.

    A batch keeps the events that no earlier batch has written.  Only written
    files whose times overlap the batch's are read for that, so the cost of a
    batch follows the span of its events and not the length of the stream.
    """
    events = BatchDataset(stream.sparkSession, root, "events", LOG_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("datetime"), F.max("datetime")).first()
        written = events.rows().where(F.col("datetime").isNull() | F.col("datetime").between(F.lit(first), F.lit(last)))
        same = [batch[c].eqNullSafe(written[c]) for c in LOG_COLUMNS]
        events.write(batch.select(*LOG_COLUMNS).distinct().join(written, same, "left_anti"), batch_id)

    return _writer(stream, checkpoint, available_now, None).foreachBatch(write).start()


def deduplicated_events(spark: SparkSession, root: str) -> DataFrame:
    return BatchDataset(spark, root, "events", LOG_SCHEMA).rows().select(*LOG_COLUMNS)


def daily_joins(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of ``'add'`` rows per group and day, however late they arrive.

    Every micro-batch appends its own counts; readers add them up.
    """
    counts = BatchDataset(stream.sparkSession, root, "daily_joins", DAILY_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("datetime").alias("event_date")
        counts.write(batch.groupBy("group_id", day).agg(F.count(F.lit(1)).alias("n_add")), batch_id)

    return _writer(stream.where(F.col("event") == "add"), checkpoint, available_now, None).foreachBatch(write).start()


DAILY_SCHEMA = "group_id BIGINT, event_date DATE, n_add BIGINT"


def daily_join_counts(spark: SparkSession, root: str) -> DataFrame:
    changes = BatchDataset(spark, root, "daily_joins", DAILY_SCHEMA).rows()
    return changes.groupBy("group_id", "event_date").agg(F.sum("n_add").alias("n_add"))


def vault_load(stream: DataFrame, h_users: DataFrame, h_groups: DataFrame, root: str,
               available_now: bool = True) -> list[StreamingQuery]:
    """Keep link and satellite current as staged events stream in.

    Three queries over the same stream, each with its own checkpoint and an
    exactly-once Parquet sink below ``root``: the satellite gets every
    resolved row, ``unresolved`` every row whose user or group has no hub
    row, and the link the first row of each (hk_user_id, hk_group_id) pair,
    deduplicated in the state store.  A pair's link row carries the time of
    the micro-batch that first brought it.  The pair state is as large as the
    link itself and lives in the checkpointed state store, not in memory of
    one task.
    """
    root = root.rstrip("/")
    resolved = hub_lookup(stream, h_users, h_groups)
    ok = F.col("hk_user_id").isNotNull() & F.col("hk_group_id").isNotNull()
    sat = resolved.where(ok).select(
        link_key().alias(LINK_KEY), "user_id_from", "event", F.col("datetime").alias("event_dt"),
        F.localtimestamp().alias("load_dt"), F.lit(DEFAULT_LOAD_SRC).alias("load_src"),
    )
    bad = missing_hub_keys(resolved)
    link = resolved.where(ok).select("hk_user_id", "hk_group_id").dropDuplicates().select(
        link_key().alias(LINK_KEY), "hk_user_id", "hk_group_id",
        F.localtimestamp().alias("load_dt"), F.lit(DEFAULT_LOAD_SRC).alias("load_src"),
    )
    started = []
    for name, rows in (("satellite", sat), ("unresolved", bad), ("link", link)):
        writer = _writer(rows, f"{root}/_checkpoints/{name}", available_now, None).format("parquet")
        started.append(writer.start(f"{root}/{name}"))
    return started


def run_all_to_end(started: list[StreamingQuery]) -> None:
    for q in started:
        run_to_end(q)


def vault_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows a streaming vault load committed to ``name`` (link, satellite or unresolved)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


REPORT_SCHEMA = "hk_group_id BIGINT, cnt_added_users BIGINT, cnt_users_in_group_with_messages BIGINT, group_conversion DOUBLE"


def group_conversion(stream: DataFrame, vault: Vault, root: str, checkpoint: str, n: int = 10,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the conversion report of the ``n`` oldest groups current as events arrive.

    The stream keeps one state entry per distinct (cohort group, hub user)
    joiner pair, so each micro-batch carries only pairs never seen before.
    Their counts are added to the previous batch's totals (at most ``n``
    rows) and joined to the authors of the cohort's groups, which do not
    change while the log streams; each batch's report is stored once.
    """
    cohort = oldest_groups(vault.h_groups, n).select("group_id", "hk_group_id").checkpoint(eager=True)
    authors = reports.author_counts(vault, cohort).checkpoint(eager=True)
    snapshots = BatchDataset(stream.sparkSession, root, "report", REPORT_SCHEMA)
    users = vault.h_users.select("user_id", "hk_user_id")
    pairs = (
        stream.where(F.col("event") == "add")
        .join(F.broadcast(cohort), "group_id")
        .join(users, "user_id")
        .select("hk_group_id", "hk_user_id")
        .dropDuplicates()
    )

    def update(new_pairs: DataFrame, batch_id: int) -> None:
        earlier = snapshots.rows().where(F.col("batch_id") < batch_id)
        last = earlier.agg(F.max("batch_id")).first()[0]
        before = earlier.where(F.col("batch_id") == last).select("hk_group_id", "cnt_added_users")
        added = new_pairs.groupBy("hk_group_id").agg(F.count(F.lit(1)).alias("_new"))
        totals = before.join(added, "hk_group_id", "full").select(
            "hk_group_id", (F.coalesce("cnt_added_users", F.lit(0)) + F.coalesce("_new", F.lit(0))).alias("cnt_added_users")
        )
        report = totals.join(authors, "hk_group_id", "left").select(
            "hk_group_id", "cnt_added_users", "cnt_users_in_group_with_messages",
            ratio("cnt_users_in_group_with_messages", "cnt_added_users").alias("group_conversion"),
        )
        snapshots.write(report, batch_id)

    return _writer(pairs, checkpoint, available_now, None).foreachBatch(update).start()


def latest_report(spark: SparkSession, root: str) -> DataFrame:
    """The report of the latest committed micro-batch, in report order."""
    snaps = BatchDataset(spark, root, "report", REPORT_SCHEMA).rows()
    last = snaps.agg(F.max("batch_id")).first()[0]
    rows = snaps.where(F.col("batch_id") == last).drop("batch_id", "attempt")
    return rows.orderBy(F.desc_nulls_last("group_conversion"), F.asc("hk_group_id"))


STAGED_SCHEMA = "group_id BIGINT, user_id BIGINT, user_id_from BIGINT, event STRING, datetime TIMESTAMP_NTZ"
REJECT_SCHEMA = "object_key STRING, line_no BIGINT, reason STRING"


def stage_objects(lines: DataFrame, landing: str, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each landing object's accepted lines to staging once; rejected lines go aside."""
    spark = lines.sparkSession
    staged = BatchDataset(spark, root, "staging", STAGED_SCHEMA)
    rejects = BatchDataset(spark, root, "rejects", REJECT_SCHEMA)

    def stage(batch: DataFrame, batch_id: int) -> None:
        bound = read_records(batch, staging.LOG_FIELDS)
        raw = bound.select(relative_key(F.col("path"), landing).alias("object_key"), F.col("record_no").alias("line_no"), *staging.LOG_FIELDS)
        typed = staging.type_lines(raw).persist()
        rejects.write(staging.rejected(typed), batch_id)
        staged.write(staging.accepted(typed), batch_id)
        typed.unpersist()

    return _writer(lines, checkpoint, available_now, None).foreachBatch(stage).start()


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    return BatchDataset(spark, root, "staging", STAGED_SCHEMA).rows().drop("batch_id", "attempt")
