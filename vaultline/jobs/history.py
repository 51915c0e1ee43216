"""Jobs that mend or restart what is stored: recovered history, late hub rows, empty tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.jobs.loads import HUB_LOAD_DT
from vaultline.jobs.quality import TYPED_LINES_SQL, typed_lines
from vaultline.jobs.vault import VAULT_LOAD_DT
from vaultline.plans import vault_load
from vaultline.plans.backfill import DailyLog
from vaultline.plans.corrections import CorrectedJoiners, corrections
from vaultline.plans.hubs import HubTable
from vaultline.plans.incremental import IncrementalVault
from vaultline.plans.storage import Warehouse
from vaultline.session import materialize, new_workspace
from vaultline.sources.tables import Vault, read_table

DECLARED = {
    "group_log": "group_id BIGINT, user_id BIGINT, user_id_from BIGINT, event VARCHAR(10), datetime TIMESTAMP_NTZ",
    "l_user_group_activity": "hk_l_user_group_activity BIGINT, hk_user_id BIGINT, hk_group_id BIGINT, load_dt TIMESTAMP_NTZ, load_src VARCHAR(20)",
    "s_auth_history": "hk_l_user_group_activity BIGINT, user_id_from BIGINT, event VARCHAR(10), event_dt TIMESTAMP_NTZ, load_dt TIMESTAMP_NTZ, load_src VARCHAR(20)",
}

LOG_BACKFILL_SQL = """
WITH fresh AS (
    SELECT DISTINCT group_id, user_id, user_id_from, event, datetime FROM group_log_archive a
    WHERE NOT EXISTS (
        SELECT 1 FROM group_log l
        WHERE l.group_id IS NOT DISTINCT FROM a.group_id AND l.user_id IS NOT DISTINCT FROM a.user_id
          AND l.user_id_from IS NOT DISTINCT FROM a.user_id_from AND l.event IS NOT DISTINCT FROM a.event
          AND l.datetime IS NOT DISTINCT FROM a.datetime)),
added AS (SELECT datetime::DATE AS event_date, count(*) AS n_added FROM fresh GROUP BY 1),
held AS (SELECT datetime::DATE AS event_date, count(*) AS n FROM group_log GROUP BY 1)
SELECT event_date, coalesce(n, 0) AS n_before, n_added, coalesce(n, 0) + n_added AS n_after
FROM added LEFT JOIN held USING (event_date)"""

UNRESOLVED_REPLAY_SQL = f"""
WITH {TYPED_LINES_SQL}
SELECT t.user_id, t.group_id, any_value(u.user_id) IS NULL AS new_user, any_value(g.group_id) IS NULL AS new_group, count(*) AS n_events
FROM typed t LEFT JOIN h_users u ON t.user_id = u.user_id LEFT JOIN h_groups g ON t.group_id = g.group_id
WHERE t.bad_field IS NULL AND (u.user_id IS NULL OR g.group_id IS NULL)
GROUP BY t.user_id, t.group_id"""

CONVERSION_CORRECTIONS_SQL = """
WITH held AS (SELECT group_id, user_id, user_id_from, event, datetime, count(*) AS n FROM group_log GROUP BY ALL),
came AS (SELECT group_id, user_id, user_id_from, event, datetime, count(*) AS n FROM group_log_archive GROUP BY ALL),
corrected AS (
    SELECT coalesce(h.group_id, c.group_id) AS group_id, coalesce(h.user_id, c.user_id) AS user_id,
           coalesce(h.event, c.event) AS event, h.n IS NOT NULL AS was, h.n IS NULL OR h.n > coalesce(c.n, 0) AS stays
    FROM held h FULL JOIN came c
      ON h.group_id IS NOT DISTINCT FROM c.group_id AND h.user_id IS NOT DISTINCT FROM c.user_id
     AND h.user_id_from IS NOT DISTINCT FROM c.user_id_from AND h.event IS NOT DISTINCT FROM c.event
     AND h.datetime IS NOT DISTINCT FROM c.datetime),
pairs AS (
    SELECT hk_group_id, hk_user_id, bool_or(was) AS was, bool_or(stays) AS stays
    FROM corrected JOIN h_groups USING (group_id) JOIN h_users USING (user_id) WHERE event = 'add' GROUP BY ALL),
counts AS (
    SELECT hk_group_id, count(*) FILTER (stays AND NOT was) AS n_gained, count(*) FILTER (was AND NOT stays) AS n_lost,
           count(*) FILTER (was) AS joiners_before, count(*) FILTER (stays) AS joiners_after
    FROM pairs GROUP BY hk_group_id),
authors AS (
    SELECT hk_group_id, count(DISTINCT hk_user_id) AS n
    FROM l_groups_dialogs LEFT JOIN l_user_message USING (hk_message_id) GROUP BY hk_group_id)
SELECT c.*, n / nullif(joiners_before, 0)::DOUBLE AS conversion_before, n / nullif(joiners_after, 0)::DOUBLE AS conversion_after
FROM counts c LEFT JOIN authors USING (hk_group_id) WHERE n_gained + n_lost > 0"""


def conversion_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups whose joiners change when the archive corrects the log: rows the log holds are withdrawn, others added."""
    log = read_table(spark, data_dir, "group_log")
    joiners = CorrectedJoiners(spark, new_workspace(spark, "conversion_corrections"))
    joiners.apply("group_log", log.withColumn("copies", F.lit(1)), first=True)
    joiners.apply("archive", corrections(log, read_table(spark, data_dir, "group_log_archive")))
    return joiners.report(Vault.from_dir(spark, data_dir))


def log_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive into the stored log; returns the days that gained rows."""
    log = DailyLog(spark, new_workspace(spark, "log_backfill"))
    log.add(read_table(spark, data_dir, "group_log"))
    return log.backfill(read_table(spark, data_dir, "group_log_archive"))


def unresolved_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load file lines, then those of unknown users and groups once the hubs hold them.

    Returns the pairs that had to wait, what was missing, and their events.
    """
    root = new_workspace(spark, "unresolved_replay")
    h_users, h_groups = read_table(spark, data_dir, "h_users"), read_table(spark, data_dir, "h_groups")
    vault = IncrementalVault(spark, f"{root}/vault")
    vault.load("file_lines", typed_lines(spark, data_dir), h_users, h_groups, VAULT_LOAD_DT)
    waiting = vault.unresolved()
    # One row for each pair of user and group: the hubs are asked once for each.
    pairs = waiting.groupBy("user_id", "group_id").agg(F.count(F.lit(1)).alias("n_events"))
    known_user = h_users.select("user_id", F.lit(False).alias("new_user"))
    known_group = h_groups.select("group_id", F.lit(False).alias("new_group"))
    report = pairs.join(known_user, "user_id", "left").join(known_group, "group_id", "left").select(
        "user_id", "group_id", F.coalesce("new_user", F.lit(True)).alias("new_user"), F.coalesce("new_group", F.lit(True)).alias("new_group"), "n_events"
    )
    report = materialize(report, "waiting-pairs")

    users = HubTable(h_users, f"{root}/users", "user_id", "hk_user_id")
    groups = HubTable(h_groups, f"{root}/groups", "group_id", "hk_group_id")
    users.append_new(waiting, None, HUB_LOAD_DT)
    groups.append_new(waiting, vault_load.first_create(), HUB_LOAD_DT)
    vault.replay(users.rows(), groups.rows(), HUB_LOAD_DT)
    return report


def recreate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop loaded staging, link and satellite tables and create them empty, as declared."""
    v = Vault.from_dir(spark, data_dir)
    wh = Warehouse.fresh(spark, "recreate_table")
    stamp = vault_load.load_stamp(VAULT_LOAD_DT)
    wh.save("group_log", v.group_log)
    wh.save("l_user_group_activity", vault_load.link_rows(v.group_log, v.h_users, v.h_groups, stamp))
    wh.save("s_auth_history", vault_load.satellite_rows(v.group_log, v.h_users, v.h_groups, stamp))
    made = []
    for table, schema in DECLARED.items():
        dropped = wh.clear(table, schema)
        columns = spark.sql(f"DESCRIBE TABLE {wh.name(table)}").collect()
        held = wh.table(table).count()
        made += [(table, at, c.col_name, c.data_type, dropped, held) for at, c in enumerate(columns, 1)]
    return spark.createDataFrame(made, "table_name string, position long, column_name string, data_type string, n_dropped long, n_rows long")
