"""Incremental and hub loads fed by newly staged file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.functions.keys import hash_key_sql
from vaultline.jobs.quality import TYPED_LINES_SQL, typed_lines
from vaultline.plans import staging, vault_load
from vaultline.plans.hubs import HubTable
from vaultline.plans.incremental import IncrementalVault
from vaultline.session import new_workspace
from vaultline.sources.tables import read_table

# Load times of the two loads: after the staged log, and after the newer file lines.
FIRST_LOAD_DT = "2022-07-13 00:00:00"
SECOND_LOAD_DT = "2022-07-20 00:00:00"
HUB_LOAD_DT = "2022-07-20 00:00:00"


def run_incremental(vault: IncrementalVault, spark: SparkSession, data_dir: str, stop_after=None) -> None:
    """Load the staged log, then the newer file lines, each exactly once."""
    h_users = read_table(spark, data_dir, "h_users")
    h_groups = read_table(spark, data_dir, "h_groups")
    log = read_table(spark, data_dir, "group_log")
    vault.load("staged_log", log, h_users, h_groups, FIRST_LOAD_DT, stop_after=stop_after)
    vault.load("file_lines", typed_lines(spark, data_dir), h_users, h_groups, SECOND_LOAD_DT, stop_after=stop_after)


def incremental_vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two loads into one vault, only new pairs added to the link; returns the final link."""
    vault = IncrementalVault(spark, new_workspace(spark, "incremental_vault_load"))
    run_incremental(vault, spark, data_dir)
    return vault.link()


def load_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """New group-hub rows for groups seen in the accepted file lines, appended to the hub."""
    hub = HubTable(read_table(spark, data_dir, "h_groups"), new_workspace(spark, "load_hub"), "group_id", "hk_group_id")
    return hub.append_new(staging.accepted(typed_lines(spark, data_dir)), vault_load.first_create(), HUB_LOAD_DT)


def load_user_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """New user-hub rows for users seen in the accepted file lines, appended to the hub."""
    hub = HubTable(read_table(spark, data_dir, "h_users"), new_workspace(spark, "load_user_hub"), "user_id", "hk_user_id")
    return hub.append_new(staging.accepted(typed_lines(spark, data_dir)), None, HUB_LOAD_DT)


def _hub_sql(hub: str, key: str, hk: str, registration: str) -> str:
    return f"""WITH {TYPED_LINES_SQL},
staged AS (SELECT * FROM typed WHERE bad_field IS NULL)
SELECT {hash_key_sql(key)} AS {hk}, {key}, {registration} AS registration_dt,
       TIMESTAMP '{HUB_LOAD_DT}' AS load_dt, 's3' AS load_src
FROM staged WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {hub} WHERE {key} IS NOT NULL)
GROUP BY {key}"""


LOAD_HUB_SQL = _hub_sql("h_groups", "group_id", "hk_group_id", "min(datetime) FILTER (WHERE event = 'create')")
LOAD_USER_HUB_SQL = _hub_sql("h_users", "user_id", "hk_user_id", "CAST(NULL AS TIMESTAMP)")

INCREMENTAL_VAULT_LOAD_SQL = f"""
WITH {TYPED_LINES_SQL},
rows AS (
    SELECT group_id, user_id, TIMESTAMP '{FIRST_LOAD_DT}' AS load_dt FROM group_log
    UNION ALL
    SELECT group_id, user_id, TIMESTAMP '{SECOND_LOAD_DT}' FROM typed WHERE bad_field IS NULL
),
pairs AS (
    SELECT u.hk_user_id, g.hk_group_id, min(r.load_dt) AS load_dt
    FROM rows r JOIN h_users u ON r.user_id = u.user_id JOIN h_groups g ON r.group_id = g.group_id
    GROUP BY 1, 2
)
SELECT {hash_key_sql('hk_user_id', 'hk_group_id')} AS hk_l_user_group_activity, hk_user_id, hk_group_id,
       load_dt, 's3' AS load_src
FROM pairs"""
