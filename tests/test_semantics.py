"""Conversion and typing rules pinned on small hand-built vaults and lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vaultline.functions import hash_key
from vaultline.plans import reports, staging, vault_load
from vaultline.sources.tables import Vault

D = dt.datetime
LOG = "group_id bigint, user_id bigint, user_id_from bigint, event string, datetime timestamp_ntz"

# A small made-up community: groups 10..50 registered on consecutive days,
# 60 ties with 50, 70 has no registration time.
EVENTS = [
    (10, 1, None, "create", D(2020, 1, 1)),
    (10, 2, None, "add", D(2020, 2, 1, 10)),
    (10, 2, None, "leave", D(2020, 2, 2, 10)),
    (10, 2, 1, "add", D(2020, 2, 3, 10)),
    (10, 3, 1, "add", D(2020, 2, 4, 10)),
    (10, 3, 1, "add", D(2020, 2, 4, 10)),
    (10, 3, None, "leave", D(2020, 2, 5, 10)),
    (20, 4, None, "add", D(2020, 2, 1, 10)),
    (30, 5, None, "create", D(2020, 1, 3)),
    (40, 1, None, "add", D(2020, 2, 1, 10)),
    (50, 2, None, "add", D(2020, 2, 1, 10)),
    (60, 3, None, "add", D(2020, 2, 1, 10)),
    (70, 4, None, "add", D(2020, 2, 1, 10)),
]
GROUPS = [(10, D(2020, 1, 1)), (20, D(2020, 1, 2)), (30, D(2020, 1, 3)), (40, D(2020, 1, 4)),
          (50, D(2020, 1, 5)), (60, D(2020, 1, 5)), (70, None)]
MESSAGES = [(100, 10, 2), (101, 10, 2), (102, 30, 5), (103, 40, 1), (104, 40, 6), (105, 50, None),
            (106, 60, 3), (107, None, 1)]


def _vault(spark) -> Vault:
    log = spark.createDataFrame(EVENTS, LOG)
    users = spark.createDataFrame([(u,) for u in range(1, 7)], "user_id bigint").select(
        hash_key("user_id").alias("hk_user_id"), "user_id", F.lit(None).cast("timestamp_ntz").alias("registration_dt")
    )
    groups = spark.createDataFrame(GROUPS, "group_id bigint, registration_dt timestamp_ntz").select(
        hash_key("group_id").alias("hk_group_id"), "group_id", "registration_dt"
    )
    msgs = spark.createDataFrame(MESSAGES, "message_id bigint, group_id bigint, user_id bigint")
    dialogs = msgs.select(hash_key("message_id").alias("hk_message_id"), "message_id",
                          F.lit("2020-03-01").cast("timestamp_ntz").alias("message_ts"))
    gd = msgs.where("group_id IS NOT NULL").select(hash_key("message_id").alias("hk_message_id"),
                                                   hash_key("group_id").alias("hk_group_id"))
    um = msgs.where("user_id IS NOT NULL").select(hash_key("user_id").alias("hk_user_id"),
                                                  hash_key("message_id").alias("hk_message_id"))
    return Vault(log, users, groups, dialogs, gd, um)


def test_conversion_edge_cases(spark):
    v = _vault(spark)
    key = {r.hk_group_id: r.group_id for r in v.h_groups.collect()}
    got = [(key[r.hk_group_id], r.cnt_added_users, r.cnt_users_in_group_with_messages, r.group_conversion)
           for r in reports.group_conversion(v, 5).collect()]
    assert got == [(40, 1, 2, 2.0), (10, 2, 1, 0.5), (50, 1, 0, 0.0), (20, 1, None, None)]


def test_cohort_breaks_ties_and_puts_undated_last(spark):
    from vaultline.operators.ranking import oldest_groups

    v = _vault(spark)
    assert [r.group_id for r in oldest_groups(v.h_groups, 7).collect()] == [10, 20, 30, 40, 50, 60, 70]


def test_link_deduplicates_and_satellite_keeps_repeats(spark):
    v = _vault(spark)
    link = vault_load.link_rows(v.group_log, v.h_users, v.h_groups, "2020-03-01 00:00:00")
    sat = vault_load.satellite_rows(v.group_log, v.h_users, v.h_groups, "2020-03-01 00:00:00")
    assert link.count() == 9
    assert sat.count() == 13
    assert sat.join(link.select("hk_l_user_group_activity"), "hk_l_user_group_activity", "left_anti").isEmpty()


def test_raw_field_typing(spark):
    # Made-up raw lines for the test, one odd field each.
    lines = [
        ("o", 1, "1", "2", "7", "add", "2022-07-13 00:00:00"),
        ("o", 2, " 1 ", "2.0", "7.0", "add", "2022-07-13 00:00:00.123456"),
        ("o", 3, "1", "2", "", "add", "2022-07-13 00:00:00"),
        ("o", 4, "1", "2", "NA", "leave", "2022-07-13 00:00:00"),
        ("o", 5, "1", "2", "9007199254740993", "add", "2022-07-13 00:00:00"),
        ("o", 6, "1", "2", "7.5", "add", "2022-07-13 00:00:00"),
        ("o", 7, "group_9", "2", None, "add", "2022-07-13 00:00:00"),
        ("o", 8, "1", None, None, "add", "2022-07-13 00:00:00"),
        ("o", 9, "1", "2", None, "invite_sent", "2022-07-13 00:00:00"),
        ("o", 10, "1", "2", None, "add", "2022-02-30 00:00:00"),
        ("o", 11, "1", "2", None, "add", "14/07/2022 09:31"),
        ("o", 12, "1", "2", None, None, None),
        ("o", 13, "1", "2", "null", " ADD ", "2022-07-13 00:00:00"),
        ("o", 14, "99999999999999999999", "2", None, "add", "2022-07-13 00:00:00"),
    ]
    df = spark.createDataFrame(lines, "object_key string, line_no bigint, group_id string, user_id string, "
                                      "user_id_from string, event string, datetime string")
    got = {r.line_no: r for r in staging.type_lines(df).collect()}
    assert got[1].user_id_from == 7 and got[1].bad_field is None
    assert got[2].group_id == 1 and got[2].user_id == 2 and got[2].user_id_from == 7 and got[2].bad_field is None
    assert got[2].datetime == D(2022, 7, 13, 0, 0, 0, 123456)
    assert got[3].user_id_from is None and got[3].bad_field is None
    assert got[4].user_id_from is None and got[4].bad_field is None
    assert got[5].user_id_from == 9007199254740993
    assert got[6].bad_field == "user_id_from" and got[6].user_id_from is None
    assert got[7].bad_field == "group_id"
    assert got[8].bad_field == "user_id"
    assert got[9].bad_field == "event"
    assert got[10].bad_field == "datetime"
    assert got[11].bad_field == "datetime"
    assert got[12].bad_field == "event"
    assert got[13].bad_field is None and got[13].event == " ADD "
    assert got[14].bad_field == "group_id"
