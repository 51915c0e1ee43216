"""Message loads on records made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from vaultline.plans import messages
from vaultline.plans.messages import MessageVault

DT = "2022-07-20 00:00:00"
T = "2022-07-13 10:00:00"
RECORDS = [
    ("b", 1, "1", "2022-07-14 00:00:00", "7", "3.0"),  # a later object's edit
    ("a", 1, "1", T, "7", "3.0"),
    ("a", 2, "2", T, "", None),
    ("a", 3, "3", T, "99", "98"),
    ("a", 4, "4", T, "7", "3"),  # known already
    ("a", 5, None, T, "7", "3"),
    ("a", 6, "6", "2022-02-30 10:00:00", "7", "3"),
    ("a", 7, "7", T, "deleted", "3"),
    ("a", 8, "8", T, "7", "3.5"),
]


@pytest.fixture()
def hubs(spark):
    sent = dt.datetime(2022, 7, 1)
    return (
        spark.createDataFrame([(40, 4, sent)], "hk_message_id long, message_id long, message_ts timestamp_ntz"),
        spark.createDataFrame([(71, 7), (70, 7), (1, None)], "hk_user_id long, user_id long"),
        spark.createDataFrame([(30, 3)], "hk_group_id long, group_id long"),
    )


def records(spark, rows=RECORDS):
    return spark.createDataFrame(rows, "object_key string, record_no long, message_id string, message_ts string, user_id string, group_id string")


def sizes(vault):
    return [t.count() for t in (vault.hub(), vault.group_link(), vault.author_link(), vault.unknown(), vault.rejected())]


def test_load_and_rerun(spark, hubs, scratch):
    vault = MessageVault(spark, scratch)
    at = dt.datetime(2022, 7, 13, 10)
    assert sorted(map(tuple, vault.load(records(spark), *hubs, DT).collect())) == [(1, at, 70, 30), (2, at, None, None), (3, at, None, None)]
    assert sizes(vault) == [3, 1, 1, 1, 4]
    assert sorted((r.record_no, r.reason) for r in vault.rejected().collect()) == [(5, "message_id"), (6, "message_ts"), (7, "user_id"), (8, "group_id")]
    assert vault.unknown().select("message_id", "new_user", "new_group").first() == (3, True, True)
    assert vault.load(records(spark), *hubs, DT).isEmpty() and sizes(vault) == [3, 1, 1, 1, 4]


def test_a_stopped_load_has_no_effect(spark, hubs, scratch, monkeypatch):
    vault = MessageVault(spark, scratch)
    keep = MessageVault._append

    def stops(self, name, rows, attempt):
        if name == "author_link":
            raise RuntimeError("stopped")
        keep(self, name, rows, attempt)

    monkeypatch.setattr(messages.MessageVault, "_append", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        vault.load(records(spark), *hubs, DT)
    monkeypatch.undo()
    assert sizes(vault) == [0] * 5
    assert vault.load(records(spark), *hubs, DT).count() == 3 and sizes(vault) == [3, 1, 1, 1, 4]
