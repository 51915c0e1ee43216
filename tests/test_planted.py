"""Integrity checks find every planted violation and none on clean rows."""

from __future__ import annotations

import datetime as dt

import pytest

from vaultline.functions import hash_key
from vaultline.operators import quality
from vaultline.plans import vault_load

T = dt.datetime(2022, 7, 13)
LINK = "hk_l_user_group_activity bigint, hk_user_id bigint, hk_group_id bigint, load_dt timestamp_ntz, load_src string"
SAT = "hk_l_user_group_activity bigint, user_id_from bigint, event string, event_dt timestamp_ntz, load_dt timestamp_ntz, load_src string"


def test_link_checks(spark):
    clean = spark.createDataFrame([(1, 10, 20, T, "s3"), (2, 11, 20, T, "s3")], LINK)
    vault_load.check_link(clean)
    dup = clean.union(spark.createDataFrame([(1, 12, 21, T, "s3")], LINK))
    with pytest.raises(quality.IntegrityError, match="primary_key"):
        vault_load.check_link(dup)
    nulls = clean.union(spark.createDataFrame([(3, None, 21, T, "s3")], LINK))
    with pytest.raises(quality.IntegrityError, match="hk_user_id_not_null"):
        vault_load.check_link(nulls)
    wide = clean.union(spark.createDataFrame([(4, 1, 2, T, "x" * 21)], LINK))
    with pytest.raises(quality.IntegrityError, match="load_src_width"):
        vault_load.check_link(wide)


def test_satellite_checks(spark):
    link = spark.createDataFrame([(1, 10, 20, T, "s3")], LINK)
    ok = spark.createDataFrame([(1, None, "add", T, T, "s3"), (1, None, "add", T, T, "s3")], SAT)
    vault_load.check_satellite(ok, link)
    orphan = ok.union(spark.createDataFrame([(99, None, "add", T, T, "s3")], SAT))
    with pytest.raises(quality.IntegrityError, match="link_foreign_key"):
        vault_load.check_satellite(orphan, link)
    # Made-up over-long event for the test (11 characters).
    wide = ok.union(spark.createDataFrame([(1, None, "invite_sent", T, T, "s3")], SAT))
    with pytest.raises(quality.IntegrityError, match="event_width"):
        vault_load.check_satellite(wide, link)
    nokey = ok.union(spark.createDataFrame([(None, None, "add", T, T, "s3")], SAT))
    with pytest.raises(quality.IntegrityError, match="link_key_not_null"):
        vault_load.check_satellite(nokey, link)


def test_primary_key_and_collisions(spark):
    rows = spark.createDataFrame([(1, 10, 20), (1, 10, 20), (2, 11, 20), (None, 12, 20)], "k bigint, u bigint, g bigint")
    got = sorted((r.k, r.n_rows) for r in quality.check_primary_key(rows, "k").collect() if r.k is not None)
    assert got == [(1, 2)]
    assert quality.check_primary_key(rows, "k").where("k IS NULL").count() == 1
    planted = spark.createDataFrame([(7, 1, 2), (7, 3, 4), (8, 1, 2)], "hk bigint, a bigint, b bigint")
    out = [tuple(r) for r in quality.key_collisions(planted, "hk", ["a", "b"]).collect()]
    assert out == [(7, 2)]


def test_foreign_key_and_width(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "k bigint, fk bigint")
    parent = spark.createDataFrame([(10,)], "fk bigint")
    assert [r.k for r in quality.check_foreign_key(child, parent, "fk").collect()] == [3]
    # Made-up event text for the test: 11 code points, 'ä' counted once.
    text = spark.createDataFrame([("addäääääääx",), ("add",), (None,)], "event string")
    out = quality.check_max_length(text, {"event": 10}).collect()
    assert [(r.field, r.n_chars) for r in out] == [("event", 11)]


def test_hash_key_laws(spark):
    rows = spark.createDataFrame([(1, None), (None, 1), (1, 23), (12, 3), (1, 2), (1, 2)], "a bigint, b bigint")
    keys = [r.k for r in rows.select(hash_key("a", "b").alias("k")).collect()]
    assert keys[0] != keys[1] and keys[2] != keys[3] and keys[4] == keys[5]
    assert all(k is not None and k >= 0 for k in keys)
    text = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), ("\\N", None)], "x string, y string")
    tk = [r.k for r in text.select(hash_key("x", "y").alias("k")).collect()]
    assert len(set(tk)) == 3


def test_refused_publish_keeps_previous_table(spark):
    from vaultline.plans.storage import Warehouse

    wh = Warehouse.fresh(spark, "publish_test")
    good = spark.createDataFrame([(1, 10, 20, T, "s3")], LINK)
    wh.publish("link", good, LINK.replace(" bigint", " BIGINT"), vault_load.check_link)
    dup = spark.createDataFrame([(1, 10, 20, T, "s3"), (1, 11, 21, T, "s3")], LINK)
    with pytest.raises(quality.IntegrityError):
        wh.publish("link", dup, LINK, vault_load.check_link)
    assert [tuple(r) for r in wh.table("link").collect()] == [(1, 10, 20, T, "s3")]
    names = {t.name for t in spark.catalog.listTables(wh.database)}
    assert names == {"link"}
