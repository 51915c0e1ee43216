"""CSV objects of any shape; the records are made up for the test."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from vaultline.functions.parsing import parse_datetime
from vaultline.operators.ranking import global_row_number
from vaultline.sources import csv_objects


def read(spark, folder, keys, names):
    return sorted(tuple(r) for r in csv_objects.ingest_objects(spark, str(folder), keys, names).collect())


def test_wide_headers_and_surplus_fields(spark, tmp_path):
    wide = ",".join(["x", "y", *(f"c{i}" for i in range(300))])
    (tmp_path / "a.csv").write_text(f'{wide}\n1,"b,c"{",z" * 320}\n3\n')
    (tmp_path / "b.csv").write_text("y,x\n7,8" + ",9" * 10)
    assert read(spark, tmp_path, ["a.csv", "b.csv"], ["x", "y"]) == [("a.csv", 1, "1", "b,c"), ("a.csv", 2, "3", None), ("b.csv", 1, "8", "7")]


@pytest.mark.parametrize("sent", [csv_objects.MOST_SENT, 0])
def test_quoted_line_breaks_across_splits(spark, tmp_path, monkeypatch, sent):
    """Every border between splits falls into another record, some records are longer than a split."""
    monkeypatch.setattr(csv_objects, "MOST_SENT", sent)
    rng, expected = random.Random(3), []
    for name in ("a.csv", "b.csv", "c.csv"):
        rows = []
        for i in range(400):
            text = "".join(rng.choices(["word ", "\n", '"', ",", "é", "\n\n", "x" * 30], k=rng.choice([0, 1, 5, 20, 200])))
            rows.append((str(i), text))
        out = io.StringIO()
        order = [1, 0] if name == "b.csv" else [0, 1]
        writer = csv.writer(out, lineterminator="\r\n" if name == "c.csv" else "\n")
        writer.writerow([("id", "text")[i] for i in order])
        writer.writerows([r[i] for i in order] for r in rows)
        (tmp_path / name).write_text(out.getvalue(), encoding="utf-8", newline="")
        expected += [(name, i + 1, key, text or None) for i, (key, text) in enumerate(rows)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    try:
        assert read(spark, tmp_path, ["a.csv", "b.csv", "c.csv"], ["id", "text"]) == sorted(expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_keys_are_no_patterns(spark, tmp_path):
    names = ["x[12].csv", "x1.csv", "x*.csv", "x?.csv", "{x1,y}.csv", "a b+c%20.csv"]
    for name in names:
        (tmp_path / name).write_text(f"v\nfrom {name.replace(',', ' ')}\n")
    for name in names:
        assert read(spark, tmp_path, [name], ["v"]) == [(name, 1, f"from {name.replace(',', ' ')}")]
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read(spark, tmp_path, ["x[1].csv"], ["v"])


def test_empty_object_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("v\n1\n")
    (tmp_path / "none.csv").write_text("")
    with pytest.raises(ValueError, match="lack a header column"):
        read(spark, tmp_path, ["a.csv", "none.csv"], ["v"])


def test_times_end_where_they_end(spark):
    texts = ["2022-07-13 01:02:03", "2022-07-13 01:02:03\n", "2022-07-13 01:02:03.5", "2022-07-13 01:02:03 ", "2022-02-30 01:02:03"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_datetime("t")[1].alias("valid")).collect()
    assert [r["t"] for r in rows if r["valid"]] == [texts[0], texts[2]]


def test_row_numbers_with_a_column_outside_the_order(spark):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(1_000_000).select(F.xxhash64("id").alias("key"), F.col("id").alias("other"))
        ranked = global_row_number(rows, [F.asc("key")])
        assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (1_000_000, 1, 1_000_000)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
