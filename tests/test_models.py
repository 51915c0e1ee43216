"""Propensity models: held-out accuracy on rows with a planted signal, calibration on the log."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

from pyspark.sql import functions as F

from vaultline.jobs import models as jobs
from vaultline.plans import models
from vaultline.sources.tables import Vault


def test_churn_model_learns_planted_signal(spark):
    # Made-up membership log for the test: invited joins are left a day later, others never.
    rng = random.Random(3)
    rows = []
    start = dt.datetime(2021, 1, 1)
    for i in range(4000):
        g, u = rng.randint(1, 40), 10_000 + i
        t = start + dt.timedelta(hours=rng.randint(0, 24 * 300))
        invited = rng.random() < 0.5
        rows.append((g, u, u + 1 if invited else None, "add", t))
        if invited:
            rows.append((g, u, None, "leave", t + dt.timedelta(days=1)))
    log = spark.createDataFrame(rows, "group_id bigint, user_id bigint, user_id_from bigint, event string, datetime timestamp_ntz")
    scored = models.churn_propensity(log)
    assert scored.holdout_auc > 0.95
    held = scored.predictions.where(F.col("split") == "holdout")
    assert held.count() > 500


def test_author_model_is_calibrated_on_holdout(spark, sf001):
    out = jobs.author_propensity_model(spark, sf001)
    held = out.where(F.col("split") == "holdout").agg(F.avg("label").alias("rate"), F.avg("p_author").alias("p")).first()
    assert abs(held.rate - held.p) < 0.05
    assert out.where((F.col("p_author") < 0) | (F.col("p_author") > 1)).isEmpty()
    assert out.count() == out.select("hk_group_id", "hk_user_id").distinct().count()


def test_features_do_not_change_with_later_events(spark, sf001):
    vault = Vault.from_dir(spark, sf001)
    middle = vault.group_log.agg(F.expr("percentile_approx(cast(datetime AS timestamp), 0.5)")).first()[0]
    cut = F.lit(middle.isoformat()).cast("timestamp_ntz")
    past = replace(vault, group_log=vault.group_log.where(F.col("datetime") < cut), h_dialogs=vault.h_dialogs.where(F.col("message_ts") < cut))
    for make, at, features in (
        (models.author_examples, "first_add", models.AUTHOR_FEATURES),
        (lambda v: models.churn_examples(v.group_log), "datetime", models.CHURN_FEATURES),
    ):
        then, now = (make(v).where(F.col(at) < cut).select(at, *features) for v in (past, vault))
        assert not then.isEmpty()
        assert then.exceptAll(now).isEmpty() and now.exceptAll(then).isEmpty()
