"""Propensity models trained and scored with Spark ML.

Both models are logistic regressions over features computed with DataFrame
aggregations, trained on a repeatable hash split of the examples (80% train,
20% held out) and scored on every example.  Features hold only what was known
at the join; examples whose outcome is still open are scored but neither trained
nor measured on.  Training runs as distributed
gradient steps over the example DataFrame, so it scales with the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.calendar import epoch_seconds
from vaultline.operators.sketches import unit_hash
from vaultline.plans.reports import message_authors
from vaultline.sources.tables import Vault

HOLDOUT = 0.2
SPLIT_SEED = 7


@dataclass
class Scored:
    predictions: DataFrame
    holdout_auc: float


def _fit_and_score(examples: DataFrame, features: list[str], split_key: str, name: str) -> Scored:
    data = examples.withColumn("split", F.when(F.col("label").isNull(), "open").when(unit_hash(split_key, SPLIT_SEED) < HOLDOUT, "holdout").otherwise("train"))
    data = data.fillna(0.0, subset=features).cache()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )
    model = pipeline.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).withColumn(name, vector_to_array("probability")[1])
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label")
    held = scored.where(F.col("split") == "holdout")
    auc = evaluator.evaluate(held) if not held.isEmpty() else float("nan")
    return Scored(scored.drop("_raw", "_features", "rawPrediction", "probability", "prediction"), auc)


def author_examples(vault: Vault) -> DataFrame:
    """One example per (group, joiner): what was known at the first join, and whether the joiner writes there.

    Earlier joins and messages are those of earlier days, in any group.
    """
    adds = vault.group_log.where((F.col("event") == "add") & F.col("datetime").isNotNull())
    first = adds.groupBy("group_id", "user_id").agg(
        F.min("datetime").alias("first_add"),
        F.min(F.struct("datetime", F.col("user_id_from").isNull().alias("alone"))).alias("_first"),
    )
    hubs = vault.h_groups.select("group_id", "hk_group_id", F.col("registration_dt").alias("group_reg"))
    uh = vault.h_users.select("user_id", "hk_user_id", F.col("registration_dt").alias("user_reg"))
    joins = first.join(hubs, "group_id").join(uh, "user_id").withColumn("day", F.to_date("first_add"))
    written = vault.l_user_message.where(F.col("hk_user_id").isNotNull()).join(vault.h_dialogs.select("hk_message_id", "message_ts"), "hk_message_id")
    daily = (
        joins.select("hk_user_id", "day", F.lit(1).alias("joins"), F.lit(0).alias("messages"))
        .union(written.select("hk_user_id", F.to_date("message_ts"), F.lit(0), F.lit(1)))
        .groupBy("hk_user_id", "day").agg(F.sum("joins").alias("joins"), F.sum("messages").alias("messages"))
    )
    before = Window.partitionBy("hk_user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = daily.select("hk_user_id", "day", *[
        F.log1p(F.coalesce(F.sum(c).over(before), F.lit(0))).alias(f"log_earlier_{c}") for c in ("joins", "messages")
    ])
    authors = (
        message_authors(vault).where(F.col("hk_user_id").isNotNull()).select("hk_group_id", "hk_user_id").distinct()
        .withColumn("label", F.lit(1.0))
    )
    ex = joins.join(earlier, ["hk_user_id", "day"]).join(authors, ["hk_group_id", "hk_user_id"], "left")
    day = 86400.0
    return ex.select(
        "hk_group_id", "hk_user_id", "first_add", F.coalesce("label", F.lit(0.0)).alias("label"),
        (~F.col("_first.alone")).cast("double").alias("invited"), "log_earlier_joins", "log_earlier_messages",
        ((epoch_seconds("first_add") - epoch_seconds("group_reg")) / day).alias("days_after_group_start"),
        ((epoch_seconds("first_add") - epoch_seconds("user_reg")) / day).alias("days_after_signup"),
    )


AUTHOR_FEATURES = ["invited", "log_earlier_joins", "log_earlier_messages", "days_after_group_start", "days_after_signup"]


def author_propensity(vault: Vault) -> Scored:
    """Chance that each joiner writes in the group (``p_author``)."""
    return _fit_and_score(author_examples(vault), AUTHOR_FEATURES, "hk_user_id", "p_author")


def churn_examples(log: DataFrame, days: int = 30) -> DataFrame:
    """One example per distinct join: features from events before it, label = leave within ``days``.

    The label is NULL if the log ends before these days are over.
    """
    rows = log.distinct().where(
        F.col("event").isin("add", "leave", "create") & F.col("datetime").isNotNull()
        & F.col("group_id").isNotNull() & F.col("user_id").isNotNull()
    )
    rows = rows.withColumns({"_t": epoch_seconds("datetime"), "_leave": (F.col("event") == "leave").cast("int"),
                             "_add": (F.col("event") == "add").cast("int")})
    over = F.col("_t") + days * 86400 <= F.lit(rows.agg(F.max("_t")).first()[0])
    pair = Window.partitionBy("group_id", "user_id").orderBy("_t")
    before = pair.rangeBetween(Window.unboundedPreceding, -1)
    ahead = pair.rangeBetween(1, days * 86400)
    flagged = rows.withColumns({
        "prior_adds": F.coalesce(F.sum("_add").over(before), F.lit(0)).cast("double"),
        "prior_leaves": F.coalesce(F.sum("_leave").over(before), F.lit(0)).cast("double"),
        "_since_prev": (F.col("_t") - F.max("_t").over(before)).cast("double"),
        "label": F.when(over, (F.coalesce(F.sum("_leave").over(ahead), F.lit(0)) > 0).cast("double")),
    })
    joins = flagged.where(F.col("event") == "add")
    # Joins of the day before: those of the same day may come later.
    daily = rows.where(F.col("_add") == 1).groupBy("group_id", F.date_add(F.to_date("datetime"), 1).alias("_day")).agg(
        F.count(F.lit(1)).alias("_recent_joins")
    )
    ex = joins.join(daily, (joins["group_id"] == daily["group_id"]) & (F.to_date(joins["datetime"]) == daily["_day"]), "left")
    return ex.select(
        joins["group_id"], "user_id", "datetime", "label",
        F.col("user_id_from").isNotNull().cast("double").alias("invited"),
        "prior_adds", "prior_leaves",
        F.log1p(F.coalesce("_since_prev", F.lit(0.0)) / 86400.0).alias("log_days_since_prev"),
        F.col("_since_prev").isNull().cast("double").alias("first_event"),
        F.log1p(F.coalesce("_recent_joins", F.lit(0))).alias("log_recent_joins"),
        F.hour("datetime").cast("double").alias("hour"),
        F.pmod(F.dayofweek("datetime") + 5, 7).cast("double").alias("weekday"),
    ).withColumn("_pair", F.xxhash64("group_id", "user_id"))


CHURN_FEATURES = ["invited", "prior_adds", "prior_leaves", "log_days_since_prev", "first_event", "log_recent_joins", "hour", "weekday"]


def churn_propensity(log: DataFrame, days: int = 30) -> Scored:
    """Chance that each join is followed by the same user's leave within ``days`` days (``p_churn``)."""
    scored = _fit_and_score(churn_examples(log, days), CHURN_FEATURES, "_pair", "p_churn")
    return Scored(scored.predictions.drop("_pair"), scored.holdout_auc)
