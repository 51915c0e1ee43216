"""A quality classifier that borrows strength from a document's site.

A logistic model reads each text by itself.  How good its site usually is comes
from all documents of the host and of the path below it: the mean probability
of a path is drawn towards its host's, and the host's towards the mean of all,
the more so the fewer documents they have.  How strongly is estimated from the
data at each level (empirical Bayes).  The document's evidence then moves the
log odds of its path.

Null hosts and paths count as values of their own, null texts as empty ones.
Without good and bad labels there is no evidence and every document is kept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.texts import SPACE, key_of, left_after
from vaultline.session import materialize

#: Labelled documents the text model is fitted on at most.
MAX_LABELLED = 50_000


def text_signals(text: Column) -> Column:
    """The text model's inputs: an array of rates and logarithms of counts."""
    body = F.coalesce(text, F.lit(""))
    words = F.split(body, SPACE, -1)
    per_char = lambda n: n / (F.length(body) + 1)
    return F.array(
        F.log1p(F.size(words)),
        F.log1p(F.size(F.array_distinct(words))),
        per_char(F.length(body) - left_after(body, "[#*$%&|<>]")),
        per_char(left_after(body, r"[^\p{Lu}]+")),
        per_char(left_after(body, "[^!]+")),
    ).cast("array<double>")


@dataclass
class SiteModel:
    """The text model's weights and the prior log odds of every path."""

    weights: list[float]
    intercept: float
    base: float
    sites: DataFrame

    def evidence(self, signals: Column) -> Column:
        """How much the text alone moves the log odds of being good."""
        margin = F.lit(self.intercept - self.base)
        for i, w in enumerate(self.weights):
            margin = margin + F.get(signals, F.lit(i)) * w
        return margin


def _fit_text(labelled: DataFrame) -> tuple[list[float], float, float]:
    n, good = labelled.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n or not 0 < good < n:
        return [], 0.0, 0.0
    rows = labelled.select(array_to_vector("signals").alias("features"), F.col("label").cast("double").alias("label"))
    fitted = LogisticRegression(regParam=1e-4, maxIter=50).fit(rows)
    return [float(x) for x in fitted.coefficients], float(fitted.intercept), math.log(good / (n - good))


def _shrunk(groups: DataFrame, prior: Column) -> Column:
    """Group means drawn towards ``prior``, by the spread that sampling doesn't explain.

    ``groups`` has n, total and squares (sums of p and of p squared).
    """
    mean = F.col("total") / F.col("n")
    noise = (F.col("squares") / F.col("n") - mean * mean) / F.col("n")
    between, within, size = groups.where("n > 1").agg(
        F.sum(F.col("n") * ((mean - prior) ** 2 - noise)) / F.sum("n"),
        F.sum(F.col("squares") - F.col("n") * mean * mean) / F.sum("n"),
        F.sum("n"),
    ).first()
    strength = within / max(between, within * 1e-6) if size and within else 1.0
    return (F.col("total") + prior * strength) / (F.col("n") + strength)


def _sites(scored: DataFrame, base: float) -> DataFrame:
    """Prior log odds of every (host, path)."""
    p = 1 / (1 + F.exp(-(F.col("evidence") + base)))
    paths = scored.withColumn("p", p).groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") * F.col("p")).alias("squares")
    )
    paths = materialize(paths, "path-quality")
    hosts = materialize(paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]), "host-quality")
    overall = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    if overall is None:
        return paths.select("host", "path", F.lit(0.0).alias("prior"))
    of_host = hosts.select("host", _shrunk(hosts, F.lit(overall)).alias("of_host"))
    within = materialize(paths.join(of_host, "host"), "path-priors")
    of_path = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), _shrunk(within, F.col("of_host"))))
    return materialize(within.select("host", "path", F.log(of_path / (1 - of_path)).alias("prior")), "site-priors")


def fit_sites(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column,
    id_col: str = "doc_id", text: str = "text", label: str = "quality", max_labelled: int = MAX_LABELLED,
) -> tuple[SiteModel, DataFrame]:
    """The model, and the id, host, path and evidence of every document.

    The text model is fitted on at most about ``max_labelled`` labelled
    documents, chosen by a hash of their id.
    """
    read = docs.select(F.col(id_col), key_of(host).alias("host"), key_of(path).alias("path"), text_signals(F.col(text)).alias("signals"))
    read = materialize(read, "text-signals")
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_col).alias("labelled")).agg(F.min(label).alias("label"))
    share = min(1.0, max_labelled / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < share * 1_000_000)
    labelled = read.select(F.col(id_col).alias("labelled"), "signals").join(known, "labelled")
    model = SiteModel(*_fit_text(materialize(labelled, "quality-sample")), sites=read)
    scored = read.select(id_col, "host", "path", model.evidence(F.col("signals")).alias("evidence"))
    model.sites = _sites(scored, model.base)
    return model, scored


def _quality(evidence: Column) -> Column:
    return 1 / (1 + F.exp(-(evidence + F.coalesce(F.col("prior"), F.lit(0.0)))))


def classify_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, cutoff: float = 0.5, **options) -> DataFrame:
    """The id, evidence, prior, quality (0 to 1) and ``kept`` of every document."""
    model, scored = fit_sites(docs, labels, host, path, **options)
    judged = scored.join(model.sites, ["host", "path"], "left").withColumn("quality", _quality(F.col("evidence")))
    kept = (F.col("quality") >= cutoff) if model.weights else F.lit(True)
    return judged.withColumn("kept", kept).drop("host", "path")


def keep_good(docs: DataFrame, labels: DataFrame, host: Column, path: Column, cutoff: float = 0.5, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, with their columns.

    Rows are judged where they are read, so texts are never shuffled.
    """
    model, _ = fit_sites(docs, labels, host, path, text=text, **options)
    if not model.weights:
        return docs
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    judged = docs.select(row, key_of(host).alias("host"), key_of(path).alias("path"), model.evidence(text_signals(F.col(text))).alias("evidence"))
    return judged.join(model.sites, ["host", "path"], "left").where(_quality(F.col("evidence")) >= cutoff).select("row.*")
