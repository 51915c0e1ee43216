"""Toxicity scores from boosted trees over a few dense features.

The features are rates: words of two insult lexicons, insults near a
second-person word, capitals, punctuation, and words that hide letters behind
digits and signs.  One lexicon is given; the other holds the word beginnings
that toxic documents have much more often than others, in any language, learned
from labelled documents.  Gradient-boosted trees are fitted to labelled documents, and isotonic
regression on others of them turns the trees' output into probabilities.

Null and empty texts are scored as texts without words.  With labels of one
kind only, every document gets their mean (0 without labels).
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.texts import map_texts
from vaultline.session import materialize

#: Common insults in English, French, German and Spanish.
INSULTS = frozenset("""
    idiot idiots idiotic stupid moron morons dumb dumbass imbecile fool loser losers clown clowns trash garbage scum
    pathetic worthless disgusting useless filthy vermin pig pigs coward liar creep freak jerk bastard asshole bitch
    crap retard retarded ugly hate shut kill die
    imbécile stupide crétin débile connard salaud ordure minable
    dumm dummkopf trottel arschloch abschaum wertlos ekelhaft
    estúpido imbécil tonto inútil basura asqueroso cabrón escoria
""".split())
SECOND_PERSON = frozenset("you your yours yourself u ur tu toi vous ton ta tes du dich dir dein deine ihr tú usted ustedes vosotros".split())
#: Signs and digits that stand for letters.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
DISGUISED = re.compile(r"(?=[^\W\d_]*[0-9@$!])[^\W_@$!][\w@$!]*[^\W_@$!]")
WORDS = re.compile(r"[^\W\d_]+")
#: Words on either side of an insult that count as near.
NEAR = 5
#: Labelled documents the models are fitted on at most.
MAX_LABELLED = 40_000
#: Labelled documents the learned lexicon is counted on at most, and its size.
LEXICON_DOCUMENTS, LEXICON_SIZE = 8_000, 400
#: Lengths of word beginnings in the learned lexicon.
SHORTEST, LONGEST = 4, 7


def learned_lexicon(docs: DataFrame, known: DataFrame, id_col: str, text: str) -> frozenset[str]:
    """Word beginnings found in at least 4 times the share of toxic documents as of others.

    ``known`` has at most about ``LEXICON_DOCUMENTS`` rows, so it is broadcast.
    """

    def prepare():
        def beginnings(text: str | None) -> list[str]:
            words = set(WORDS.findall((text or "").lower()))
            return list({w[:k] for w in words for k in range(SHORTEST, min(LONGEST, len(w)) + 1)})

        return lambda texts: {"stems": [beginnings(t) for t in texts]}

    read = docs.select(F.col(id_col).alias("labelled"), F.col(text).alias("body")).join(F.broadcast(known), "labelled")
    stems = map_texts(read, prepare, "stems array<string>", ("label",), "body")
    toxic, others = known.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not toxic or not others:
        return frozenset()
    counts = stems.select("label", F.explode("stems").alias("stem")).groupBy("stem").agg(
        F.count_if(F.col("label") == 1).alias("a"), F.count_if(F.col("label") == 0).alias("b")
    )
    a, b = F.col("a") / toxic, F.col("b") / others
    telling = counts.where((F.col("a") >= 5) & (a >= 4 * b))
    best = telling.orderBy(F.desc((a - b) / F.sqrt(F.col("a") + F.col("b"))), "stem").limit(LEXICON_SIZE)
    return frozenset(r.stem for r in best.collect())


def toxicity_features(text: str, lexicon: frozenset[str], heads: frozenset[str]) -> list[float]:
    """``heads`` are the first ``SHORTEST`` letters of the lexicon's entries."""
    lower = text.lower()
    words = WORDS.findall(lower)
    n = len(words) + 1
    hits = near = kinds = 0
    if not INSULTS.isdisjoint(words):
        places = [i for i, w in enumerate(words) if w in INSULTS]
        hits, kinds = len(places), len({words[i] for i in places})
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in places)
    learned = [w for w in words if w[:SHORTEST] in heads]
    learned = [w for w in learned if any(w[:k] in lexicon for k in range(SHORTEST, LONGEST + 1))]
    hidden = disguised = 0
    if any(c in lower for c in "013457@$!"):
        found = DISGUISED.findall(lower)
        hidden = len(found)
        disguised = sum(w.translate(DISGUISE) in INSULTS for w in found)
    size = len(text) + 1
    marks = text.count("!") + text.count("?")
    return [
        float(len(learned)), len(learned) / n, float(len(set(learned))), float(hits), hits / n, float(kinds), near / n, float(disguised), hidden / n,
        sum(map(str.isupper, text)) / size, marks / size, (text.count(".") + text.count(",")) / size,
    ]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    id_col: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_labelled: int = MAX_LABELLED,
    trees: int = 12,
) -> DataFrame:
    """The id and score (0 to 1) of every document.

    Only labels for which ``usable``, a condition on the id, holds are learned
    from, and of these at most about ``max_labelled``, chosen by a hash.  A
    quarter of them calibrates the trees that the others grew.
    """

    known = labels.where(F.col(label).isin(0, 1)).where(F.lit(True) if usable is None else usable)
    known = known.groupBy(F.col(id_col).alias("labelled")).agg(F.max(label).cast("double").alias("label"))
    total = max(1, known.count())
    share = min(1.0, max_labelled / total)
    known = known.withColumn("draw", F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) / 1_000_000).where(F.col("draw") < share)
    # The lexicon is learned where the trees grow, so calibration sees it from outside.
    counted = known.where(F.col("draw") < min(0.75 * share, LEXICON_DOCUMENTS / total)).select("labelled", "label")
    lexicon = learned_lexicon(docs, materialize(counted, "lexicon-labels"), id_col, text)

    def prepare():
        heads = frozenset(stem[:SHORTEST] for stem in lexicon)
        return lambda texts: {"features": [toxicity_features(t or "", lexicon, heads) for t in texts]}

    rated = materialize(map_texts(docs, prepare, "features array<double>", (id_col,), text), "toxicity-features")
    sample = rated.join(known, rated[id_col] == known["labelled"]).select(
        array_to_vector("features").alias("features"), "label", (F.col("draw") >= 0.75 * share).alias("calibrates")
    )
    sample = materialize(sample, "toxicity-sample")
    grows, checks = sample.where("NOT calibrates"), sample.where("calibrates")
    n, toxic = grows.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n or not 0 < toxic < n:
        return rated.select(id_col, F.lit(toxic / n if n else 0.0).alias("score"))
    boosted = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, maxBins=64, seed=7).fit(grows)

    def raw(rows: DataFrame) -> DataFrame:
        return boosted.transform(rows).withColumn("raw", vector_to_array("probability")[1])

    scored = raw(rated.withColumn("features", array_to_vector("features"))).select(id_col, "raw")
    if checks.isEmpty():
        return scored.withColumnRenamed("raw", "score")
    smooth = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raw(checks).select("raw", "label"))
    # A trace of the trees' own order stays among documents on one step.
    score = 0.999 * F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score"))) + 0.001 * F.col("raw")
    return smooth.transform(scored).select(id_col, score.alias("score"))
