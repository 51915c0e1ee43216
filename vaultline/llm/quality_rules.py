"""Quality rules whose cutoffs come with a guarantee.

A rule rejects a document when one of its rates (symbols, capitals, repeated
lines and so on) is above a cutoff.  Labelled documents tell how often a cutoff
would reject good text.  A cutoff is used only if an exact binomial test on
them shows that it rejects at most a fixed share of a stratum's good documents.

The tests keep the whole family of rules and strata at one error level: the
level is divided by their number, and the cutoffs of one rule are tested from
the loosest to the strictest, stopping at the first that fails.  The tolerated
share is divided among the rules, so it also holds for all rules together.
Strata with too few labels get no cutoff and lose no document.

Null texts count as texts without words.  Repeated rows each get their row.
Labels that are null or belong to no document are ignored; of several labels
of one document the lowest counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.texts import SPACE, key_of, left_after
from vaultline.session import materialize

SYMBOLS = "#*$%&|<>"
#: Rates are compared with these cutoffs, loosest first; they don't depend on the data.
CUTOFFS = (0.9, 0.75, 0.6, 0.5, 0.4, 0.33, 0.27, 0.22, 0.18, 0.15, 0.12, 0.1, 0.08, 0.065, 0.05, 0.04, 0.03, 0.02, 0.01)
RULES = ("symbols", "repeated_lines", "repeated_words", "capitals", "exclamations")


def window_hashes(words: Column) -> Column:
    """64-bit hashes of the three-word windows, in order."""
    last = F.size(words) - 3
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    return F.when(last >= 1, F.transform(F.sequence(F.lit(0), last), window))


def text_counts(docs: DataFrame, keep: list[Column], text: Column) -> DataFrame:
    """The kept columns and the counts that the rules are made of.

    ``n_repeat_words`` counts the words in a three-word window found twice or
    more.  Sorting window hashes with their positions puts equal ones side by
    side, so the cost grows as n log n with the text.
    """
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(F.col("body"), "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(*keep, body.alias("body")).withColumns({
        "words": F.filter(F.split("body", SPACE, -1), lambda w: w != ""),
        "lines": lines,
    })
    hashed = split.select(
        *[c for c in split.columns if c not in ("body", "words", "lines")],
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - left_after(F.col("body"), f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        left_after(F.col("body"), r"[^\p{Lu}]+").cast("long").alias("n_capitals"),
        left_after(F.col("body"), "[^!]+").cast("long").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        window_hashes(F.col("words")).alias("windows"),
    )
    # Texts without a repeated window, most of them, skip the sort with positions.
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(again, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    found = hashed.withColumn("placed", placed).drop("windows")
    same = lambda i, j: F.coalesce(F.get(F.col("placed"), i)["h"] == F.get(F.col("placed"), j)["h"], F.lit(False))
    twice = F.filter("placed", lambda x, i: same(i, i - 1) | same(i, i + 1))
    found = found.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["i"]))).drop("placed")
    # Each window adds the words that the next one doesn't hold.
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get(F.col("starts"), i + 1) - s, F.lit(3)))),
        F.lit(0), lambda total, x: total + x,
    )
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def rates() -> dict[str, Column]:
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
        "exclamations": share("n_exclamations", "word_chars"),
    }


def log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 1, to about 1e-12, by Stirling's series at x + 8."""
    y = x + 8.0
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    shift = F.log(x)
    for i in range(1, 8):
        shift = shift + F.log(x + float(i))
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) of a binomial variable, 1 where k is at or above its mean.

    Terms are added from k downwards; below the mean they only fall, and those
    further than 40 standard deviations away don't change the sum.
    """
    n, k = n.cast("double"), k.cast("double")
    first = log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    far = F.greatest(F.lit(1.0), k - 40 * F.sqrt(n * p * (1 - p)) - 40).cast("long")
    down = F.when(k >= 1, F.sequence(k.cast("long"), far, F.lit(-1).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(s: Column, j: Column) -> Column:
        term = s["term"] * j * (1 - p) / ((n - j + 1) * p)
        return F.struct(term.alias("term"), (s["total"] + term).alias("total"))

    tail = F.exp(first + F.log(F.aggregate(down, start, add, lambda s: s["total"])))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(tail)


def certified_cutoffs(labelled: DataFrame, tolerated: float, error: float) -> DataFrame:
    """For each stratum, a map from rule to its cutoff; rules without one are absent.

    ``labelled`` has the stratum, ``good`` (boolean) and one rate per rule.
    Among the cutoffs that pass, the one that rejects the most bad documents
    beyond good ones is taken, and the loosest of equals.
    """
    grid = F.array(*[F.lit(c) for c in CUTOFFS])
    measured = labelled.select(
        "stratum", "good", F.explode(F.create_map(*[x for r in RULES for x in (F.lit(r), F.col(r))])).alias("rule", "rate")
    ).withColumn("passed", F.size(F.filter(grid, lambda c: F.col("rate") > c)))
    rejected = lambda good, i: F.count_if((F.col("good") == F.lit(good)) & (F.col("passed") >= len(CUTOFFS) - i))
    each = [F.struct(F.lit(i).alias("at"), rejected(True, i).alias("k"), rejected(False, i).alias("bad")) for i in range(len(CUTOFFS))]
    tested = measured.groupBy("stratum", "rule").agg(F.count_if("good").alias("n"), F.array(*each).alias("cutoffs"))
    strata = F.greatest(F.lit(1), F.lit(labelled.select("stratum").distinct().count()))
    level = F.lit(error) / (strata * len(RULES))
    chance = lambda c: binomial_tail(c["k"], F.col("n"), tolerated / len(RULES))
    tested = tested.withColumn("chances", F.transform("cutoffs", chance))
    fails = F.transform("chances", lambda c: (c > level) | c.isNull())
    until = F.coalesce(F.nullif(F.array_position(fails, True), F.lit(0)), F.lit(len(CUTOFFS) + 1)) - 1
    gain = lambda c: F.struct((c["bad"] - c["k"]).alias("gain"), (-c["at"]).alias("looser"))
    best = F.array_max(F.transform(F.slice("cutoffs", F.lit(1), until.cast("int")), gain))
    chosen = tested.withColumn("best", best).where("best.gain > 0")
    cutoff = F.element_at(grid, (1 - F.col("best.looser")).cast("int"))
    return chosen.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", cutoff))).alias("limits"))


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    tolerated: float = 0.02,
    error: float = 0.05,
    id_col: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
    label: str = "quality",
) -> DataFrame:
    """Counts of every document and whether the rules keep it.

    Returns the id, the counts, ``base_failed`` (fewer than 50 words, or more
    than half of them in repeated windows) and ``kept``.  With a probability of
    at least ``1 - error``, no stratum loses more than the ``tolerated`` share
    of its good documents to the cutoffs.
    """
    counts = text_counts(docs, [F.col(id_col), key_of(F.col(stratum)).alias("stratum")], F.col(text))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = materialize(counts.withColumn("base_failed", failed), "text-counts")
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(id_col).alias("labelled")).agg(F.min(label).alias("label"))
    rated = counts.where(~F.col("base_failed")).select(F.col(id_col).alias("labelled"), "stratum", *[c.alias(r) for r, c in rates().items()])
    holdout = materialize(rated.join(known, "labelled").withColumn("good", F.col("label") == 1), "quality-holdout")
    limits = materialize(certified_cutoffs(holdout, tolerated, error), "quality-limits")
    above = F.lit(False)
    for rule, rate in rates().items():
        above = above | F.coalesce(rate > F.col("limits")[rule], F.lit(False))
    judged = counts.join(limits, "stratum", "left")
    return judged.withColumn("kept", ~F.col("base_failed") & ~above).drop("stratum", "limits")
