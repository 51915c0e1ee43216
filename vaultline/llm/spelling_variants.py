"""Grouping spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  As sets of (letter, how often it came before) they then differ in at
most two elements.  These elements are dealt into PARTS parts; two differences
touch at most two parts, so near words agree in all the others.  Every choice of
PARTS - 2 parts gives a signature, and near words share at least one.

Anagrams share signatures, too, and languages that build words from syllables
have many.  The single edit also lies in one of SECTIONS sections of the word,
and the letters before and after that section are the same in both words, so
they join the signature.  Words are matched by equal signatures, then verified.

Null texts have no words, and a null id counts as an empty one.  Repeated rows
count each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.session import materialize

LETTER = r"A-Za-zÀ-ÿ"
PARTS = 3
SECTIONS = 3
#: A word's form must occur so many times as often as the word.
FACTOR = 10

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, damaged: int | None = None, shortest: int = 7, least: int = 2, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The distinct words of at least ``shortest`` letters with n, how often they occur (``least`` times or more).

    With ``damaged``, one in so many distinct words of a document loses a letter
    first, which plants misspellings with a known origin.  The choice depends on
    the id and the word alone.
    """
    lower = F.translate(text, UPPER, UPPER.lower())
    # A shorter run can't give a word, so the pattern passes over it.
    found = docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(lower, F.lit(f"[{LETTER}]{{{shortest},}}+"), F.lit(0))).alias("word"))
    if damaged:
        mark = F.crc32(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
        at = (F.col("mark") % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        found = found.select("word", mark.alias("mark")).select(F.when(F.col("mark") % damaged == 0, shorter).otherwise(F.col("word")).alias("word"))
    return found.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of whole numbers."""
    x = x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of each word, once as the longer word of a pair and once as the other.

    Both arrays have a row for each word.  Near words of equal length share a
    value of the second array, others one of the first (longer word) with one of
    the second (shorter word).
    """
    n = len(words)
    length = np.fromiter(map(len, words), np.int64, n)
    code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    word = np.repeat(np.arange(n), length)
    start = np.cumsum(length) - length
    place = np.arange(len(code))

    # Elements of the letter multisets, added up by part.
    order = np.lexsort((code, word))
    letter = code[order]
    repeated = np.r_[False, (letter[1:] == letter[:-1]) & (word[1:] == word[:-1])]
    before = place - np.maximum.accumulate(np.where(repeated, 0, place))
    sums = np.zeros(n * PARTS, np.uint64)
    np.add.at(sums, word * PARTS + (letter + before) % PARTS, _mixed(letter << 32 | before))
    sums = sums.reshape(n, PARTS)
    multisets = []
    for number, kept in enumerate(combinations(range(PARTS), PARTS - 2)):
        value = np.full(n, number, np.uint64)
        for part in kept:
            value = _mixed(value + sums[:, part])
        multisets.append(value)

    # Hashes of the letters up to a place, and from a place on.
    ahead = np.r_[np.uint64(0), np.cumsum(_mixed(code << 32 | (place - start[word])))]
    behind = np.r_[np.uint64(0), np.cumsum(_mixed(code << 32 | (start[word] + length[word] - place) | 1 << 31))]
    roles = []
    for longer in (1, 0):
        shorter = length - longer
        values = []
        for section in range(SECTIONS):
            left = shorter * section // SECTIONS
            right = shorter - shorter * (section + 1) // SECTIONS
            outside = ahead[start + left] - ahead[start] + behind[start + length] - behind[start + length - right]
            outside = _mixed(outside + _mixed(shorter * SECTIONS + section))
            values.extend(_mixed(outside + m) for m in multisets)
        roles.append(np.column_stack(values).view(np.int64))
    return roles[0], roles[1]


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of near words: word, other and other_n.

    ``words`` has distinct words and n.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            for longer, values in zip((True, False), signatures(batch.column(0).to_pylist())):
                for column in values.T:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.ascontiguousarray(column)), pa.array(np.full(len(column), longer)), batch.column(0), batch.column(1)],
                        ["signature", "longer", "word", "n"],
                    )

    signed = words.select("word", "n").mapInArrow(sign, "signature long, longer boolean, word string, n long")
    a, b = signed.where("not longer").alias("a"), signed.alias("b")
    met = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("b.longer") | (F.col("a.word") < F.col("b.word"))))
    # The last argument lets the comparison stop once words are further apart.
    near = met.where(F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = near.select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct()
    # Both directions come from one row, so the pairs are searched once.
    ways = F.array(F.struct("word", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(ways))


def follow(forms: DataFrame) -> DataFrame:
    """Where the chain from each word ends; ``forms`` has word and form.

    Every round doubles the steps taken.  Forms must be more frequent than their
    words, so there are no cycles.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = materialize(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-forms")


def group_variants(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Each word's near words, the form it is a variant of, and the root of its group.

    ``words`` has distinct words and n.  The form is the most frequent near word
    (of equal ones the first in code-point order), if it occurs ``factor`` times
    as often as the word or more.  The root is where forms of forms end, or the
    word itself.
    """
    if factor < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = materialize(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= factor * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    found = materialize(found, "near-words")
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
