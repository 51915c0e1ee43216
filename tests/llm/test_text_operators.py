"""Operators on texts against plain computations, on rows made up here.

All names, numbers, addresses and secrets in these texts are invented.
"""

from __future__ import annotations

import base64
import bz2
import gzip
import lzma
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import product
from urllib.parse import quote

import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F

from vaultline.llm import (
    near_copies, personal_data, piece_paths, quality_rules, secret_scan, site_quality, source_mix, token_counts, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, kept string"
FILLER = "river stone lamp garden window paper cloud table winter market bridge letter".split()


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(FILLER) + str(rng.randint(0, 99)) for _ in range(n))


def documents(spark, texts):
    """A table with columns named like results, a null source and language, and repeated rows."""
    rows = [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:1]], SCHEMA)


ODD = [None, "", " \n\t ", "one", "a b a b a b a b", "line\nline\nline", "é漢字😀  x", "x" * 30_000, "word " * 5_000, prose(1), prose(1)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1, 0), (3, 0, 1), (9, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


OPERATORS = {
    "rules": lambda d, l: quality_rules.judge_quality(d, l),
    "toxicity": lambda d, l: toxicity.score_toxicity(d, l),
    "secrets": lambda d, l: secret_scan.scan_secrets(d),
    "tokens": lambda d, l: token_counts.count_tokens(d),
    "near copies": lambda d, l: near_copies.link_texts(d),
    "mix": lambda d, l: source_mix.mix_sources(d),
    "personal data": lambda d, l: personal_data.find_personal_data(d),
    "pieces": lambda d, l: piece_paths.encode_pieces(d),
    "sites": lambda d, l: site_quality.classify_quality(d, l, F.col("source"), F.col("lang")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables_give_a_row_per_row(name, odd_docs, labels):
    assert OPERATORS[name](odd_docs, labels).count() == odd_docs.count()
    assert OPERATORS[name](odd_docs.limit(0), labels.limit(0)).count() == 0


def test_filters_return_document_columns(odd_docs, labels):
    for kept in (
        site_quality.keep_good(odd_docs, labels, F.col("source"), F.col("lang")), near_copies.keep_one_of_each(odd_docs),
        secret_scan.mask_secrets(odd_docs), source_mix.take_mix(odd_docs),
    ):
        assert kept.schema.names == odd_docs.schema.names
        kept.count()


def test_text_counts(spark, odd_docs, labels):
    texts = [*ODD, prose(2) + "\n" + prose(2)[:200], "a b c a b c x # $ |\n\na\na"]
    got = {r.doc_id: r for r in quality_rules.judge_quality(documents(spark, texts), labels).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_binomial_tail_and_cutoffs(spark):
    rows = spark.createDataFrame([(0, 500), (3, 900), (0, 5)], "k long, n long")
    for r in rows.select("*", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p")).collect():
        from math import comb

        exact = sum(comb(r.n, j) * 0.01**j * 0.99 ** (r.n - j) for j in range(r.k + 1))
        assert r.p == pytest.approx(exact, rel=1e-8)
    flat = {rule: 0.0 for rule in quality_rules.RULES}
    held = [("en", True, *{**flat, "symbols": 0.001}.values())] * 4000 + [("en", False, *{**flat, "symbols": 0.3}.values())] * 50
    few = [("fr", True, *flat.values())] * 20 + [("fr", False, *{**flat, "symbols": 0.3}.values())] * 20
    table = spark.createDataFrame(held + few, "stratum string, good boolean, " + ", ".join(f"{r} double" for r in quality_rules.RULES))
    limits = {r.stratum: r.limits for r in quality_rules.certified_cutoffs(table, 0.02, 0.05).collect()}
    assert limits == {"en": {"symbols": 0.27}}


def test_tokens_and_pieces_match_the_library(spark):
    rng = random.Random(3)
    texts = [*ODD, "<s> </s> <0x41>", " lead", "trail  ", "▁mark"]
    texts += ["".join(rng.choice("ab  \n\té漢😀.,(the ing") for _ in range(rng.randint(1, 90))) for _ in range(300)]
    docs = documents(spark, texts)
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts = {r.doc_id: r for r in token_counts.count_tokens(docs).collect()}
    for i, text in enumerate(texts):
        assert counts[i].n_tokens == len(model.encode(text or ""))
        assert counts[i].n_bytes == len((text or "").encode())
    encoded = piece_paths.encode_pieces(docs)
    decoded = {r.doc_id: r.text for r in piece_paths.decode_pieces(encoded).collect()}
    assert all(decoded[i] == (t or "").replace("▁", " ") for i, t in enumerate(texts))


def test_best_paths_are_the_best_of_all():
    from vaultline.llm.pieces import Vocabulary, model_bytes

    vocabulary = Vocabulary(model_bytes(None))
    lattice = piece_paths.Lattice(vocabulary)

    def every(part: str) -> list[float]:
        if not part:
            return [0.0]
        return [vocabulary.scores[part[:k]] + s for k in range(1, len(part) + 1) if part[:k] in vocabulary.ids for s in every(part[k:])]

    for part in ("▁the", "walking", "▁winter", "aaaa", "tion"):
        found = [score for score, _ in lattice.best_paths(part, 5)]
        assert found == pytest.approx(sorted(every(part), reverse=True)[:5])
    parts = [lattice.best_paths(p, 3) for p in ("▁walk", "ing", "▁home")]
    joint = sorted(a[0][0] - a_ + b[0][0] - b_ + c[0][0] - c_ for a, b, c in [parts] for a_, _ in a for b_, _ in b for c_, _ in c)
    losses = [p[0][0] - p[1][0] for p in parts]
    assert [x for x, _ in piece_paths.join_paths(parts, losses, 3)] == pytest.approx(joint[:3])


def test_ten_best_paths_of_a_text_are_given(spark):
    from vaultline.llm.pieces import Vocabulary, model_bytes

    vocabulary = Vocabulary(model_bytes(None))
    text = "winter walking home"
    lattice = piece_paths.Lattice(vocabulary)
    whole = [lattice.best_paths(part, 10) for part in vocabulary.parts(text)]
    joint = sorted((sum(path[0] for path in choice) for choice in product(*whole)), reverse=True)
    best = piece_paths.encode_pieces(documents(spark, [text])).first()
    assert [best.score, *(other.score for other in best.others)] == pytest.approx(joint[:10])


def test_secrets_in_nested_layers():
    secret = 'password = "hunter2hunter2"'
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    twice = base64.b64encode(quote(secret, safe="").encode()).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in "token=abcdefgh99")
    for hidden in (packed, twice, escaped, quote(secret)):
        text = f"before {hidden} after"
        found, layers, sealed = secret_scan.hidden_secrets(text)
        assert layers and not sealed
        (kind, start, end), = found
        assert kind == "assign" and 7 <= start < end <= 7 + len(hidden)
    plain = list(secret_scan.secrets_in("token=short TOKEN: 12345678 AKIA" + "B" * 12 + " " + "0f" * 16 + " " + "0f" * 15))
    assert [(k, b - a) for k, a, b in plain] == [("assign", 15), ("access", 16), ("hex", 32)]


def test_every_copy_of_a_hidden_secret_is_found(spark):
    # The secret is made up.
    secret = "token=abcdefgh99"
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    for hidden in (base64.b64encode(secret.encode()).decode(), packed, secret.replace("=", "%3D"), secret.replace("=", "\\u003d")):
        text = f"{hidden}\nbetween\n{hidden}\n" + base64.b64encode(f"again {hidden}".encode()).decode()
        found = secret_scan.hidden_secrets(text)[0]
        assert len(found) == 3
        masked = secret_scan.mask_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text
        assert masked.count("<secret>") == 3 and hidden not in masked


def test_secrets_in_wrapped_base64_and_several_members():
    # The secret is made up.
    secret = "token=abcdefgh99"
    log = "\n".join(prose(i, 20) for i in range(40))
    packers = (gzip.compress, bz2.compress, lzma.compress, zlib.compress, zstandard.compress)
    bodies = [pack(f"{log}\n{secret}".encode()) for pack in packers]
    bodies += [pack(log.encode()) + pack(secret.encode()) for pack in packers]
    bodies += [b"x" * n + secret.encode() + b" end" for n in (45, 50, 56)]
    for body in bodies:
        wrapped = base64.encodebytes(body).decode()
        for hidden in (wrapped, wrapped.replace("\n", "\r\n"), wrapped.replace("\n", "\n  "), wrapped.replace("\n", "\\n")):
            for before in ("", "key: ", "anidentifierofthirtycharacters\n", "id: anidentifierofthirtycharacter\n"):
                (kind, start, end), = secret_scan.hidden_secrets(f"{before}{hidden}\nafter")[0]
                assert kind == "assign" and len(before) <= start < end <= len(before) + len(hidden.rstrip())
    # Lines that are encoded one by one.
    for line in (secret.encode() + b"!!", gzip.compress(secret.encode())):
        lines = base64.b64encode(line).decode().rstrip("=")
        assert len(secret_scan.hidden_secrets("\n".join([lines] * 5))[0]) == 5


def test_secrets_among_any_characters():
    # The secret is made up.
    secret = "token=abcdefgh99"
    texts = [f"{c}é{c} {secret}{c}fin" for c in "\u00a0\u3000\ufeff\u200b\u00ad\x1b\x00😀"]
    bodies = [t.encode(code) for t in texts for code in ("utf-8", "utf-16", "utf-16-le", "utf-16-be")]
    bodies += [f"clé {secret} été".encode("latin-1"), b"\xff\x00\x81" * 9 + secret.encode(), b"x^2 " + secret.encode()]
    for body in bodies:
        for data in (body, gzip.compress(body)):
            hidden = base64.b64encode(data).decode()
            (kind, start, end), = secret_scan.hidden_secrets(f"before {hidden} after")[0]
            assert kind == "assign" and 7 <= start < end <= 7 + len(hidden)
            if data is body:
                width = 2 if b"t\0o" in body or b"\0t" in body and b"to" not in body else 1
                assert end - start <= (len(secret) * width + 2) * 4 / 3 + 2


def test_secrets_in_very_large_layers(monkeypatch):
    monkeypatch.setattr(secret_scan, "LAYER_LIMIT", 2 << 20)
    # The secret is made up.
    secret = b"token=abcdefgh99"
    fill = b". " * (1 << 20)
    for body in (secret + fill, fill + secret, fill[:-8] + secret + fill):
        hidden = base64.b64encode(gzip.compress(body, 1)).decode()
        once = base64.b64encode(f"x {hidden}".encode()).decode()
        for text in (hidden, once):
            found, _, broken = secret_scan.hidden_secrets(text)
            assert [kind for kind, _, _ in found] == ["assign"] and not broken


def test_exact_personal_data_equals_the_patterns():
    rng = random.Random(4)
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(500):
        text = "".join(rng.choice("ab@@..- 1") for _ in range(40))
        assert [s[1:] for s in personal_data.exact_spans(text) if s[0] == "email"] == [m.span() for m in pattern.finditer(text)]
    found = list(personal_data.exact_spans("x 10.0.0.300 10.0.0.30 card 4111 1111 1111 1111 not 4111 1111 1111 1112 call +1 (555) 555-0100"))
    assert Counter(k for k, _, _ in found) == {"ip": 1, "card": 1, "phone": 1}


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "too short", "too short"]
    for seed in range(12):
        base = prose(seed, 150).split()
        for edits in (0, 0, 1, 2, 4, 9):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
            texts.append(" ".join(words))
    base = prose(99, 200).split()
    texts += [" ".join([*base, f"end{i}"]) for i in range(600)]  # more than one block of near copies
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(zip(*(w[k:] for k in range(5)))) or ({tuple(w)} if w else set()) for w in ((t or "").split() for t in texts)]
    links = defaultdict(set)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i].add(j)
                links[j].add(i)
    lead = list(range(len(texts)))
    for _ in texts:
        new = [min([lead[i], *(lead[j] for j in links[i])]) for i in range(len(texts))]
        if new == lead:
            break
        lead = new
    got = {r.doc_id: r for r in near_copies.link_texts(docs).collect()}
    assert [got[i].n_links for i in range(len(texts))] == [len(links[i]) for i in range(len(texts))]
    assert [got[i].class_id for i in range(len(texts))] == lead
    kept = sorted(r.doc_id for r in near_copies.keep_one_of_each(docs).collect())
    assert kept == [i for i, x in enumerate(lead) if x == i]


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 5), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mix_sources(docs).collect()
    assert sorted(got) == sorted(source_mix.mix_sources(docs).collect())
    size = {i: len(t.split()) for i, t, _ in rows}
    total = {s: sum(size[i] for i, _, x in rows if x == s) for s in ("a", "b", "c", "d", None)}
    # Share by weight, and share again what a source can't take.
    weights, target, left = dict(zip(total, (5, 2, 1, 5, 2))), {}, 1.5 * sum(total.values())
    while True:
        level = (left - sum(target.values())) / sum(w for s, w in weights.items() if s not in target)
        over = [s for s in total if s not in target and weights[s] * level > 2 * total[s]]
        if not over:
            break
        target |= {s: 2 * total[s] for s in over}
    source = {i: s for i, _, s in rows}
    taken = Counter()
    for r in got:
        s = source[r.doc_id]
        assert r["size"] == size[r.doc_id] and 0 <= r.copies <= 2
        assert r.target == pytest.approx(target.get(s, weights[s] * level))
        taken[s] += r.copies * r["size"]
    for s in total:
        # Documents are taken whole, so half of the largest one may be left over.
        largest = max(size[i] for i, x in source.items() if x == s)
        assert abs(taken[s] - target.get(s, weights[s] * level)) <= largest / 2 + 1


def test_models_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    scored = toxicity.score_toxicity(docs, labels, usable=~out).where(out).join(labels, "doc_id")
    hit, toxic, wrong, clean = scored.select(
        F.count_if((F.col("score") >= 0.3) & (F.col("toxic") == 1)), F.count_if(F.col("toxic") == 1),
        F.count_if((F.col("score") >= 0.3) & (F.col("toxic") == 0)), F.count_if(F.col("toxic") == 0),
    ).first()
    assert hit >= 0.85 * toxic and wrong <= 0.02 * clean
    judged = site_quality.classify_quality(docs, labels.where(~out), F.col("source"), F.col("lang")).drop("quality").where(out).join(labels, "doc_id")
    right, n = judged.select(F.count_if(F.col("kept").cast("int") == F.col("quality")), F.count(F.lit(1))).first()
    assert right >= 0.95 * n


def test_long_runs_of_digits_are_no_addresses():
    texts = ["0" * 100_000 + ".1.1.1", "0" * 5_000 + "7.1.1.1", "9" * 200_000, "1.2.3.4.5.6.7.8 300.1.1.1.1"]
    found = [[text[a:b] for kind, a, b in personal_data.exact_spans(text) if kind == "ip"] for text in texts]
    assert found == [[texts[0]], [texts[1]], [], ["1.2.3.4", "5.6.7.8"]]
