"""Finding personal data with several weak labelers.

Patterns propose spans.  Labelers then vote on each: its strict shape, a list
of known codes, the words before it, the characters around it, and other finds
on its line.  Expectation-maximisation over all votes estimates how reliable
each labeler is, without labels, and a logistic span classifier is fitted to
the result.  Spans of the exact patterns (``EXACT``) always stay; the others
stay if the classifier accepts them.

Votes are counted by pattern of votes, of which there are at most a few
hundred, so the models see all documents and yet fit in a small table.

Null texts count as empty.  Repeated rows each get their row.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.texts import Span, digest, joined_spans, map_texts
from vaultline.session import materialize

EXACT = ("email", "ip", "card", "phone")
KINDS = (*EXACT, "id")
LABELERS = 5

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Looser shapes, kept only if the classifier accepts them: addresses that spell out their signs, from "(at)" on, and others.
SPELLED_OUT = re.compile(r"(?:\(at\)|\[at\]) ?[A-Za-z0-9-]++ ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z]{2,}")
LOOSE = (
    ("phone", re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}")),
    ("id", re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")),
)
STRICT = {
    "email": re.compile(r"[a-z0-9]+([._+-][a-z0-9]+)*@[a-z0-9-]+(\.[a-z]{2,10})+"),
    "ip": re.compile(r"(?!0)[0-9]{1,3}(\.[0-9]{1,3}){3}"),
    "card": re.compile(r"([0-9]{14,19}|[0-9]{4}([ -][0-9]{4}){3})"),
    "phone": re.compile(r"(\+[0-9]{1,3}[ -]?)?(\([0-9]{3}\)|[0-9]{2,4})[ .-][0-9]{3}[ .-][0-9]{3,4}"),
    "id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
}
#: Ends of domains, first digits of cards and country codes in common use.
GAZETTEER = {
    "email": (".com", ".org", ".net", ".edu", ".gov", ".info", ".de", ".fr", ".es", ".uk", ".io", "com", "org", "net"),
    "card": ("34", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65"),
    "phone": ("+1", "+33", "+34", "+44", "+49", "+52", "+55", "+61", "+81", "+86", "+91"),
}
#: Words that announce personal data.
CONTEXT = {
    "email": re.compile(r"e-?mail|contact|write to|courriel|correo", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|login", re.I),
    "card": re.compile(r"card|visa|credit|carte|tarjeta|karte|iban", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax|contact", re.I),
    "id": re.compile(r"ssn|social|security|\bid\b|passport", re.I),
}


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def exact_spans(text: str) -> Iterator[Span]:
    """Addresses, cards and phone numbers by their exact patterns, leftmost first."""
    done, at = 0, text.find("@")
    while at >= 0:
        # Everything up to "@" that can belong to a name does; the rest must follow it.
        start = _run_start(text, done, at, NAME_CHARACTERS)
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield "email", start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            yield "card", m.start(), m.end()
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", m.start(), m.end()


NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _run_start(text: str, low: int, at: int, characters: frozenset[str]) -> int:
    while at > low and text[at - 1] in characters:
        at -= 1
    return at


def loose_spans(text: str) -> Iterator[Span]:
    """Spans of looser shapes, leftmost first for each shape."""
    done = 0
    for m in SPELLED_OUT.finditer(text):
        name_end = m.start() - (m.start() > done and text[m.start() - 1] == " ")
        start = _run_start(text, done, name_end, NAME_CHARACTERS - {"%", "+"})
        if start < name_end:
            yield "email", start, m.end()
            done = m.end()
    for kind, pattern in LOOSE:
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def candidates(text: str) -> list[tuple[str, int, int, bool, int]]:
    """Proposed spans in order: kind, start, end, whether exact, and the votes as bits."""
    exact = set(exact_spans(text))
    taken = sorted((a, b) for _, a, b in exact)
    starts = [a for a, _ in taken]
    # The furthest end of all exact spans up to each one.
    reach = [0, *accumulate((b for _, b in taken), max)]
    spans = {(*s, True) for s in exact}
    spans.update((k, a, b, False) for k, a, b in loose_spans(text) if reach[bisect_left(starts, b)] <= a)
    ordered = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    lines, line, at = [], -1, 0
    for _, start, _, _ in ordered:
        line, at = max(line, text.rfind("\n", at, start)), start
        lines.append(line)
    finds = Counter(lines)
    return [(k, a, b, e, _votes(text, k, a, b, finds[x] > 1)) for (k, a, b, e), x in zip(ordered, lines)]


def _votes(text: str, kind: str, start: int, end: int, in_company: bool) -> int:
    found = text[start:end]
    around = text[start - 1 : start] if start else "", text[end : end + 1]
    known = GAZETTEER.get(kind, ())
    votes = (
        STRICT[kind].fullmatch(found) is not None,
        found.lower().endswith(known) if kind == "email" else found.startswith(known) if known else True,
        CONTEXT[kind].search(text, max(0, start - 40), start) is not None,
        not any(c.isalnum() or c in "-./_" for c in around),
        in_company,
    )
    return sum(1 << i for i, v in enumerate(votes) if v)


def labeler_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that each pattern of votes marks personal data, by expectation-maximisation.

    Each labeler has one rate of saying yes to personal data and one of saying
    yes to other text.  The start, at a majority vote, tells the classes apart.
    """
    truth = (votes.mean(axis=1) + 0.5) / 2
    for _ in range(rounds):
        weight = np.stack([truth, 1 - truth]) * counts
        total = weight.sum(axis=1)
        rates = (weight @ votes + 1) / (total[:, None] + 2)
        logs = np.log(rates) @ votes.T + np.log(1 - rates) @ (1 - votes).T + np.log((total + 1) / (total.sum() + 2))[:, None]
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(new - truth).max() < 1e-9:
            return new
        truth = new
    return truth


def span_classifier(features: np.ndarray, truth: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probabilities of a ridge logistic regression on soft labels, by Newton steps."""
    x = np.column_stack([np.ones(len(features)), features])
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        gradient = x.T @ (counts * (truth - p)) - beta
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(beta)), gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))


def accepted_patterns(found: DataFrame, cutoff: float) -> list[str]:
    """The ``kind:votes`` that the span classifier accepts."""
    spans = found.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.votes").count()
    rows = spans.collect()  # at most one row for each kind and pattern of votes
    if not rows:
        return []
    votes = np.array([[r.votes >> i & 1 for i in range(LABELERS)] for r in rows], float)
    kinds = np.array([[r.kind == k for k in KINDS] for r in rows], float)
    counts = np.array([r["count"] for r in rows], float)
    p = span_classifier(np.column_stack([votes, kinds]), labeler_model(votes, counts), counts)
    return [f"{r.kind}:{r.votes}" for r, x in zip(rows, p) if x >= cutoff]


def find_personal_data(docs: DataFrame, cutoff: float = 0.5, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every document.

    Returns the id, the number of exact spans of each kind and a digest of
    them, and all spans as ``kind:start:end`` in characters.
    """

    def prepare():
        def scan(texts: list[str | None]) -> dict[str, list]:
            out = {name: [] for name in (*(f"n_{k}" for k in EXACT), "base_sha256", "candidates")}
            for body in texts:
                found = candidates(body or "")
                exact = [c[:3] for c in found if c[3]]
                n = Counter(k for k, _, _ in exact)
                for k in EXACT:
                    out[f"n_{k}"].append(n[k])
                out["base_sha256"].append(digest(joined_spans(exact, KINDS)))
                out["candidates"].append([dict(zip(("kind", "start", "end", "exact", "votes"), c)) for c in found])
            return out

        return scan

    fields = ", ".join(f"n_{k} long" for k in EXACT)
    fields += ", base_sha256 string, candidates array<struct<kind string, start int, end int, exact boolean, votes int>>"
    found = materialize(map_texts(docs, prepare, fields, (id_col,), text), "personal-data")
    good = F.array(*[F.lit(x) for x in accepted_patterns(found, cutoff)]).cast("array<string>")
    stays = F.filter("candidates", lambda c: c["exact"] | F.array_contains(good, F.concat_ws(":", c["kind"], c["votes"])))
    spans = F.transform(stays, lambda c: F.concat_ws(":", c["kind"], c["start"], c["end"]))
    return found.withColumn("spans", F.array_join(spans, ",")).drop("candidates")
