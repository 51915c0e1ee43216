"""Texts of a megabyte and more in one line take seconds, bounded memory, and give the same results.

All secrets, addresses and numbers here are made up for the tests.
"""

import base64
import json
import os
import random
import re
import resource
import time
from multiprocessing import get_context

import pytest

from vaultline.llm.personal_data import candidates, exact_spans, loose_spans
from vaultline.llm.piece_paths import Lattice, PartPaths
from vaultline.llm.pieces import Vocabulary, model_bytes
from vaultline.llm.secret_scan import hidden_secrets, secrets_in

SECONDS, MEGABYTES = 60, 500


def words_of_base64(n: int) -> str:
    made = random.Random(1)
    return " ".join(base64.b64encode(made.randbytes(30)).decode() for _ in range(n))


LONG = {
    "digits": lambda: "7" * 1_000_000,
    "zeros": lambda: "0" * 1_000_000 + ".1.1.1",
    "letters": lambda: "a" * 1_000_000 + " (at) ",
    "addresses": lambda: " ".join(f"user{i}@example.com +1 555 01{i:06d}" for i in range(20_000)),
    "base64": lambda: words_of_base64(120_000),
    "json": lambda: json.dumps({f"k{i}": "café word word word word" for i in range(130_000)}),
}


def _scan(name: str, results) -> None:
    text = LONG[name]()
    before, start = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss, time.monotonic()
    found = len(candidates(text)), len(hidden_secrets(text)[0]), sum(1 for _ in secrets_in(text))
    results.put((found, time.monotonic() - start, (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) / 1024))


@pytest.mark.parametrize("name", LONG)
def test_long_lines_take_seconds_and_bounded_memory(name):
    context = get_context("spawn")
    results = context.Queue()
    worker = context.Process(target=_scan, args=(name, results))
    worker.start()
    try:
        found, seconds, megabytes = results.get(timeout=2 * SECONDS)
    finally:
        worker.kill()
    # A long run of digits, or of the letter a, reads as a hexadecimal secret.
    assert found == ({"zeros": 1, "addresses": 40_000}.get(name, 0), 0, int(name in ("digits", "zeros", "letters")))
    assert seconds < SECONDS and megabytes < MEGABYTES


def test_secrets_at_the_end_of_a_long_line_are_mapped_back():
    hidden = base64.b64encode(b"password = hunter2hunter2").decode()
    text = words_of_base64(2_000) + " " + hidden
    assert any(text[a:b] in hidden and kind == "assign" for kind, a, b in hidden_secrets(text)[0])
    escaped = "x" * 100_000 + "token%3Dabcdefgh1234"
    assert hidden_secrets(escaped)[0] == {("assign", 100_000, len(escaped))}


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPELLED = r"[A-Za-z0-9._-]+ ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]+ ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z]{2,}"


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = re.sub(r"\D", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def test_spans_equal_the_plain_patterns_on_random_texts():
    made = random.Random(5)
    bits = ["a", "Z9", "@", ".", "-", " ", "+", "%", "1", "0", "255", "256", "4242 4242 4242 4242", "(at)", "[at]", "(dot)",
            "+1 555 010 9999", "(", ")", "\n", "é", "com", "x.org"]
    for _ in range(20_000):
        text = "".join(made.choices(bits, k=made.randint(1, 16)))
        plain = {(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])}
        assert set(exact_spans(text)) == plain, text
        spelled = {("email", *m.span()) for m in re.finditer(SPELLED, text)}
        assert {s for s in loose_spans(text) if s[0] == "email"} == spelled, text


def test_paths_of_long_parts_are_dropped_by_weight():
    lattice = Lattice(Vocabulary(model_bytes(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))))
    known, made = PartPaths(lattice, limit=100_000), random.Random(3)
    lines = ["".join(chr(made.randint(0x4E00, 0x9FFF)) for _ in range(500)) for _ in range(200)]
    for line in lines * 2:
        known.make_room()
        row = known[line]
        ids, ends, scores, losses = known.columns
        assert (tuple(ids[ends[row] : ends[row + 1]]), scores[row], losses[row]) == lattice.best_path(line)
        assert known.weight < 110_000 and len(known) + len(known.older) < 150
