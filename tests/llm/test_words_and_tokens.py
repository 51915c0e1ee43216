"""Spelling variants, token alignment and packing against plain computations, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vaultline.llm import packing, spelling_variants, token_alignment
from vaultline.llm.remembered import PartMemory
from vaultline.session import materialize

SCHEMA = "doc_id long, text string, piece string, length string, word string, block string, n string"
ODD = [
    None, "", " ", "  a  b ", "one", "\n\n a\n b\t\nc ", "x" * 5_000, "word " * 3_000, "é漢字😀 ﬁ x́ ́", "a▁b", "a\x00b \x1c c\x85d ᠎ e",
    "漢字かな交じり文" * 400, "<|endoftext|> <s> </s><|startoftext|> it's I'LL 12345", "\r\n\r\n  indented\r\n", "a b　c  d", "ÀÉÎ àéî straße",
]


def invented(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = "tion ing er ous the an re lich keit que ment ció é".split()
    return "".join("".join(rng.choices(syllables, k=rng.randint(1, 5))) + rng.choice([" ", " ", " ", ", ", ".\n", "  ", "'s "]) for _ in range(words))


TEXTS = [*ODD, *(invented(i, 40 * (i % 9)) for i in range(60))]


@pytest.fixture(scope="module")
def docs(spark):
    """With null and repeated ids, a repeated row and columns named like results."""
    rows = [(None if i == 30 else i // 2 * 2 if i > 50 else i, t, "x", "y", None, "z", "0") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# --- spelling variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_words(rows, damaged):
    found = Counter()
    for key, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
            found[word if h % damaged else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    return {w: n for w, n in found.items() if len(w) >= 7 and n >= 2}


def test_words_and_variants_equal_a_plain_search(docs, rows):
    words = plain_words(rows, 5)
    got = {r["word"]: r for r in spelling_variants.group_variants(spelling_variants.count_words(docs, damaged=5), factor=2).collect()}
    assert {w: r["n"] for w, r in got.items()} == words
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    forms = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    forms = {w: f for w, f in forms.items() if words[f] >= 2 * words[w]}
    assert len(forms) > 20
    for w, r in got.items():
        root = w
        while root in forms:
            root = forms[root]
        assert (r["n_near"], r["form"], r["form_n"], r["root"]) == (len(near[w]), forms.get(w), words.get(forms.get(w)), root)


def test_every_edit_shares_a_signature():
    rng = random.Random(4)
    for _ in range(300):
        word = "".join(rng.choices("aabceé", k=rng.randint(7, 14)))
        at, letter = rng.randrange(len(word) + 1), rng.choice("abzé")
        for other in (word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :] if at < len(word) else word):
            longer, plain = spelling_variants.signatures([word, other])
            shared = longer[1] if len(other) > len(word) else plain[1]
            assert set(shared.tolist()) & set(plain[0].tolist())


def test_forms_are_followed_to_the_last_and_ties_go_to_the_first_word(spark):
    chain = ["lanternsss", "lanternss", "lanterns", "lantern"]
    rows = [(w, 10**i) for i, w in enumerate(chain)] + [("mantern", 1000), ("gardens", 3)]
    got = {r["word"]: r for r in spelling_variants.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert [got[w]["root"] for w in chain] == ["lantern"] * 4
    assert got["mantern"]["form"] is None and got["gardens"]["root"] == "gardens" and got["gardens"]["n_near"] == 0
    tied = spark.createDataFrame([("baaaaaa", 50), ("aaaaaaa", 5), ("abaaaaa", 50)], "word string, n long")
    assert {r["word"]: r["form"] for r in spelling_variants.group_variants(tied).collect()}["aaaaaaa"] == "abaaaaa"


# --- token alignment


def plain_alignment(rows):
    first = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    names = {i: t for t, i in first.get_vocab().items()}
    values = token_alignment.byte_values()
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))

    def piece_bytes(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    documents, holders = [], Counter()
    for _, text in rows:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        bytes_a, bytes_b = [bytes(values[c] for c in names[i]) for i in a], [piece_bytes(i) for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            documents.append(None)
            continue
        cuts = sorted(set(np.cumsum([*map(len, bytes_a)]).tolist()) & set(np.cumsum([*map(len, bytes_b)]).tolist()))
        grouped = defaultdict(lambda: ([], []))
        for side, ids, parts in ((0, a, bytes_a), (1, b, bytes_b)):
            for i, end in zip(ids, np.cumsum([*map(len, parts)])):
                grouped[int(np.searchsorted(cuts, end))][side].append(i)
        links = Counter((x, y) for left, right in grouped.values() for x in left for y in right)
        digest = hashlib.sha256(";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for _, g in sorted(grouped.items())).encode())
        holders.update(links.keys())
        documents.append((len(a), len(b), len(grouped), links, digest.hexdigest()))
    highest = defaultdict(int)
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    for (key, _), d in zip(rows, documents):
        if d is None:
            yield key, 0, 0, 0, 0, 0, 0, ""
            continue
        n_a, n_b, n_groups, links, digest = d
        best = sum(n for p, n in links.items() if holders[p] == highest[p[0]])
        yield key, n_a, n_b, n_groups, sum(links.values()), best, sum(n * holders[p] for p, n in links.items()), digest


@pytest.mark.parametrize("block_pairs", [2_000_000, 300])
def test_alignment_equals_a_plain_computation(docs, rows, block_pairs):
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    aligned = materialize(token_alignment.align_texts(docs, block_pairs=block_pairs), "aligned")
    got = Counter(tuple(r) for r in token_alignment.score_links(aligned).select(*columns).collect())
    assert got == Counter(plain_alignment(rows))
    assert sum(n for r, n in got.items() if r[1]) > 60


def test_groups_end_at_every_shared_cut():
    rng = random.Random(1)
    for n in [*range(1, 30), 3_000]:
        a, b = (sorted({*rng.sample(range(1, n + 1), rng.randint(1, n)), n}) for _ in "ab")
        found = token_alignment.groups(a, b)
        assert [a[g[1] - 1] for g in found] == [b[g[3] - 1] for g in found] == sorted(set(a) & set(b))
        assert [g[0] for g in found] == [0, *(g[1] for g in found[:-1])] and [g[2] for g in found] == [0, *(g[3] for g in found[:-1])]


def test_groups_of_many_parts_are_found_at_once():
    # Two parts of 3 and 2 tokens by one vocabulary, 2 and 2 by the other.
    found = token_alignment.groups([2, 4, 7, 9, 12], [4, 7, 8, 12], np.array([[0, 3, 0, 2], [3, 5, 2, 4]]))
    assert found.tolist() == [[0, 2, 0, 1], [2, 3, 1, 2], [3, 5, 2, 4]]


# --- packing


def test_pieces_hold_the_documents_tokens_and_sequences_have_no_gaps(docs, rows):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    expected = Counter()
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 64):
            piece = np.array(ids[start : start + 64], "<u4").tobytes()
            expected[key, start // 64, start, len(piece) // 4, zlib.crc32(piece)] += 1
    packed = packing.pack_documents(docs, size=64).collect()
    assert Counter(tuple(r)[:5] for r in packed) == expected
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.01 * sum(r["length"] for r in packed) / 64 + 1


def test_plans_use_every_piece_and_hardly_any_room_in_vain():
    rng = np.random.default_rng(0)
    for lengths in (rng.integers(1, 2049, 20_000), np.minimum(rng.lognormal(6, 1.2, 50_000).astype(int) + 1, 2048)):
        counts = {int(n): int(k) for n, k in zip(*np.unique(lengths, return_counts=True))}
        plan, used = packing.plan_sequences(counts, 2048), Counter()
        for alike, taken in plan:
            assert sum(taken) <= 2048
            for n in taken:
                used[n] += alike
        assert used == counts
        assert sum(alike for alike, _ in plan) <= 1.005 * lengths.sum() / 2048 + 1
    # Very many equal pieces cost no more than one.
    assert packing.plan_sequences({700: 10**12}, 2048) == [(10**12 // 2, (700, 700))]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert packing.pack_documents(none).count() == 0
    assert token_alignment.align_documents(none).count() == 0
    assert spelling_variants.group_variants(spelling_variants.count_words(none)).count() == 0


def test_memory_drops_parts_by_weight_and_finds_all():
    made = []
    memory = PartMemory(lambda parts: [made.append(p) or len(p) for p in parts], characters=1_000)
    for i in range(50):
        texts = [["often", "x" * (i * 10)]]
        memory.learn(texts)
        assert [memory[p] for p in texts[0]] == [5, i * 10]
    assert made.count("often") == 1 and len(memory) < 20


def test_pieces_come_with_their_ids(spark):
    text = "the river and the LAMP, the lamp!"
    ids = Tokenizer.from_file(vocabulary("word_bpe_49k.json")).encode(text, add_special_tokens=False).ids
    got = packing.cut_pieces(spark.createDataFrame([(7, text)], "doc_id long, text string"), size=4, end=9).orderBy("piece").collect()
    assert np.frombuffer(b"".join(r["ids"] for r in got), "<u4").tolist() == [*ids, 9]


def test_a_word_is_tokenized_once_for_all_cases_and_signs_behind_it():
    tokenizer = packing.PartTokenizer(open(vocabulary("word_bpe_49k.json"), encoding="utf-8").read())
    texts = ["Lantern, lantern!!\nLANTERN $$$ lantern.", "lantern?) Lantern***"]
    assert len([*tokenizer.encode(texts)]) == 2
    assert [p for p in tokenizer.known if "lantern" in p.lower()] == ["lantern"]


def test_signs_and_capitals_are_split_off_without_changing_ids():
    # Made up for the test: marks that compose with one case only, special tokens in capitals and behind words.
    texts = [*TEXTS, "J̌ H̱. W̊, KK!", "A<|ENDOFTEXT|> b<|endoftext|> c", "it's IT'S. x'' x'. 'S", "Éa,, ÀB!! İI. ΣΑΣ, a_ a_b a≠ a≠", "a\r. b\t! C\x1c."]
    text_tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    expected = [text_tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    tokenizer = packing.PartTokenizer(text_tokenizer.to_str())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode([t or "" for t in texts])] == expected
