"""Finding secrets in texts, also inside encoded and compressed layers.

Every text starts a worklist.  A layer taken from it is searched for secrets
and for parts that are URL, Unicode or base64 encoded, or compressed; each part
decodes to a new layer, until none is left.  Equal layers are read once, so
layers that decode to each other end, but every place where a layer occurs is
kept.  Every character of a layer knows the piece of the outer text it came
from; secrets rise from there to all places in the original text.

Null texts count as empty.  Repeated rows each get their row.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from array import array
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import zstandard
from pyspark.sql import DataFrame

from vaultline.llm.texts import Span, digest, joined_spans, map_texts

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: With greedy matching, a run is long enough from its first character or not at all.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

ESCAPE = re.compile(
    r"(?P<url>(?:%[0-9A-Fa-f]{2})+)|\\u(?P<u>[0-9A-Fa-f]{4})|\\x(?P<x>[0-9A-Fa-f]{2})"
    r"|&#(?P<dec>[0-9]{1,7});|&#x(?P<hex>[0-9A-Fa-f]{1,6});"
)
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: A further line of wrapped base64, also quoted, indented or with its line break escaped; nothing else stands in it.
NEXT_LINE = re.compile(
    r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*(?P<run>[A-Za-z0-9+/_-]+)(?=={0,2}[\x20\t]*(?:[\r\n\"'`<)\]},;\\]|$))"
)
#: Compressed data begins with one of these.
MAGIC = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda", b"BZh", b"\xfd7zXZ", b"\x28\xb5\x2f\xfd")
#: Secrets and encodings are ASCII, and the shortest (token=, and 8 characters) has 14.
ASCII = re.compile(rb"[\t\r\n\x20-\x7e]{14}")
WIDE = re.compile(rb"(?:[\t\r\n\x20-\x7e]\0){13,}[\t\r\n\x20-\x7e]")
#: Compressed bytes unfolded at a time.
FED = 256
#: Bytes of a compressed layer that are read at a time, and how many of them come along to the next.
LAYER_LIMIT, OVERLAP = 64 << 20, 1 << 20


@dataclass
class Layer:
    """Decoded text, and where in the outer text each character starts and ends."""

    text: str
    starts: Sequence[int]
    ends: Sequence[int]


def secrets_in(text: str) -> Iterator[Span]:
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 8:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def _characters(data: bytes) -> list[tuple[str, int, int]]:
    """UTF-8 characters with their first byte and the one after their last; bad bytes stand alone."""
    found, at = [], 0
    while at < len(data):
        for width in (1, 2, 3, 4):
            try:
                found.append((data[at : at + width].decode(), at, at + width))
                break
            except UnicodeDecodeError:
                continue
        else:
            found.append(("�", at, at + 1))
        at = found[-1][2]
    return found


def _unescaped(text: str) -> Iterator[Layer]:
    """Lines with URL or Unicode escapes, as plain text."""
    done = 0
    for first in ESCAPE.finditer(text):
        if first.start() < done:
            continue
        begin = text.rfind("\n", 0, first.start()) + 1
        done = text.find("\n", begin)
        done = len(text) if done < 0 else done
        out, starts, ends = [], array("q"), array("q")
        at = begin
        for m in ESCAPE.finditer(text, begin, done):
            out.append(text[at : m.start()])
            starts.extend(range(at, m.start()))
            ends.extend(range(at + 1, m.start() + 1))
            at = m.end()
            if m["url"]:
                for c, a, b in _characters(bytes.fromhex(m["url"].replace("%", ""))):
                    out.append(c)
                    starts.append(m.start() + 3 * a)
                    ends.append(m.start() + 3 * b)
            else:
                code = int(m["dec"]) if m["dec"] else int(m["u"] or m["x"] or m["hex"], 16)
                plain = code < 0x110000 and not 0xD800 <= code < 0xE000
                out.append(chr(code) if plain else "�")
                starts.append(m.start())
                ends.append(at)
        out.append(text[at:done])
        starts.extend(range(at, done))
        ends.extend(range(at + 1, done + 1))
        yield Layer("".join(out), starts, ends)


def _unpacker(data: bytes):
    if data.startswith(b"\x28\xb5\x2f\xfd"):
        return zstandard.ZstdDecompressor().decompressobj()
    if data.startswith(b"BZh"):
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if data.startswith(b"\xfd7zXZ") else zlib.decompressobj(47)


def _inflate(data: bytes) -> Iterator[tuple[bytes, int, bool]]:
    """What the compressed members at the start unfold to, where they end and if the last is complete.

    Large ones come in overlapping pieces, and only the last is shorter than ``LAYER_LIMIT``.
    """
    out, size, at, complete = [], 0, 0, False
    while data.startswith(MAGIC, at):
        unpack, begin = _unpacker(data[at : at + 8]), at
        try:
            while at < len(data) and not unpack.eof:
                out.append(unpack.decompress(data[at : at + FED]))
                at = min(at + FED, len(data))
                size += len(out[-1])
                if size >= LAYER_LIMIT:
                    piece = b"".join(out)
                    out = [piece[-OVERLAP:]]
                    size = len(out[0])
                    yield piece, at, False
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError, EOFError):
            at, complete = max(at, begin + 1), False
            break
        at, complete = at - len(unpack.unused_data), unpack.eof
        # Members can be padded with zeros.
        while data.startswith(b"\0", at):
            at += 1
    yield b"".join(out), at, complete


def _texts(data: bytes) -> Iterator[tuple[str, range | None]]:
    """Data as UTF-8, and the ASCII in UTF-16 of either byte order; nothing if no secret fits in.

    With each text comes the byte of every character; None if some take several
    bytes.  Characters besides can be any, also control characters; bytes that
    are no text become surrogates.
    """
    if ASCII.search(data):
        yield data.decode(errors="surrogateescape"), range(len(data)) if data.isascii() else None
    for m in WIDE.finditer(data):
        yield m[0][::2].decode(), range(m.start(), m.end(), 2)


def _all_text(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return bool(WIDE.search(data))
    return True


def _blocks(text: str) -> Iterator[list[range]]:
    """Base64, as the places of its lines: full ones of one width, and a last one that can be shorter.

    The first can be shorter too, if something stands before it in its line.
    """
    at = 0
    while first := BASE64.search(text, at):
        lines, at = [range(*first.span())], first.end()
        before = first.start()
        while before and text[before - 1] in "\x20\t>":
            before -= 1
        inline = before and text[before - 1] != "\n"
        while more := NEXT_LINE.match(text, at):
            line, width = range(*more.span("run")), len(lines[-1])
            if len(line) > width and (len(lines) > 1 or not inline):
                break
            lines.append(line)
            at = more.end()
            if len(line) < width:
                break
        yield lines


def _from_base64(text: str, lines: list[range]) -> bytes:
    run = "".join(text[r.start : r.stop] for r in lines)
    run = run[: len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run.replace("-", "+").replace("_", "/") + "=" * (-len(run) % 4))


def _plain(data: bytes, places: Sequence[int]) -> Iterator[Layer]:
    """Text in data whose base64 characters stand at ``places``."""
    for text, starts in _texts(data):
        if starts is None:
            widths = (1 if c < "\x80" or "\udc80" <= c <= "\udcff" else 2 if c < "\u0800" else 3 if c < "\U00010000" else 4 for c in text)
            at = array("q", accumulate(widths, initial=0))
            starts, ends = at[:-1], at[1:]
        else:
            ends = range(starts.start + 1, starts.stop + 1, starts.step)
        # Three bytes fill four characters.
        yield Layer(text, array("q", (places[a * 4 // 3] for a in starts)), array("q", (places[(b * 4 + 2) // 3 - 1] + 1 for b in ends)))


def _unpacked(outer: str, large: set[Span], broken: list[int]) -> Iterator[Layer]:
    """Text and compressed text in base64.

    Secrets in compressed layers too large to keep go to ``large``, the places
    of layers that break off before their end to ``broken``.
    """
    for lines in _blocks(outer):
        while lines:
            data, places = _from_base64(outer, lines[:1]), lines[0]
            alone = len(lines) == 1
            if not alone and data.startswith(MAGIC):
                # A line can be compressed by itself.
                _, used, complete = deque(_inflate(data), maxlen=1)[0]
                alone = complete and used == len(data)
            if not alone:
                data, places = _from_base64(outer, lines), array("q", chain.from_iterable(lines))
            if data.startswith(MAGIC):
                kinds = set()
                for inner, used, complete in _inflate(data):
                    if len(inner) >= LAYER_LIMIT:
                        for text, _ in _texts(inner):
                            kinds.update(kind for kind, _, _ in hidden_secrets(text)[0].union(secrets_in(text)))
                if inner:
                    stop = places[min((used * 4 + 2) // 3, len(places)) - 1] + 1
                    large.update((kind, places[0], stop) for kind in kinds)
                    if not complete:
                        broken.append(places[0])
                    for text, _ in _texts(inner):
                        yield Layer(text, _Same(places[0]), _Same(stop))
                    lines = [r for r in lines if r.start >= stop]
                    continue
            if len(lines) > 1 and len(lines[0]) < len(lines[1]) and not _all_text(data):
                # The first line doesn't belong to the others.
                yield from _plain(_from_base64(outer, lines[:1]), lines[0])
                lines = lines[1:]
                continue
            yield from _plain(data, places)
            if len(lines) == 1 or _all_text(data):
                break
            # Lines of their own: those that don't begin with a group of four are misread in the whole.
            packed = (k for k, r in enumerate(lines) if k and _from_base64(outer, [r[:8]]).startswith(MAGIC))
            after = next(packed, len(lines))
            for k, r in enumerate(lines[:after]):
                if k * len(lines[0]) % 4:
                    yield from _plain(_from_base64(outer, [r]), r)
            lines = lines[after:]


class _Same(Sequence):
    """One place for every character of a layer."""

    def __init__(self, place: int):
        self.place = place

    def __getitem__(self, at):
        return self.place

    def __len__(self) -> int:
        return 0


def hidden_secrets(text: str) -> tuple[set[Span], int, int]:
    """Secrets below the surface, the number of different layers read and of those that break off."""
    # Each layer's text, with the outer texts it was decoded from.
    places: dict[str, list[tuple[str, Layer]]] = {text: []}
    work, broken = deque([text]), []
    found, known = set(), set()
    while work:
        outer = work.popleft()
        large: set[Span] = set()
        inner = list(_unpacked(outer, large, broken))
        if "%" in outer or "\\" in outer or "&#" in outer:
            inner += _unescaped(outer)
        for layer in inner:
            if layer.text not in places:
                places[layer.text] = []
                work.append(layer.text)
            places[layer.text].append((outer, layer))
        known.update((outer, span) for span in large)
        if outer is text:
            found |= large
    known.update((layer, span) for layer in places if places[layer] for span in secrets_in(layer))
    rising = list(known)
    while rising:
        inside, (kind, a, b) = rising.pop()
        for outer, layer in places[inside]:
            span = kind, layer.starts[a], layer.ends[b - 1]
            if outer is text:
                found.add(span)
            if (outer, span) not in known:
                known.add((outer, span))
                rising.append((outer, span))
    return found, len(places) - 1, len(broken)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every document.

    Returns the id; the number of each kind in the plain text and a digest of
    their spans; all spans, hidden ones included; the number of layers read and
    of compressed ones that break off before their end.  Spans are ``kind:start:end`` in characters.
    """

    def prepare():
        def scan(texts: list[str | None]) -> dict[str, list]:
            rows = []
            for body in texts:
                body = body or ""
                plain = list(secrets_in(body))
                hidden, layers, broken = hidden_secrets(body)
                n = Counter(kind for kind, _, _ in plain)
                rows.append((n["assign"], n["access"], n["hex"], digest(joined_spans(plain, KINDS)),
                             joined_spans(hidden.union(plain), KINDS), layers, broken))
            names = ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_layers", "n_sealed")
            return {name: [r[i] for r in rows] for i, name in enumerate(names)}

        return scan

    fields = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_layers long, n_sealed long"
    return map_texts(docs, prepare, fields, (id_col,), text)


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text", mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; null texts stay null."""
    others = [c for c in docs.columns if c != text]

    def prepare():
        def hide(body: str | None) -> str | None:
            if not body:
                return body
            spans = sorted((a, b) for _, a, b in hidden_secrets(body)[0].union(secrets_in(body)))
            out, at = [], 0
            for a, b in spans:
                if a >= at:
                    out += [body[at:a], mask]
                at = max(at, b)
            return "".join([*out, body[at:]])

        return lambda texts: {text: [hide(t) for t in texts]}

    return map_texts(docs, prepare, f"`{text}` string", others, text).select(*docs.columns)
