"""The N best ways to cut a text into the pieces of a SentencePiece model, and back.

A text's pieces form a lattice in which a path scores the sum of its pieces'
scores.  A forward Viterbi pass finds the best score to every position.  A*
search then runs backwards from the end; the forward scores are exact
estimates of what is left, so it completes paths from best to worst and
expands nothing else.

Texts are cut first where no piece can cross, so the best path of a text joins
the best paths of its parts, and the next ones differ from it in few parts.

Null texts count as empty and have one empty path.  Repeated rows each get
their row.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from itertools import chain
from operator import itemgetter
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vaultline.llm.pieces import Vocabulary, model_bytes
from vaultline.llm.texts import map_texts

Path = tuple[float, tuple[int, ...]]

#: Below the worst piece's score, that of a character spelled in bytes.
UNKNOWN_PENALTY = 10.0
#: Memory for the best paths of parts in each worker process; twice this while older ones are kept.
PATH_BYTES = 160 << 20
#: What a part costs beside its characters and ids: its row and its place in the dictionary.
ROW_BYTES = 130
#: Parts of up to this many characters whose next best paths are remembered, and how many of them.
SHORT_PART, SHORT_PARTS = 40, 10_000


class Lattice:
    """Finds the best paths through the pieces of one part at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = {p: (vocabulary.scores[p], (i,)) for p, i in vocabulary.ids.items()}
        self.longest = max(map(len, self.pieces))
        self.unknown = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self.characters = {p for p in self.pieces if len(p) == 1}
        # By character, what can follow and the piece that ends here, if any.
        self.tree: dict[str, list] = {}
        for text, piece in self.pieces.items():
            following, node = self.tree, None
            for c in text:
                node = following.setdefault(c, [{}, None])
                following = node[0]
            node[1] = piece

    def spelled(self, character: str) -> tuple[float, tuple[int, ...]]:
        """A character without a piece, in bytes."""
        return self.unknown, tuple(self.vocabulary.byte_ids[b] for b in character.encode())

    def reach(self, part: str) -> tuple[list[float], list[float], list[tuple]]:
        """For each position: the best score to it, the score by its next best piece, and where its best piece starts and that piece."""
        size = len(part)
        best, second, back = [-math.inf] * (size + 1), [-math.inf] * (size + 1), [()] * (size + 1)
        best[0] = 0.0
        strange = not self.characters.issuperset(part)
        for start in range(size):
            here, following = best[start], self.tree
            if strange and part[start] not in self.characters:
                piece = self.spelled(part[start])
                second[start + 1], best[start + 1] = sorted((best[start + 1], here + piece[0]))
                if best[start + 1] == here + piece[0]:
                    back[start + 1] = start, piece
            for end, c in enumerate(part[start : start + self.longest], start + 1):
                node = following.get(c)
                if node is None:
                    break
                following, piece = node
                if piece:
                    score = here + piece[0]
                    if score >= best[end]:
                        second[end], best[end], back[end] = best[end], score, (start, piece)
                    elif score > second[end]:
                        second[end] = score
        return best, second, back

    def best_path(self, part: str) -> tuple[tuple[int, ...], float, float]:
        """The ids and score of the best path, and how much less the next one scores."""
        best, second, back = self.reach(part)
        at, loss, pieces = len(part), math.inf, []
        while at:
            loss = min(loss, best[at] - second[at])
            at, piece = back[at]
            pieces.append(piece[1])
        return tuple(chain.from_iterable(reversed(pieces))), best[-1], loss

    def best_paths(self, part: str, n: int) -> list[Path]:
        """The ``n`` best paths (fewer if there are no more), best first."""
        reach = self.reach(part)[0]
        ending: dict[int, list[tuple[float, int, tuple]]] = {}

        def edges(at: int) -> list[tuple[float, int, tuple]]:
            """The pieces that end at a position, best first: score of the best path through it, start, and piece."""
            if at not in ending:
                pieces = [(start, self.pieces.get(part[start:at])) for start in range(max(0, at - self.longest), at)]
                if not pieces[-1][1]:
                    pieces[-1] = at - 1, self.spelled(part[at - 1])
                ending[at] = sorted(((reach[start] + piece[0], start, piece) for start, piece in pieces if piece), reverse=True)
            return ending[at]

        # Backwards: estimate of the whole path, tie-breaker, position, which of
        # its edges comes next, and the score and pieces from there to the end.
        queue, made, found = [(-reach[-1], 0, len(part), 0, 0.0, None)], 0, []
        while queue and len(found) < n:
            estimate, _, at, choice, score, tail = heappop(queue)
            while at:
                # The best edge keeps the estimate, so it is followed at once;
                # the next best one waits in the queue.
                if choice + 1 < len(edges(at)):
                    made += 1
                    heappush(queue, (-(edges(at)[choice + 1][0] + score), made, at, choice + 1, score, tail))
                _, at, piece = edges(at)[choice]
                score, tail, choice = score + piece[0], (piece[1], tail), 0
            ids = ()
            while tail:
                ids += tail[0]
                tail = tail[1]
            found.append((-estimate, ids))
        return found


def join_paths(parts: list[list[Path]], losses: list[float], n: int) -> list[tuple[float, dict[int, int]]]:
    """The ``n`` best joint choices of one path per part.

    ``losses`` is what each part's second path scores below its first (infinite
    if there is none).  A choice is how much it scores below the best, and the
    parts in which it takes another path.  Only the n - 1 parts that lose least
    can be among them.
    """
    chosen: list[tuple[float, dict[int, int]]] = [(0.0, {})]
    for i in nsmallest(n - 1, range(len(parts)), key=losses.__getitem__):
        if losses[i] < math.inf:
            options = [(parts[i][0][0] - score, k) for k, (score, _) in enumerate(parts[i])]
            # Both are in order, so the k-th option can only follow the first n / k choices.
            joint = [(a + b, taken, k) for b, k in options for a, taken in chosen[: n // (k + 1)]]
            chosen = [(loss, {**taken, i: k} if k else taken) for loss, taken, k in nsmallest(n, joint, key=itemgetter(0))]
    return chosen


def spell(ids: Iterable[int], surface: list[bytes]) -> str:
    """The text of piece ids, without the space that encoding puts before it."""
    text = b"".join(map(surface.__getitem__, ids)).decode(errors="replace")
    return text[1:] if text[:1] == " " else text


class PartPaths(dict):
    """Best paths by part, worked out when a part first comes up; a part's value is its row in the columns.

    Parts are weighed with their paths, so a few long lines without spaces take
    no more memory than many short words.  When ``limit`` bytes are full, parts
    that don't come up again before the next time are dropped.
    """

    def __init__(self, lattice: Lattice, limit: int = PATH_BYTES):
        super().__init__()
        self.lattice, self.limit = lattice, limit
        self._begin()
        self.older, self.older_columns = {}, self.columns

    def _begin(self) -> None:
        self.weight = 0
        # Ids of all paths one after the other, where each ends, its score, and what the next one loses.
        self.columns = array("i"), array("q", [0]), array("d"), array("d")

    def make_room(self) -> None:
        """Start anew if the memory is full; rows looked up before then no longer hold."""
        if self.weight > self.limit:
            self.older, self.older_columns = dict(self), self.columns
            self.clear()
            self._begin()

    def __missing__(self, part: str) -> int:
        old = self.older.get(part)
        if old is None:
            path, score, loss = self.lattice.best_path(part)
        else:
            ids, ends, scores, losses = self.older_columns
            path, score, loss = ids[ends[old] : ends[old + 1]], scores[old], losses[old]
        ids, ends, scores, losses = self.columns
        ids.extend(path)
        ends.append(len(ids))
        scores.append(score)
        losses.append(loss)
        self.weight += getsizeof(part) + 4 * len(path) + ROW_BYTES
        self[part] = row = len(scores) - 1
        return row


@lru_cache(maxsize=1)
def remembered_paths(model: bytes) -> tuple[Vocabulary, Lattice, PartPaths, Callable[[str, int], list[Path]]]:
    """The vocabulary, its lattice, the best path of each part and the next ones of short parts, which a worker process keeps for the tasks that follow."""
    vocabulary = Vocabulary(model)
    lattice = Lattice(vocabulary)
    return vocabulary, lattice, PartPaths(lattice), lru_cache(SHORT_PARTS)(lattice.best_paths)


def encode_pieces(docs: DataFrame, model: str | None = None, n_best: int = 10, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The best segmentations of every document.

    Returns the id; ``pieces``, the ids of the best path; its ``score``; and
    ``others``, the next best paths, each as its score and its changes to
    ``pieces``: the ids that take the place of those from ``first`` up to
    ``until``; and ``lossless``, whether ``pieces`` decode to the text.
    """
    data = model_bytes(model)

    def prepare():
        vocabulary, lattice, known, short = remembered_paths(data)

        def encode(texts: list[str | None]) -> dict[str, list | pa.Array]:
            known.make_room()
            parts = [vocabulary.parts(t or "") for t in texts]
            rows = [np.fromiter(map(known.__getitem__, own), np.int64, len(own)) for own in parts]
            best, stops, gains, losses = map(np.asarray, known.columns)
            scores, others, ids, lossless = [], [], [np.empty(0, np.int32)], []
            for body, own, at in zip(texts, parts, rows):
                starts, lengths = stops[at], stops[at + 1] - stops[at]
                ends = np.cumsum(lengths)
                ids.append(best[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if own else 0)])
                lossless.append(spell(ids[-1].tolist(), vocabulary.surface) == (body or ""))
                scores.append(float(gains[at].sum()))
                others.append([])
                # Only the n - 1 parts that lose least can take another path.
                near = np.argsort(losses[at], kind="stable")[: n_best - 1].tolist()
                ways = [short(own[i], n_best) if len(own[i]) <= SHORT_PART else lattice.best_paths(own[i], n_best) for i in near]
                for loss, taken in join_paths(ways, losses[at[near]].tolist(), n_best)[1:]:
                    changed = sorted((near[i], ways[i][k][1]) for i, k in taken.items())
                    edits = [{"first": int(ends[i] - lengths[i]), "until": int(ends[i]), "ids": ids_} for i, ids_ in changed]
                    others[-1].append({"score": scores[-1] - loss, "edits": edits})
            offsets = pa.array(np.cumsum([len(x) for x in ids]).astype(np.int32))
            pieces = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
            return {"pieces": pieces, "score": scores, "others": others, "lossless": lossless}

        return encode

    fields = "pieces array<int>, score double, others array<struct<score double, edits array<struct<first int, until int, ids array<int>>>>>, lossless boolean"
    return map_texts(docs, prepare, fields, (id_col,), text)


def decode_pieces(encoded: DataFrame, model: str | None = None, id_col: str = "doc_id", pieces: str = "pieces") -> DataFrame:
    """The id and ``text`` of every row of piece ids; null pieces give a null text.

    Bytes that form no character become U+FFFD.  A space mark (U+2581) in the
    encoded text comes back as a space.
    """
    data = model_bytes(model)

    def prepare():
        surface = Vocabulary(data).surface

        return lambda rows: {"text": [None if ids is None else spell(ids, surface) for ids in rows]}

    return map_texts(encoded, prepare, "text string", (id_col,), pieces)
