"""Results by part of a text, kept within a task so that frequent parts are worked out once."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable
from itertools import chain, filterfalse

#: Characters that a task remembers at least before it drops older parts; each part counts for some more.
CHARACTERS = 12_000_000
#: What a part costs beside its characters.
EACH = 48


class PartMemory(dict):
    """Results by part, computed for all new parts of a batch together.

    Parts are weighed, so a few very long ones take no more memory than many
    short ones.  When the memory is full, parts that haven't come up since the
    last time are dropped.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], characters: int = CHARACTERS):
        super().__init__()
        self.compute, self.characters = compute, characters
        self.older: dict = {}
        self.weight = 0

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Make every part of ``texts`` (lists of parts) available by key."""
        self._make_room()
        self._add(set(filterfalse(self.__contains__, chain.from_iterable(texts))))

    def results(self, texts: list[list[str]]) -> list[list]:
        """The results of all parts of each text, in order; known parts are looked up only once."""
        self._make_room()
        found = [[*map(self.get, parts)] for parts in texts]
        missing = [[i for i, result in enumerate(results) if result is None] for results in found]
        self._add({parts[i] for parts, places in zip(texts, missing) for i in places})
        for parts, results, places in zip(texts, found, missing):
            for i in places:
                results[i] = self[parts[i]]
        return found

    def _make_room(self) -> None:
        if self.weight > self.characters:
            self.older = dict(self)
            self.clear()
            self.weight = 0

    def _add(self, new: set[str]) -> None:
        self.weight += sum(map(len, new)) + EACH * len(new)
        if self.older:
            again = new.intersection(self.older)
            self.update((p, self.older[p]) for p in again)
            new -= again
        ordered = list(new)
        # Results hold no cycles, so the collector needn't look through them while they are made.
        collects = gc.isenabled()
        gc.disable()
        try:
            self.update(zip(ordered, self.compute(ordered)))
        finally:
            if collects:
                gc.enable()
