"""Tokenizing many texts with the parts they share encoded once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

TOKENIZER_DIR = "TOKENIZER_DIR"
#: A control character that stands between parts encoded together.
MARK = "\x01"
ENDINGS = (".", ",")
#: Parts encoded at a time; the tokenizer takes longer over each part of a long text.
TOGETHER = 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, or else in the folder that the environment names."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)


class PartCache(dict):
    """What ``value(part, ids)`` makes of parts of texts, each encoded once while it is remembered.

    New parts are encoded many at a time, with ``separator``, which holds
    ``MARK``, behind each: the tokenizer must split there whatever the parts are.
    Values of neighbouring parts must add up.
    """

    def __init__(self, path: str, value: Callable[[str, np.ndarray], object], separator: str, parts: int = 500_000, chars: int = 16_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.value, self.separator, self.parts, self.chars, self.held = Tokenizer.from_file(path), value, separator, parts, chars, 0
        between = self.ids(f"a{separator}")[len(self.ids("a")) :]
        self.mark, self.before = between[-1], len(between) - 1

        self.ends = {c: value(c, self.ids(c)) for c in ENDINGS}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def unknown(self, parts: set[str]) -> set[str]:
        # One lookup a part: set.difference would walk the whole cache, as this is not a plain dict.
        return {p for p in parts if p not in self}

    def learn(self, parts: Iterable[str]) -> None:
        """Encode those of ``parts`` that are not remembered; all of them are when this returns."""
        parts = set(parts)
        new = self.unknown(parts)
        if len(self) + len(new) > self.parts or self.held > self.chars:
            self.clear()
            new, self.held = parts, 0
        # A full stop or comma after a letter is a token of its own: such parts are put together from the rest.
        ended = [p for p in new if p[-1:] in ENDINGS and p[-2:-1].isalpha()]
        new = self.unknown(new.difference(ended) | {p[:-1] for p in ended})
        together = [p for p in new if MARK not in p]
        for at in range(0, len(together), TOGETHER):
            some = together[at : at + TOGETHER]
            ids = self.ids("".join([p + self.separator for p in some]))
            ends = np.flatnonzero(ids == self.mark)
            starts = [0, *(ends[:-1] + 1).tolist()]
            for part, a, b in zip(some, starts, (ends - self.before).tolist(), strict=True):
                self[part] = self.value(part, ids[a:b])
        for part in new.difference(together):
            self[part] = self.value(part, self.ids(part))
        for part in ended:
            self[part] = self[part[:-1]] + self.ends[part[-1]]
        self.held += sum(map(len, new)) + sum(map(len, ended))


@lru_cache(maxsize=1)
def part_cache(path: str, value: Callable[[str, np.ndarray], object], separator: str) -> PartCache:
    """The ``PartCache`` that all tasks of a Python worker share, one after another; ``value`` is a function of a module."""
    return PartCache(path, value, separator)
