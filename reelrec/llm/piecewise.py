"""Fingerprints of texts that survive edits, by context-triggered piecewise hashing.

A hash rolls over the bytes of a text and ends a piece wherever it is small
enough, so an edit moves only the ends near it.  The fingerprint has a short code
for each piece, at the finest piece size that gives at most ``PIECES`` ends and at
the next ``SIZES - 1`` doublings of it.  Fingerprints are compared at the finest
size that both have, by the edit distance between their codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

WINDOW = 7
PIECES = 64
SIZES = 3
#: So many ends may have the same hash; a line repeated a thousand times does not fill the fingerprint.
REPEATS = 4
#: Bytes of a text that are hashed at a time.
SLICE = 1 << 20
FACTOR, MIXER = np.uint32(0x08088405), np.uint32(0x9E3779B1)
DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _rolled(data: np.ndarray) -> np.ndarray:
    """The hash of the ``WINDOW`` bytes up to each byte."""
    own = data.astype(np.uint32) + np.uint32(1)
    rolled = own.copy()
    for back in range(1, WINDOW):
        own = own * FACTOR
        rolled[back:] += own[:-back]
    rolled ^= rolled >> np.uint32(15)
    rolled *= MIXER
    return rolled ^ (rolled >> np.uint32(13))


def _ends(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that end pieces of about ``2 ** size`` bytes, ascending, and the place of each."""
    hashes, places = [], []
    for start in range(0, len(data), SLICE):
        before = min(start, WINDOW - 1)
        rolled = _rolled(data[start - before : start + SLICE])[before:]
        found = np.flatnonzero(rolled < np.uint32(1 << (32 - size)))
        hashes.append(rolled[found])
        places.append(found + start)
    if not hashes:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    found = np.concatenate(hashes)
    order = np.argsort(found, kind="stable")
    found = found[order]
    kept = np.arange(len(found)) - np.searchsorted(found, found) < REPEATS
    return found[kept], np.concatenate(places)[order][kept]


def _codes(data: bytes, ends: np.ndarray) -> str:
    cuts = [0, *(np.sort(ends) + 1).tolist()]
    if cuts[-1] < len(data):
        cuts.append(len(data))
    found = [crc32(data[a:b]) for a, b in zip(cuts, cuts[1:])]
    return "".join([DIGITS[c & 63] + DIGITS[c >> 6 & 63] for c in found])


def fingerprint_of(text: str) -> str:
    """``size:codes:codes...``: two characters for each piece, at piece sizes from ``2 ** size`` up."""
    data = text.encode("utf-8", "surrogatepass")
    array = np.frombuffer(data, np.uint8)
    # Sizes far below the one that will fit are not looked at, unless the text repeats itself so much that few ends differ.
    size = max(1, (len(data) // (16 * PIECES)).bit_length())
    hashes, places = _ends(array, size)
    while len(hashes) <= PIECES and size > 1:
        size = max(1, size - 3)
        hashes, places = _ends(array, size)
    while np.searchsorted(hashes, 1 << (32 - size)) > PIECES:
        size += 1
    counts = [int(np.searchsorted(hashes, 1 << (32 - size - i))) for i in range(SIZES)]
    return ":".join([str(size), *(_codes(data, places[:n]) for n in counts)])


def _in_common(a: list[str], b: list[str]) -> int:
    """The length of the longest common subsequence; bit i of a number stands for place i of ``a``."""
    places: dict[str, int] = {}
    for i, code in enumerate(a):
        places[code] = places.get(code, 0) | 1 << i
    everywhere = row = (1 << len(a)) - 1
    for code in b:
        met = row & places.get(code, 0)
        row = ((row + met) | (row - met)) & everywhere
    return len(a) - row.bit_count()


def likeness_of(a: str, b: str) -> float:
    """1 for equal fingerprints, down to 0 for those without a common piece or piece size.

    Between them it is 1 - distance / codes, where the distance counts the codes to
    insert or delete.
    """
    if a == b:
        return 1.0
    (size, *own), (other, *codes) = a.split(":"), b.split(":")
    apart = int(size) - int(other)
    if abs(apart) >= SIZES:
        return 0.0
    pairs = [[x[i : i + 2] for i in range(0, len(x), 2)] for x in (own[max(0, -apart)], codes[max(0, apart)])]
    total = sum(map(len, pairs))
    return 2 * _in_common(*pairs) / total if total else 0.0


@F.pandas_udf(StringType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of each whole text; a null text counts as empty, and equal texts have equal fingerprints."""
    for batch in texts:
        yield pd.Series([fingerprint_of(t or "") for t in batch], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """How alike two fingerprints are, from 0 to 1; null if one is null."""
    for a, b in pairs:
        yield pd.Series([None if x is None or y is None else likeness_of(x, y) for x, y in zip(a, b)], dtype=float)
