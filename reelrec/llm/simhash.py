"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the document's word
shingles.  Documents are linked when their fingerprints differ in few bits.

Links are found by multi-index hashing.  Two fingerprints within four bits agree
up to two bits in their upper half or up to one bit in their lower half.  Each
distinct fingerprint is entered in a table under every value within one bit of
either half: halves two bits apart meet at the value between them.  Fingerprints
that share an entry are compared over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrec.llm.components import connected_components
from reelrec.llm.stored import stored, tidy

WORDS = 4
BITS = 4
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes | None, words: int = WORDS) -> int:
    """The SimHash of UTF-8 ``text`` as a signed 64-bit integer; 0 without words."""
    tokens = (text or b"").translate(_LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate((len(t) + 1 for t in tokens), initial=-1))
    last = min(words, len(tokens))
    n, votes, hashed = len(tokens) - last + 1, np.zeros(64, np.int64), xxhash.xxh64_digest
    for at in range(0, n, 1 << 15):
        to = min(n, at + (1 << 15))
        digests = b"".join([hashed(joined[a + 1 : b], 42) for a, b in zip(ends[at:to], ends[at + last : to + last])])
        votes += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int = WORDS) -> DataFrame:
    """``(id, fingerprint)`` of every row, from its whole text."""

    @tidy
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, words) for t in batch], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), F.pandas_udf(simhash, "bigint")(F.col(text_col).cast("binary")).alias("fingerprint"))


def _entries():
    """Adds the table entries of each fingerprint: all values within one bit of either half."""
    flips = np.concatenate([[0], np.left_shift(np.uint64(1), np.arange(32, dtype=np.uint64))]).astype(np.uint64)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                own = batch.column(0).slice(at, 20_000).to_numpy(zero_copy_only=False).view(np.uint64)
                upper = (own >> np.uint64(32))[:, None] ^ flips
                lower = (own & np.uint64(0xFFFFFFFF))[:, None]
                # Halves one bit apart differ in parity: it is enough that the odd one looks at its neighbours.
                odd = (np.bitwise_count(lower[:, 0]) & 1).astype(bool)
                keys = [upper.ravel(), (lower[:, 0] | np.uint64(1 << 32)), ((lower[odd] ^ flips[1:]) | np.uint64(1 << 32)).ravel()]
                marks = [np.repeat(own, 33), own, np.repeat(own[odd], 32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(marks).view(np.int64))], ["entry", "fingerprint"]
                )

    return enter


def _linked(bits: int):
    """Links within each entry, from rows sorted by entry: one per fingerprint at most."""

    def tree(own: np.ndarray) -> list[tuple[int, int]]:
        """Links that connect all of ``own`` that chains of close fingerprints connect."""
        found, rest = [], own
        while len(rest) > 1:
            root, rest = rest[0], rest[1:]
            reached = [root]
            while reached and len(rest):
                near = np.bitwise_count(rest ^ reached.pop()) <= bits
                if near.any():
                    found += [(root, x) for x in rest[near]]
                    reached += list(rest[near])
                    rest = rest[~near]
        return found

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_entry, kept = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                entry = np.concatenate([kept_entry, batch.column(0).to_numpy(zero_copy_only=False)])
                own = np.concatenate([kept, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
                end = np.searchsorted(entry, entry[-1]) if len(entry) else 0  # the last entry may go on in the next batch
            else:
                entry, own, end = kept_entry, kept, len(kept)
            kept_entry, kept = entry[end:], own[end:]
            entry, own = entry[:end], own[:end]
            starts = np.flatnonzero(np.diff(entry, prepend=entry[0] - 1 if len(entry) else 0))
            sizes = np.diff(starts, append=len(entry))
            two = starts[sizes == 2]
            two = two[np.bitwise_count(own[two] ^ own[two + 1]) <= bits]
            a, b = [own[two]], [own[two + 1]]
            for at, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                if pairs := tree(own[at : at + size]):
                    pairs = np.array(pairs, np.uint64)
                    a.append(pairs[:, 0])
                    b.append(pairs[:, 1])
            links = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, i].copy().view(np.int64)) for i in (0, 1)], ["a", "b"])

    return link


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, words: int = WORDS, bits: int = BITS) -> DataFrame:
    """``(id, fingerprint, component)`` for every row of ``docs``.

    ``component`` is the smallest id that chains of fingerprints at most ``bits``
    (up to 4) apart reach; it is null only if all ids reached are null.
    Texts with fewer than ``words`` words are one shingle; null and wordless
    texts share the fingerprint zero.  Repeated rows are returned each; other
    columns are not read.  Equal fingerprints count once in the search, however
    many rows have them.
    """
    if not 0 <= bits <= 4:
        raise ValueError("bits must be 0 to 4")
    own = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = own.select("fingerprint").distinct()
    entries = distinct.mapInArrow(_entries(), "entry long, fingerprint long")
    links = entries.repartition("entry").sortWithinPartitions("entry").mapInArrow(_linked(bits), "a long, b long")
    classes = stored(connected_components(links), "classes")
    joined = own.join(classes, F.col("fingerprint") == F.col("node"), "left").select("id", "fingerprint", F.coalesce("component", "fingerprint").alias("class"))
    smallest = stored(joined.groupBy("class").agg(F.min("id").alias("component")), "components")
    return joined.join(smallest, "class").select(F.col("id").alias(id_col), "fingerprint", "component")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every stored document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
