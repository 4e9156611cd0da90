"""Removal of passages that occurred before, in the same document or an earlier one.

A passage is at least ``WINDOW`` consecutive words.  The search is seed and
extend:

* Seeds.  Each window of words names the smallest hash among its ``GRAM``-word
  grams as its anchor (winnowing), so equal windows share an anchor.  Only
  anchors that occur more than once can belong to a repeat.
* Runs.  Neighbouring windows with one anchor form a run: the anchor extended to
  both sides as far as it rules.  Runs equal in all words are copies of the
  first of them, whole.
* Where runs around one anchor differ, or a run repeats its own anchor, they are
  compared window by window, which finds how far the match extends before the
  texts part.

Windows are compared by 64-bit hashes of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrec.llm.stored import stored

WINDOW = 20
GRAM = 5
#: Grams in a window: a power of two.
REACH = WINDOW - GRAM + 1
#: Bytes of text hashed at a time.
BLOCK = 1 << 21
#: Largest table of seen hashes, in bits.  A fuller table only lets more rows pass to the exact steps.
TABLE_BITS = 28

_BYTE, _WORD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_SPACES = b" \t\n\r\x0b\x0c"


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64."""

    def __init__(self, base: int) -> None:
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            table = []
            for factor in (self.base, pow(self.base, -1, 1 << 64)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                table.append(np.multiply.accumulate(steps))
            self.up, self.down = table
        return self.up, self.down

    def sums(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The sum of ``values[i] * base**(i - start)`` for each range."""
        up, down = self.upto(len(values) + 1)
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=total[1:])
        return (total[ends] - total[starts]) * down[starts]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than white space."""
    space = np.zeros(256, bool)
    space[list(_SPACES)] = True
    edges = np.flatnonzero(np.diff(space[data], prepend=True, append=True))
    return edges[::2], edges[1::2]


def _word_hashes(text: bytes, powers: _Powers) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of ``text``, taken in blocks that end between words."""
    starts, hashes, at = [], [], 0
    while at < len(text):
        end = min(at + BLOCK, len(text))
        if end < len(text):
            cut = max(text.rfind(bytes([c]), at, end) for c in _SPACES)
            if cut < 0:
                cut = min((p for c in _SPACES if (p := text.find(bytes([c]), end)) >= 0), default=len(text) - 1)
            end = cut + 1
        data = np.frombuffer(text, np.uint8, end - at, at)
        first, last = word_spans(data)
        starts.append(first + at)
        hashes.append(_mixed(powers.sums(data.astype(np.uint64) + np.uint64(1), first, last)))
        at = end
    return (np.concatenate(starts), np.concatenate(hashes)) if starts else (np.empty(0, np.int64), np.empty(0, np.uint64))


class _Runs:
    """The windows of some documents and their runs."""

    def __init__(self, texts: list[bytes], bytewise: _Powers, wordwise: _Powers) -> None:
        at, hashes = _word_hashes(b" ".join(texts), bytewise)
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
        doc = np.searchsorted(first, at, side="right") - 1
        n = max(0, len(at) - WINDOW + 1)
        grams = _mixed(wordwise.sums(hashes, i := np.arange(max(0, len(at) - GRAM + 1)), i + GRAM))
        windows = _mixed(wordwise.sums(hashes, i := np.arange(n), i + WINDOW))
        ahead, twice, span = grams, np.zeros(len(grams), bool), 1
        while span < REACH:
            m = max(0, len(ahead) - span)
            a, b = ahead[:m], ahead[span:]
            twice = np.where(a < b, twice[:m], np.where(b < a, twice[span:], True))
            ahead = np.minimum(a, b)
            span *= 2
        own = np.flatnonzero(doc[:n] == doc[WINDOW - 1 :][:n]) if n else np.empty(0, np.int64)
        #: of each window: document, number of its first word there, hash and anchor
        self.doc, self.windows, self.anchors = doc[own], windows[own], ahead[own]
        self.start = own - np.searchsorted(doc, self.doc)
        new = np.ones(len(own), bool)
        new[1:] = (self.doc[1:] != self.doc[:-1]) | (self.anchors[1:] != self.anchors[:-1])
        self.at = np.flatnonzero(new)
        self.sizes = np.diff(self.at, append=len(own))
        #: whether the run has its anchor twice, so that it may repeat a window
        self.loops = (self.sizes > REACH) | (np.logical_or.reduceat(twice[own], self.at) if len(own) else False)
        self.runs = _mixed(wordwise.sums(self.windows, self.at, self.at + self.sizes) + self.sizes.astype(np.uint64))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Runs]]:
    """Rows of about ``BLOCK`` bytes of text together with their runs; the last column is the text."""
    bytewise, wordwise = _Powers(_BYTE), _Powers(_WORD)
    for batch in batches:
        texts, at, size = batch.column(batch.num_columns - 1), 0, 0
        for i, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
            size += length
            if size >= BLOCK or i == batch.num_rows - 1:
                part = batch.slice(at, i + 1 - at)
                yield part, _Runs([t or b"" for t in part.column(part.num_columns - 1).to_pylist()], bytewise, wordwise)
                at, size = i + 1, 0


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _hit(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the table of seen hashes has each hash, or another one with the same place."""
    place = hashes & np.uint64(len(table) * 64 - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def seen_table(hashes: DataFrame) -> Broadcast:
    """A bit per hash, 32 places for each of the rows of ``hashes(hash)`` up to 2**``TABLE_BITS`` places (32 MB)."""
    bits = min(TABLE_BITS, max(12, (32 * hashes.count()).bit_length()))
    place = F.col("hash").bitwiseAND(F.lit((1 << bits) - 1))
    words = (
        hashes.groupBy(F.shiftright(place, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("mask"))
        .toArrow()
    )
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[words["word"].to_numpy()] = words["mask"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(table)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, found in _groups(batches):
        anchors, n = np.unique(np.repeat(found.anchors[found.at], 1 + found.loops), return_counts=True)
        yield pa.RecordBatch.from_arrays([_signed(anchors), pa.array(n)], ["hash", "n"])


def _repeated_runs(anchors: Broadcast):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _groups(batches):
            at = np.flatnonzero(_hit(anchors.value, found.anchors[found.at]))
            i = found.at[at]
            ids = rows.select([0, 1]).take(pa.array(found.doc[i]))
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, pa.array(found.start[i].astype(np.int32)), pa.array(found.sizes[at].astype(np.int32)), pa.array(found.loops[at]), _signed(found.anchors[i]), _signed(found.runs[at])],
                ["id", "text_key", "start", "n", "loops", "anchor", "run"],
            )

    return runs


def _contested_windows(runs: Broadcast):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _groups(batches):
            i = np.flatnonzero(np.repeat(_hit(runs.value, found.runs), found.sizes))
            ids = rows.select([0, 1]).take(pa.array(found.doc[i]))
            yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(found.start[i].astype(np.int32)), _signed(found.windows[i])], ["id", "text_key", "start", "window"])

    return windows


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops the words in the given spans; columns: id, spans, text."""
    for batch in batches:
        out: list[list] = [[], [], [], []]
        for spans, text in zip(batch.column(1), batch.column(2)):
            text, spans = text.as_py() or b"", spans.as_py() or []
            words = text.split()
            gone = np.zeros(len(words) + 1, np.int64)
            for s in spans:
                gone[s["start"]] += 1
                gone[s["start"] + s["length"]] -= 1
            keep = np.cumsum(gone)[:-1] == 0
            out[0].append(len(words))
            out[1].append(len(words) - int(keep.sum()))
            out[2].append(b" ".join([w for w, k in zip(words, keep.tolist()) if k] if spans else words))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.binary())], ["id", "n_words", "n_removed", "kept"])


def repeated_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text_key, start, length)``: spans of words whose every window of ``WINDOW`` words occurred before.

    ``text_key`` is the text's CRC-32, so rows that repeat an id with another
    text stay apart.  Rows with a null id come after all others.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.crc32(F.col(text_col)).alias("text_key"), F.col(text_col).cast("binary").alias("text"))
    anchors = stored(texts.mapInArrow(_anchors, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash"), "anchors")
    place = F.struct("id", "start")
    runs = stored(texts.mapInArrow(_repeated_runs(seen_table(anchors)), "id long, text_key long, start int, n int, loops boolean, anchor long, run long"), "runs")
    firsts = stored(runs.groupBy("anchor", "run").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("rows"), F.max("loops").alias("loops")), "firsts")
    copied = (
        runs.join(firsts.where("rows > 1").select(F.col("run").alias("first_run"), F.col("anchor").alias("first_anchor"), "first"), (F.col("run") == F.col("first_run")) & (F.col("anchor") == F.col("first_anchor")))
        .where(place > F.col("first"))
        .select("id", "text_key", "start", (F.col("n") + (WINDOW - 1)).alias("length"))
    )
    contested = stored(firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("ways"), F.max("loops").alias("loops")).where("ways > 1 or loops").select(F.col("anchor").alias("split")), "contested")
    differing = stored(firsts.join(contested, F.col("anchor") == F.col("split"), "left_semi").select(F.col("run").alias("hash")), "differing")
    windows = stored(texts.mapInArrow(_contested_windows(seen_table(differing)), "id long, text_key long, start int, window long"), "windows")
    earliest = stored(windows.groupBy("window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1").select(F.col("window").alias("first_window"), "first"), "earliest")
    matched = windows.join(earliest, F.col("window") == F.col("first_window")).where(place > F.col("first")).select("id", "text_key", "start", F.lit(WINDOW).alias("length"))
    return copied.union(matched)


def remove_repeats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_removed and the text that is left, ``kept``.

    A word goes if a window of ``WINDOW`` words that covers it also starts
    earlier: in a document with a smaller id, or before it in the same one.
    All windows are judged on the input.  Words are runs of bytes other than
    ASCII white space; the ones kept are joined by one space.  A null text has
    no words.  Rows with equal ids do not count as earlier than each other;
    other columns are not read.
    """
    spans = repeated_spans(docs, id_col, text_col)
    marks = stored(spans.groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "length")).alias("spans")), "spans")
    key = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    texts = docs.select(F.col(id_col).alias("doc"), key.alias("own"), F.crc32(F.col(text_col)).alias("own_key"), F.col(text_col).cast("binary").alias("text"))
    left = texts.join(marks, (F.col("own") == F.col("id")) & (F.col("own_key") == F.col("text_key")), "left").select("doc", "spans", "text")
    kind = docs.schema[id_col].dataType.simpleString()
    return left.mapInArrow(_without, f"id {kind}, n_words long, n_removed long, kept binary").select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document without its repeated passages: word counts and the digest of the rest."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
