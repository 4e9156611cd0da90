"""Packing of tokenized documents into sequences of bounded length.

Each task packs its own documents by best fit, longest first.  Bins that are
nearly full are done.  Underfull bins become single items and are packed again,
in fewer and fewer tasks, until one task sees them all or merging no longer
helps.  Documents longer than a sequence are cut; all others stay whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrec.llm.stored import stored, tidy
from reelrec.llm.tokens import MARK, TOGETHER, tokenizer_path

CAPACITY = 2048
END = 0
#: Bins with at most this many free places are not packed again.
SLACK = 8
#: Items that a task packs together.
ITEMS = 100_000
#: Underfull bins that a task merges.
MERGED = 10_000
#: Texts are tokenized together up to this many bytes; a longer one alone.
TOGETHER_BYTES = 4 << 20


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and the fill of each bin; longest items first, each in the fullest bin that has room."""
    bins, offsets, fills = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has r free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            own, room = len(fills), capacity
            fills.append(0)
        bins[i], offsets[i] = own, capacity - room
        fills[own] += length
        if room - length:
            with_room[room - length].append(own)
            rooms |= 1 << (room - length)
    return bins, offsets, np.array(fills, np.int64)


def _numbered(turn: int) -> int:
    """The first number of a range of bins that no other task and turn uses."""
    return (turn << 56) | (TaskContext.get().partitionId() << 32)


def _spaced(text: str) -> str:
    """``text`` with spaces between parts that a lower-case vocabulary without white space encodes independently.

    Lower case is applied early, so that parts are shared, where that cannot
    change the ids: not beside special tokens, before composition or to a
    sigma, whose lower case depends on its place.
    """
    if "<|" not in text and "\u03a3" not in text and is_normalized("NFC", text):
        text = text.lower()
    return text.replace("\n", " ")


class PartIds:
    """The ids of text parts, each encoded once while it is remembered, in Arrow arrays instead of an object for each.

    New parts are encoded many at a time with a mark between them, which the
    vocabulary splits off whatever the parts are.
    """

    def __init__(self, path: str, parts: int = 1_000_000, chars: int = 32_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.parts, self.chars = Tokenizer.from_file(path), parts, chars
        self.mark = self.ids(MARK)
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.lists = pa.array([], pa.large_list(pa.uint32()))

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def of(self, parts: pa.Array) -> pa.Array:
        """The list of ids of each of the distinct ``parts``, none of which holds the mark."""
        if len(self.known) > self.parts or self.known.nbytes > self.chars:
            self.forget()
        places = pc.fill_null(pc.index_in(parts, value_set=self.known), -1).to_numpy().copy()
        unknown = places < 0
        new = parts.filter(pa.array(unknown))
        places[unknown] = len(self.known) + np.arange(len(new))
        if len(new):
            texts = new.to_pylist()
            ids = np.concatenate([self.ids(f" {MARK} ".join([*texts[at : at + TOGETHER], ""])) for at in range(0, len(texts), TOGETHER)])
            # A mark is one or more ids, the last of which occurs nowhere else.
            ends = np.flatnonzero(ids == self.mark[-1]) + 1
            own = np.ones(len(ids), bool)
            for back in range(1, len(self.mark) + 1):
                own[ends - back] = False
            offsets = np.append(0, ends - len(self.mark) * np.arange(1, len(ends) + 1))
            self.known = pa.concat_arrays([self.known, new])
            self.lists = pa.concat_arrays([self.lists, pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(ids[own]))])
        return self.lists.take(pa.array(places))


@lru_cache(maxsize=1)
def _part_ids(path: str) -> PartIds:
    """What all tasks of a Python worker share, one after another."""
    return PartIds(path)


def text_groups(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in order, in runs of at most ``TOGETHER_BYTES`` or of one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = before = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, before + TOGETHER_BYTES, "right")))
        yield texts.slice(at, end - at)
        at, before = end, int(ends[end - 1])


def _encoded(texts: list[str], encode: PartIds) -> Iterator[bytes]:
    """The ids of each text, from those of its parts.

    The lower case of a dotted capital I is two characters, the second of which
    can join what follows: texts with one are encoded whole.
    """
    marked = [MARK in t or "\u0130" in t for t in texts]
    parts = pc.split_pattern(pa.array(["" if m else _spaced(t) for t, m in zip(texts, marked)], pa.large_string()), " ")
    places = parts.flatten().dictionary_encode()
    # A full stop or comma after a letter is a token of its own.
    ended = pc.match_substring_regex(places.dictionary, r"\pL[.,]$")
    stems = pc.if_else(ended, pc.utf8_slice_codeunits(places.dictionary, 0, -1), places.dictionary)
    endings = pc.if_else(ended, pc.utf8_slice_codeunits(places.dictionary, -1), "")
    both = pa.concat_arrays([stems, endings]).dictionary_encode()
    halves = encode.of(both.dictionary).take(pa.array(both.indices.to_numpy().reshape(2, -1).T.ravel()))
    lists = pa.LargeListArray.from_arrays(pa.array(halves.offsets.to_numpy()[::2]), halves.values).take(places.indices)
    ids, starts = lists.values.to_numpy(), lists.offsets.to_numpy()[parts.offsets.to_numpy()].tolist()
    for text, alone, start, end in zip(texts, marked, starts, starts[1:]):
        yield (encode.ids(text) if alone else ids[start:end]).tobytes()


def _packed(path: str, capacity: int):
    fields = ["id", "piece", "start", "length", "ids_crc32", "bin", "offset", "fill"]

    @tidy
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _part_ids(path)
        size, next_bin = 4 * capacity, _numbered(0)
        ids, rows = [], []

        def flush() -> pa.RecordBatch:
            nonlocal next_bin
            columns = np.array(rows, np.int64).reshape(-1, 5)
            bins, offsets, fills = best_fit(columns[:, 3], capacity)
            own = pa.concat_arrays(ids).take(pa.array(columns[:, 0]))
            out = pa.RecordBatch.from_arrays([own, *(pa.array(columns[:, i]) for i in range(1, 5)), pa.array(bins + next_bin), pa.array(offsets), pa.array(fills[bins])], fields)
            next_bin += len(fills)
            return out

        seen = 0
        for batch in batches:
            ids.append(batch.column(0))
            for group in text_groups(batch.column(1)):
                texts = [t or "" for t in group.to_pylist()]
                for doc, data in enumerate(_encoded(texts, encode), seen):
                    data += END.to_bytes(4, "little")
                    for piece, start in enumerate(range(0, len(data), size)):
                        own = data[start : start + size]
                        rows.append((doc, piece, start // 4, len(own) // 4, crc32(own)))
                seen += len(texts)
                pa.default_memory_pool().release_unused()
            if len(rows) >= ITEMS:
                yield flush()
                ids, rows, seen = [], [], 0
        if rows:
            yield flush()

    return pack


def _merged(turn: int, capacity: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := list(batches):
            rows = pa.Table.from_batches(parts)
            bins, offsets, fills = best_fit(rows["fill"].to_numpy(), capacity)
            yield pa.RecordBatch.from_arrays([rows["bin"].combine_chunks(), pa.array(bins + _numbered(turn)), pa.array(offsets), pa.array(fills[bins])], ["from", "bin", "shift", "fill"])

    return merge


def pack_documents(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The place of every piece of every row of ``docs`` in a sequence.

    Columns: id, piece (from 0), start (the document's ids before the piece),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers),
    sequence_id and offset.  A document is its ids and an end id; a null text has
    only the end id.  ``tokenizer`` is the path of a vocabulary that drops white
    space.  Other columns are not read; repeated rows are packed each.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            _packed(tokenizer, capacity), f"id {kind}, piece long, start long, length long, ids_crc32 long, bin long, offset long, fill long"
        ),
        "pieces",
    )
    under = pieces.where((F.col("offset") == 0) & (F.col("fill") < capacity - SLACK)).select("bin", "fill")
    moves, turn, n = [], 0, under.count()
    while n > 1:
        turn += 1
        tasks = -(-n // MERGED)
        move = stored(under.repartition(tasks).mapInArrow(_merged(turn, capacity), "from long, bin long, shift long, fill long"), "moves")
        moves.append(move)
        under = move.where((F.col("shift") == 0) & (F.col("fill") < capacity - SLACK)).select("bin", "fill")
        left = under.count()
        if tasks == 1 or left > 0.95 * n:
            break
        n = left
    placed = pieces.drop("fill")
    for move in moves:
        placed = placed.join(move.select("from", F.col("bin").alias("to"), "shift"), F.col("bin") == F.col("from"), "left").select(
            "id", "piece", "start", "length", "ids_crc32", F.coalesce("to", "bin").alias("bin"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
        )
    return placed.select(F.col("id").alias(id_col), F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", F.col("bin").alias("sequence_id"), "offset")


def pack_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all stored documents into training sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text", tokenizer_path("word_bpe_49k.json"))
