"""Phrases whose words occur together more often than by chance.

Occurrences are kept as sorted relations, one per phrase length: each block of
documents holds the positions of its phrases and a key for the phrase at each.
The next length comes from a merge of each block with itself at adjacent positions
of one piece.  Keys are counted over all blocks in two steps.  Most phrases are rare,
so half of each key is counted first, packed in sorted runs that take about two bytes
a phrase.  Only phrases whose half key is frequent are then counted exactly.  The
frequent keys thin the relation before it is extended again.  They travel as
a bit table of bounded size; one that passes by mistake only takes up space, as no
phrase occurs more often than its parts.  Frequent phrases get their words from the
two phrases that they were merged from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrec.llm.stored import stored, tidy

LONGEST = 5
LEAST = 100
TOP = 2000
#: A phrase goes if a longer one that contains it has at least this share of its count, in percent.
ABSORBED = 100
UNKNOWN = "und"
#: A block holds texts of up to this many bytes, or one longer text.
BLOCK_BYTES = 8 << 20
#: Largest table of frequent keys, in bits.  A fuller table only lets more phrases pass to the exact count.
TABLE_BITS = 28
#: Half keys are counted in ranges of this many bits.
RANGE_BITS = 22
#: Frequent words of a language are counted in so many parts.
WORD_PARTS = 256
#: Phrases are counted in parts by so many bits of their keys.
PHRASE_BITS = 8
#: Half keys, words or phrases that are packed or added up at a time.
TOGETHER = 1 << 21
#: Ends a piece; it cannot be part of a word.
END = "."
#: A phrase's key is its first part's key times this, plus its last part's.
STEP = np.uint64(0x9E3779B97F4A7C15)


def _squeezed(rising: np.ndarray, others: np.ndarray) -> bytes:
    """Two arrays of one length, the first one in rising order."""
    both = np.concatenate([np.diff(rising, prepend=0), others]).astype("<u4")
    planes = both.view(np.uint8).reshape(-1, 4).T.tobytes()  # high bytes are mostly zero and compress well together
    return pa.compress(planes, "zstd", asbytes=True)


def _unsqueezed(n: int, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(4, -1)
    both = np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)
    return np.cumsum(both[:n]), both[n:]


def _passing(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which keys have their bit set in ``table``."""
    bits = keys & np.uint64(8 * len(table) - 1)
    return (table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0


class Relation:
    """Sorted positions of phrases in a block, the number of the phrase at each, and the phrases' keys."""

    def __init__(self, positions: np.ndarray, codes: np.ndarray, keys: np.ndarray) -> None:
        self.positions, self.codes, self.keys = positions, codes, keys

    def packed(self) -> list[bytes]:
        return [_squeezed(self.positions, self.codes), self.keys.tobytes()]

    @classmethod
    def unpacked(cls, n: int, data: bytes, keys: bytes) -> Relation:
        return cls(*_unsqueezed(n, data), np.frombuffer(keys, np.uint64))

    def thinned(self, table: np.ndarray) -> Relation:
        """Only the phrases whose key is in ``table``."""
        passes = _passing(self.keys, table)
        kept = passes[self.codes]
        return Relation(self.positions[kept], (np.cumsum(passes) - 1)[self.codes[kept]], self.keys[passes])

    def extended(self) -> tuple[Relation, np.ndarray]:
        """The phrases that are one word longer, merged from those at adjacent positions, and the keys of their first parts."""
        near, m = np.flatnonzero(np.diff(self.positions) == 1), max(1, len(self.keys))
        pairs, codes = np.unique(self.codes[near] * m + self.codes[near + 1], return_inverse=True)
        first = self.keys[pairs // m]
        return Relation(self.positions[near], codes, first * STEP + self.keys[pairs % m]), first

    def counts(self) -> np.ndarray:
        return np.bincount(self.codes, minlength=len(self.keys))


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as indices into the returned dictionary; -1 ends a piece."""
    spaced = pc.replace_substring(pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\n-\r]", f" {END} "), "\t", " ")
    ended = pc.binary_join_element_wise(spaced, pa.scalar(END, pa.large_string()), pa.scalar(" ", pa.large_string()))
    found = pc.split_pattern(ended, " ").flatten().dictionary_encode()
    codes, empty, end = found.indices.to_numpy(), found.dictionary.index("").as_py(), found.dictionary.index(END).as_py()
    codes = codes[codes != empty]
    return np.where(codes == end, -1, codes), found.dictionary


def _word_key(lang: str, word: bytes, seed: int) -> int:
    return xxhash.xxh64_intdigest(word, xxhash.xxh64_intdigest(lang.encode(), seed))


def _blocks(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[tuple[str, pa.Array, Relation]]:
    """For each block and language: the different words, and the relation of single words."""
    for batch in batches:
        langs, texts = batch.column(0), batch.column(1).cast(pa.large_string())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = before = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            own = langs.slice(at, end - at)
            for lang in own.unique():
                codes, words = _words(texts.slice(at, end - at).filter(pc.equal(own, lang)))
                keys = np.array([_word_key(lang.as_py(), w, seed) for w in words.cast(pa.large_binary()).to_pylist()], np.uint64)
                positions = np.flatnonzero(codes >= 0)
                yield lang.as_py(), words, Relation(positions, codes[positions].astype(np.int64), keys)
            at, before = end, int(ends[end - 1])


def _packed_counts(relations: Iterator[Relation]) -> Iterator[pa.RecordBatch]:
    """How often each half key occurs, packed by ranges of half keys."""
    waiting, size = [], 0
    for r in relations:
        waiting.append(((r.keys & np.uint64(0xFFFFFFFF)).astype(np.int64), r.counts()))
        size += len(r.keys)
        if size >= TOGETHER:
            yield _by_range(waiting)
            waiting, size = [], 0
    if size:
        yield _by_range(waiting)


def _by_range(counted: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    halves, counts = _added_up(counted)
    cuts = np.searchsorted(halves, np.arange((1 << 32 - RANGE_BITS) + 1) << RANGE_BITS)
    rows = [(at, end - start, _squeezed(halves[start:end] - (at << RANGE_BITS), counts[start:end])) for at, (start, end) in enumerate(pairwise(cuts.tolist())) if start < end]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary()))], ["range", "n", "data"])


def _added_up(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    halves, counts = map(np.concatenate, zip(*counted))
    order = np.argsort(halves)
    halves, starts = np.unique(halves[order], return_index=True)
    return halves, np.add.reduceat(counts[order], starts)


def _frequent_halves(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Half keys that occur ``least`` times; the rows of a range follow each other."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for at, own in groupby(rows, lambda row: row[0].as_py()):
        waiting, size = [], 0
        for _, n, data in own:
            waiting.append(_unsqueezed(n.as_py(), data.as_py()))
            size += n.as_py()
            if size >= TOGETHER:
                waiting, size = [_added_up(waiting)], 0
        halves, counts = _added_up(waiting)
        yield pa.RecordBatch.from_arrays([pa.array(halves[counts >= least] + (at << RANGE_BITS))], ["key"])


def _likely(rows: DataFrame, relations, least: int) -> np.ndarray:
    """A bit table that holds every key that occurs ``least`` times in the relations made of ``rows``, and few others."""
    packed = rows.mapInArrow(tidy(lambda batches: _packed_counts(relations(batches))), "range int, n long, data binary")
    by_range = packed.repartition("range").sortWithinPartitions("range")
    return _bit_table(stored(by_range.mapInArrow(tidy(lambda batches: _frequent_halves(batches, least)), "key long"), "likely"))


def _word_counts(batches: Iterator[pa.RecordBatch], seed: int, likely: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``(lang, part, words, n)``: how often the words in ``likely`` occur, in lists by parts of their keys; a null word stands for all words together."""
    for lang, words, found in _blocks(batches, seed):
        n = found.counts()
        if not (total := int(n.sum())):
            continue
        some = np.flatnonzero((n > 0) & _passing(found.keys, likely))
        parts = (found.keys[some] % np.uint64(WORD_PARTS)).astype(np.int32)
        order = np.argsort(parts, kind="stable")
        some, (parts, starts) = some[order], np.unique(parts[order], return_index=True)
        named = pa.concat_arrays([words.take(pa.array(some)).cast(pa.string()), pa.nulls(1, pa.string())])
        ends = pa.array(np.append(starts, [len(some), len(some) + 1]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, values) for values in (named, pa.array(np.append(n[some], total)))]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(lists[0]), pa.string()), pa.array(np.append(parts, -1), pa.int32()), *lists], ["lang", "part", "words", "n"])


def _summed_words(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """``(lang, word, n)`` of the words that occur ``least`` times, and of the null words; the lists of a part follow each other."""

    def summed(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).select(["word", "n"])

    rows = (row for batch in batches for row in zip(*batch.columns))
    for (lang, _), own in groupby(rows, lambda row: (row[0].as_py(), row[1].as_py())):
        waiting, size = [], 0
        for *_, words, n in own:
            waiting.append(pa.table({"word": words.values, "n": n.values}))
            size += len(n.values)
            if size >= TOGETHER:
                waiting, size = [summed(waiting)], 0
        found = summed(waiting)
        found = found.filter(pc.or_(pc.greater_equal(found["n"], least), pc.is_null(found["word"]))).combine_chunks()
        yield from found.add_column(0, "lang", pa.array([lang] * len(found), pa.string())).select(["lang", "word", "n"]).to_batches()


def _added_phrases(counted: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, first parts and counts with one entry for each phrase, in the order of their keys."""
    keys, first, n = map(np.concatenate, zip(*counted))
    order = np.lexsort((first, keys))
    keys, first = keys[order], first[order]
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (first[1:] != first[:-1])))
    return keys[starts], first[starts], np.add.reduceat(n[order], starts)


def _key_counts(batches: Iterator[pa.RecordBatch], likely: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``(part, key, first, n)``: how often the phrases in ``likely`` occur that are one word longer than those of the stored relations, in lists by parts of their keys."""

    def by_part(counted: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        found = _added_phrases(counted)
        parts, starts = np.unique((found[0] >> np.uint64(64 - PHRASE_BITS)).astype(np.int32), return_index=True)
        ends = pa.array(np.append(starts, len(found[0])), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(parts), *(pa.ListArray.from_arrays(ends, pa.array(x.view(np.int64))) for x in found)], ["part", "key", "first", "n"])

    waiting, size = [], 0
    for found, first in map(Relation.extended, _read(batches)):
        some = _passing(found.keys, likely)
        waiting.append((found.keys[some], first[some], found.counts()[some]))
        size += int(some.sum())
        if size >= TOGETHER:
            yield by_part(waiting)
            waiting, size = [], 0
    if size:
        yield by_part(waiting)


def _summed_phrases(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """``(key, first, n)`` of the phrases whose key occurs ``least`` times; the lists of a part follow each other."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for _, own in groupby(rows, lambda row: row[0].as_py()):
        waiting, size = [], 0
        for _, *lists in own:
            key, first, n = (x.values.to_numpy() for x in lists)
            waiting.append((key.view(np.uint64), first.view(np.uint64), n))
            size += len(n)
            if size >= TOGETHER:
                waiting, size = [_added_phrases(waiting)], 0
        key, first, n = _added_phrases(waiting)
        _, starts, alike = np.unique(key, return_index=True, return_inverse=True)
        often = np.add.reduceat(n, starts)[alike] >= least
        yield pa.RecordBatch.from_arrays([pa.array(x[often].view(np.int64)) for x in (key, first, n)], ["key", "first", "n"])


def _last_part(key: pd.Series, first: pd.Series) -> pd.Series:
    return pd.Series((key.to_numpy().view(np.uint64) - first.to_numpy().view(np.uint64) * STEP).view(np.int64))


def _often(counts: DataFrame, least: int, phrase: Column) -> DataFrame:
    """Keys that occur ``least`` times, with ``phrase``, and whether different phrases share the key (``shared``)."""
    found = counts.groupBy("key").agg(F.sum("n").alias("f"), F.min(phrase).alias("phrase"), F.max(phrase).alias("_most"))
    return found.where(F.col("f") >= least).withColumn("shared", F.col("phrase") != F.col("_most")).drop("_most")


def _stored_relation(rows: DataFrame, relations) -> DataFrame:
    """The relations that ``relations`` makes of batches of ``rows``, written as one row each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in relations(batches):
            if len(r.codes):
                yield pa.RecordBatch.from_arrays([pa.array([len(r.codes)]), *(pa.array([x], pa.binary()) for x in r.packed())], ["n", "data", "keys"])

    return stored(rows.mapInArrow(tidy(pack), "n long, data binary, keys binary"), "relation")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Relation]:
    for batch in batches:
        for n, data, keys in zip(*batch.columns):
            yield Relation.unpacked(n.as_py(), data.as_py(), keys.as_py())


def _bit_table(frequent: DataFrame) -> np.ndarray:
    """A bit for each ``key`` of ``frequent``, in a table of at most ``2 ** TABLE_BITS`` bits."""
    bits = min(TABLE_BITS, max(10, (256 * frequent.count()).bit_length()))
    bit = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
    # Whole longs reach the driver, so there are at most a 64th as many rows as bits.
    longs = frequent.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[longs["at"].to_numpy(np.int64)] = longs["bits"].to_numpy(np.int64)
    return table.astype("<i8").view(np.uint8)


def frequent_phrases(docs: DataFrame, text_col: str, lang_col: str, longest: int = LONGEST, least: int = LEAST, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, size, f)`` of all phrases of up to ``longest`` words that occur ``least`` times, and ``(lang, n)``, the words of each language.

    See ``collocations`` for what a word is.  Phrases are counted by keys of 64
    bits, made with ``seed``.  If two phrases share a key that counts, all are
    counted again with the next seed.
    """
    sc = docs.sparkSession.sparkContext
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    likely = sc.broadcast(_likely(rows, lambda batches: (r for *_, r in _blocks(batches, seed)), least))
    counts = rows.mapInArrow(tidy(lambda batches: _word_counts(batches, seed, likely.value)), "lang string, part int, words array<string>, n array<long>")
    by_part = counts.repartition("lang", "part").sortWithinPartitions("lang", "part")
    words = stored(by_part.mapInArrow(tidy(lambda batches: _summed_words(batches, least)), "lang string, word string, n long"), "words")
    totals = words.where("word is null").select("lang", "n")

    def word_key(lang: pd.Series, word: pd.Series) -> pd.Series:
        return pd.Series(np.array([_word_key(of, w.encode(), seed) for of, w in zip(lang, word)], np.uint64).view(np.int64))

    keyed = words.where("word is not null").withColumn("key", F.pandas_udf(word_key, "long")("lang", "word"))
    often = stored(_often(keyed, least, F.struct("lang", "word")), "frequent-words")
    named = [often.select("key", "phrase.lang", F.col("phrase.word").alias("phrase"), F.lit(1).alias("size"), "f")]

    relation = None
    while often.where("shared").isEmpty():
        if len(named) == longest or often.isEmpty():
            return reduce(DataFrame.unionByName, named).drop("key"), totals
        thin = sc.broadcast(_bit_table(often))
        if relation is None:
            relation = _stored_relation(rows, lambda batches, thin=thin: (r.thinned(thin.value) for *_, r in _blocks(batches, seed)))
        else:
            relation = _stored_relation(relation, lambda batches, thin=thin: (r.extended()[0].thinned(thin.value) for r in _read(batches)))
        likely = sc.broadcast(_likely(relation, lambda batches: (r.extended()[0] for r in _read(batches)), least))
        lists = relation.mapInArrow(tidy(lambda batches, likely=likely: _key_counts(batches, likely.value)), "part int, key array<long>, first array<long>, n array<long>")
        by_part = lists.repartition("part").sortWithinPartitions("part")
        keys = by_part.mapInArrow(tidy(lambda batches: _summed_phrases(batches, least)), "key long, first long, n long")
        often = stored(_often(keys, least, F.col("first")), "frequent")
        first = named[-1].select(F.col("key").alias("phrase"), "lang", F.col("phrase").alias("words"))
        last = named[-1].select(F.col("key").alias("last"), F.substring_index("phrase", " ", -1).alias("word"))
        longer = often.withColumn("last", F.pandas_udf(_last_part, "long")("key", "phrase")).join(first, "phrase").join(last, "last")
        named.append(stored(longer.select("key", "lang", F.concat_ws(" ", "words", "word").alias("phrase"), F.lit(len(named) + 1).alias("size"), "f"), "phrases"))
    return frequent_phrases(docs, text_col, lang_col, longest, least, seed + 1)


def collocations(docs: DataFrame, text_col: str, lang_col: str, longest: int = LONGEST, least: int = LEAST, top: int = TOP, absorbed: int = ABSORBED) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language by score.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line
    ends, and pieces into words at spaces and tabs.  A phrase is 2 to ``longest``
    neighbouring words of one piece and counts if it occurs ``a >= least`` times
    in its language; a null language is ``und``, a null text is empty.  Cut in
    two parts that occur ``l`` and ``r`` times, it scores floor(1000 a n / (l r))
    with ``n`` words in the language; the lowest cut counts, then the first one.
    Phrases inside a longer one with ``absorbed`` percent of their count go.
    Ties go to the higher ``a``, then to the phrase that sorts first.  Other
    columns are not read; repeated rows count each.
    """
    phrases, totals = frequent_phrases(docs, text_col, lang_col, longest, least)
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    longer = phrases.where("size > 2").withColumn("words", F.split("phrase", " "))
    inner = (
        longer.select("lang", "f", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
        .select("lang", "f", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
        .groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase"))
        .agg(F.max("f").alias("around"))
    )
    candidates = phrases.where("size > 1").join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < absorbed * F.col("f"), F.lit(True)))
    cuts = candidates.select("lang", "phrase", F.col("f").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - size)").alias("rest")
    )
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang").withColumn(
        "score", F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    )
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language of the stored documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"), "text", "lang")
