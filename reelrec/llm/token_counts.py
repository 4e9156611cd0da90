"""Token counts of whole texts under a byte-level BPE vocabulary.

In such a vocabulary no token holds white space after another character, so a
place where white space follows something else is a boundary whatever surrounds
it.  Ordinary texts are encoded in parts that begin at such places, each distinct
part once.  Huge texts are encoded in overlapping chunks with offsets: where both
chunks have a token start at such a place inside the overlap, the counts are
spliced.  An overlap without one is widened until the chunks align.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrec.llm.stored import tidy
from reelrec.llm.tokens import MARK, part_cache, tokenizer_path

CHUNK = 1 << 16
OVERLAP = 1 << 9
LIMIT = 512
#: Stands for the count of a part that is empty or ends in white space, as such a part does not end at a boundary.
UNSAFE = -(1 << 50)


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, of which at most a chunk and its overlap are encoded at once.

    Only a text without any safe place for longer than a chunk widens it further.
    """
    total, start = 0, 0
    while True:
        wide = overlap
        while True:
            end = min(start + chunk + wide, len(text))
            own = [a for a, _ in tokenizer.encode(text[start:end], add_special_tokens=False).offsets]
            if end == len(text):
                return total + len(own)
            after = max(start + 1, end - wide)
            following = {a + after for a, _ in tokenizer.encode(text[after : end + wide], add_special_tokens=False).offsets}
            # The middle of the overlap: neither chunk's cut end is near.
            safe = [
                a
                for a in own
                if after < (p := start + a) < end - wide // 4 and p in following and text[p].isspace() and not text[p - 1].isspace()
            ]
            if safe:
                # A character of several bytes may be several tokens with one start: the next chunk takes them all.
                total, start = total + own.index(safe[-1]), start + safe[-1]
                break
            wide *= 2


def _own_count(part: str, ids: np.ndarray) -> int:
    return UNSAFE if part[-1:].isspace() else len(ids)


def _counts(path: str):
    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = part_cache(path, _own_count, f" {MARK}")
        for batch in batches:
            out = []
            for at in range(0, batch.num_rows, 200):
                texts = batch.column(1).slice(at, 200).to_pylist()
                parts = [[] if t is None or len(t) > CHUNK else (" " + t.replace(" ", "\0 ")).split("\0") if "\0" not in t else [] for t in texts]
                known.learn(set().union(*(x[1:] for x in parts)))
                first = [x[0][1:] if x else "" for x in parts]
                heads = [len(e.ids) for e in known.tokenizer.encode_batch_fast(first, add_special_tokens=False)]
                for text, own, part, head in zip(texts, first, parts, heads):
                    if not text:
                        out.append(0)
                        continue
                    n = head + sum(map(known.__getitem__, part[1:])) if part and not (len(part) > 1 and (not own or own[-1].isspace())) else -1
                    # The text may end in white space: the last part's mark is then right to send it on.
                    out.append(n if n >= 0 else count_in_chunks(known.tokenizer, text))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(out, pa.int64())], ["id", "n_bytes", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, id_col: str, text_col: str, tokenizer: str) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row of ``docs``, as the tokenizer counts the whole text.

    ``n_bytes`` is the length in UTF-8.  A null text counts as empty.
    Strings of special tokens inside a text are handled as the tokenizer file
    says.  ``tokenizer`` is the path of a byte-level vocabulary; other columns
    are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return texts.mapInArrow(_counts(tokenizer), f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every stored document, and whether it exceeds the limit of ``LIMIT`` tokens."""
    counted = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text", tokenizer_path("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
