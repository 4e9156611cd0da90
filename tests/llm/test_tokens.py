import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from reelrec.llm.packing import best_fit, pack_documents
from reelrec.llm.token_counts import count_in_chunks, count_tokens

ODD = [None, "", " ", "  a", "a  b \n c ", "\n \nx\t y", "It's  THE end", "a<|endoftext|> b <|endoftext|>", "\u00a0x \u2003 y\u3000 z", "\x1c \x1d a\x85 b", "e\u0301 \u0301 ΑΣ ΣΑΣ. İ", "日本語 テキスト", "\0 \0", "🙂 🙃"]


def test_counts_match_the_tokenizer(spark, words, byte_tokenizer):
    texts = [*ODD, words(3000, 1), words(40_000, 2), "x" * 70_000, ("ab" * 300 + "\n\n  ") * 300]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id long, text string, n_tokens string")
    whole = Tokenizer.from_file(byte_tokenizer)
    got = {r.id: (r.n_bytes, r.n_tokens) for r in count_tokens(rows, "id", "text", byte_tokenizer).collect()}
    assert got == {i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}


def test_chunks_align_or_widen(words, byte_tokenizer):
    whole = Tokenizer.from_file(byte_tokenizer)
    for text in (words(4000, 3), "  \n".join(words(2000, 4).split()), "y" * 5000 + " z" * 3000, " " * 9000 + "a", "a" + " " * 9000):
        assert count_in_chunks(whole, text, 1000, 40) == len(whole.encode(text, add_special_tokens=False))


def test_chunks_meet_at_spaces_of_several_tokens(words, byte_tokenizer):
    whole = Tokenizer.from_file(byte_tokenizer)
    for space in "\u3000\u202f\u2009\u2028":
        text = words(4000, 6).replace(" ", space)
        assert count_in_chunks(whole, text, 1000, 40) == len(whole.encode(text, add_special_tokens=False))


def test_best_fit_fills_bins():
    bins, offsets, fills = best_fit(np.array([6, 4, 5, 5, 3]), 10)
    assert sorted(fills) == [3, 10, 10] and bins[0] == bins[1] and offsets[1] == 6


def test_packing_is_gapless_and_exact(spark, words, word_tokenizer):
    texts = [*ODD, *(words(n, n) for n in range(1, 200, 3)), words(9000, 5), words(9000, 5)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id long, text string, offset string").repartition(6)
    whole, docs, places = Tokenizer.from_file(word_tokenizer), defaultdict(list), defaultdict(list)
    for r in pack_documents(rows, "id", "text", word_tokenizer).collect():
        docs[r.id].append((r.piece, r.start, r.length, r.ids_crc32))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert sorted(docs[i]) == [(n, a, len(ids[a : a + 2048]), zlib.crc32(ids[a : a + 2048].tobytes())) for n, a in enumerate(range(0, len(ids), 2048))]
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(length for own in places.values() for _, length in own)
    assert len(places) <= -(-total // 2048) + 1
    assert pack_documents(rows.limit(0), "id", "text", word_tokenizer).count() == 0


def test_texts_are_grouped_by_their_bytes(monkeypatch):
    import pyarrow as pa

    from reelrec.llm import packing

    monkeypatch.setattr(packing, "TOGETHER_BYTES", 10)
    texts = pa.array(["a" * 4, None, "b" * 6, "c", "d" * 50, "", "é" * 5, "e"])
    groups = [g.to_pylist() for g in packing.text_groups(texts)]
    assert groups == [["a" * 4, None, "b" * 6], ["c"], ["d" * 50], ["", "é" * 5], ["e"]]
    assert list(packing.text_groups(texts.slice(0, 0))) == []


def test_dotted_capitals_keep_their_ids(word_tokenizer):
    """Random texts made up of characters whose lower case depends on their neighbours."""
    import random

    from reelrec.llm import packing

    r, whole, encode = random.Random(8), Tokenizer.from_file(word_tokenizer), packing.PartIds(word_tokenizer)
    texts = ["".join(r.choice("\u0130\u0130i\u0307\u0301\u093cAaeΣ., \n") for _ in range(r.randint(1, 12))) for _ in range(4000)]
    got = list(packing._encoded(texts, encode))
    assert got == [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_repeated_rows_and_no_rows(spark, byte_tokenizer, word_tokenizer):
    rows = spark.createDataFrame([(1, "twice the same")] * 2 + [(2, "once")], "id long, text string")
    assert sorted(r.id for r in count_tokens(rows, "id", "text", byte_tokenizer).collect()) == [1, 1, 2]
    assert sorted(r.id for r in pack_documents(rows, "id", "text", word_tokenizer).collect()) == [1, 1, 2]
    assert count_tokens(rows.limit(0), "id", "text", byte_tokenizer).isEmpty()
