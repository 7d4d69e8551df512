import os
import random
from array import array
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from taxroll.llm.common import read_raw
from taxroll.llm.packing import (TokenIds, default_tokenizer, non_negative_least_squares, pack_documents, pack_lengths,
                                 packed_documents)


def assert_packed(rows, texts, size=2048):
    """Every token of every document lies in one piece, and every sequence is without gaps."""
    encoder = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == crc32(array("I", ids[at:at + r.length]).tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return 1 - sum(r.length for r in rows) / (size * len(sequences))


def test_documents(spark, root):
    texts = {r.doc_id: r.text for r in read_raw(spark, root, "documents").collect()}
    assert assert_packed(packed_documents(spark, root).collect(), texts) < 0.03


def test_odd_texts(spark):
    texts = {1: None, 2: "", 3: "a\x1cb\u0085c <|endoftext|> Don't Éaª ﬁ ΣΑΣ ß### 12ab\tx_y\r\n İ", 4: "word " * 5000,
             5: "x" * 30_000, None: "no id"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int")
    assert_packed(pack_documents(docs, default_tokenizer()).collect(), texts)
    assert pack_documents(docs.limit(0), default_tokenizer()).collect() == []
    twice = pack_documents(docs.where("doc_id = 1").union(docs.where("doc_id = 1")), default_tokenizer())
    assert len({(r.sequence_id, r.offset) for r in twice.collect()}) == 2


def test_words_have_the_ids_that_they_have_in_texts():
    known, encoder = TokenIds(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice("aBcÉéñÖßÿ .,;!?#$*&%'_-1 2\n\t") for _ in range(60))
        assert known.of_text(text) == array("I", encoder.encode(text, add_special_tokens=False).ids).tobytes()


@pytest.mark.parametrize("lengths", [
    [1500] * 3000 + [700] * 50, [1025] * 999, [683] * 1000, [2048] * 5, [1], [],
    [random.Random(5).randint(1, 2048) for _ in range(1)] + list(range(1, 2049))])
def test_little_padding_for_any_lengths(lengths):
    lengths = np.array(lengths, int)
    sequences = pack_lengths(lengths, 2048)
    assert sum(n for s in sequences for _, _, n in s) == lengths.sum()
    assert max((sum(n for _, _, n in s) for s in sequences), default=0) <= 2048
    assert len(sequences) <= lengths.sum() / 2048 * 1.06 + 2


def test_least_squares_are_at_a_minimum():
    rng = np.random.default_rng(6)
    a, b = rng.random((12, 40)), rng.random(12) * 10
    x = non_negative_least_squares(a, b)
    slope = a.T @ (a @ x - b)
    assert (x >= 0).all() and (slope > -1e-3).all() and np.abs(slope[x > 0]).max() < 1e-3
