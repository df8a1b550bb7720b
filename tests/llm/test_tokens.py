"""Token blocks and packing against plain encoding of the same texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablesmith.llm.packing import pack_sequences
from tablesmith.llm.text import TextEncoder
from tablesmith.llm.token_blocks import pack_blocks, read_corpus, unpack_blocks, write_corpus

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, start string"
# Made-up texts: odd ids, white space, accents and marker strings.
ROWS = [
    (5, "Hello, world. " * 3000, "x"),
    (1, None, None),
    (1, "again", "x"),
    (3, "", "x"),
    (None, "no id", "x"),
    (9, "<|endoftext|> <|ENDOFTEXT|> it's naïve İ é", "x"),
    (9, "same row", "x"),
    (9, "same row", "x"),
]


TOKENIZER = Tokenizer.from_file(VOCABULARY)


def plain_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [2]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=700))
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    words, starts = pack_blocks(ids)
    assert (unpack_blocks(words, starts, len(ids)) == ids).all()
    if len(starts):
        last = len(starts) - 1
        assert (unpack_blocks(words, starts[last:], len(ids) - last * 128) == ids[last * 128 :]).all()


def test_encoder_equals_tokenizer():
    random.seed(3)
    parts = ["a", "B", "É", "ñ", " ", "\n", " ", "\x1c", "\x85", ".", ",", "'s", "1", "<|endoftext|>", "Σ", "́", "!!", "日"]
    texts = ["".join(random.choice(parts) for _ in range(random.randint(0, 30))) for _ in range(500)] + [None]
    for group in (texts, [t for t in texts if "<|" not in (t or "")]):
        ids, lengths = TextEncoder(VOCABULARY).encode(pa.array(group), 2)
        assert len(lengths) == len(group)
        for text, own in zip(group, np.split(ids, np.cumsum(lengths))):
            assert own.tolist() == plain_ids(text)


def test_corpus_files_hold_every_id_in_order(spark):
    rows = read_corpus(write_corpus(spark.createDataFrame(ROWS, SCHEMA).repartition(3), VOCABULARY)).collect()
    expected = sorted((-1 if i is None else i, len(ids := plain_ids(t)), crc(ids)) for i, t, _ in ROWS)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == expected
    place = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == place
        place += r.n_tokens
    ids = [-1 if r.doc_id is None else r.doc_id for r in sorted(rows, key=lambda r: r.start)]
    assert ids == sorted(ids)


def test_packing_places_each_id_once(spark):
    size = 64
    pieces = pack_sequences(spark.createDataFrame(ROWS, SCHEMA).repartition(3), VOCABULARY, size).collect()
    total = sum(len(plain_ids(t)) for _, t, _ in ROWS)
    place = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * size + p.offset == place and p.offset + p.length <= size
        place += p.length
    assert place == total
    long = sorted((p for p in pieces if p.doc_id == 5), key=lambda p: p.start)
    ids = plain_ids(ROWS[0][1])
    assert [p.ids_crc32 for p in long] == [crc(ids[p.start : p.start + p.length]) for p in long]
    assert {p.doc_tokens for p in long} == {len(ids)} and sum(p.length for p in long) == len(ids)


@pytest.mark.parametrize("job", [lambda d: read_corpus(write_corpus(d, VOCABULARY)), lambda d: pack_sequences(d, VOCABULARY)])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []
