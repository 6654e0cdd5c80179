"""Streaming byte-level BPE against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from querylens.llm import byte_pairs
from tests.llm.corpus import ODD_TEXTS, table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.TOKENIZER_FILE)
# Made up for the test: pieces whose neighbours decide where words and tokens end.
PARTS = ["a", "the", "ing", " ", "  ", "\n", "　", "1", "23", "'", "'s", "'re", "!", "--", "x" * 50, "xy" * 300, " " * 400,
         "\n" * 350, "　" * 300, "é", "你" * 200, "🙂", "<|endoftext|>", "<|", "'" * 400, "r", "\x1c", "\x00", "=-" * 200]


@pytest.fixture(scope="module")
def merges():
    with open(FILE, encoding="utf-8") as file:
        return byte_pairs.MergeList(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def encoded(encoder, text, chunk):
    parts = [encoder.feed(text[at:at + chunk]) for at in range(0, len(text), chunk)]
    return np.frombuffer(b"".join([*parts, encoder.finish()]), np.int32).tolist()


def test_tokens_do_not_depend_on_chunks(merges, library):
    dice, encoder, decoder = random.Random(7), byte_pairs.Encoder(merges), byte_pairs.Decoder(merges)
    for number in range(150):
        text = "".join(dice.choices(PARTS, k=dice.randint(0, 12)))
        if number % 2:
            merges.learn([text])
        expected = library.encode(text, add_special_tokens=False).ids
        for chunk in (1 << 16, dice.choice([3, 50, 333])):
            assert encoded(encoder, text, chunk) == expected
        assert "".join(decoder.feed([i]) for i in expected) + decoder.finish() == text


def test_a_long_word_needs_little_room(merges):
    encoder = byte_pairs.Encoder(merges)
    for _ in range(40):
        encoder.feed("ab" * 500)
        assert len(encoder._word) + len(encoder._held) <= 4 * merges.lookahead


def test_lookahead_follows_chains_of_merges():
    # Merges b+c, a+b, z+a: a following c frees a, which frees z.
    assert byte_pairs.sufficient_lookahead([(1, 2, 10), (0, 1, 11), (9, 0, 12)], {k: 1 for k in range(13)}) == 3
    assert byte_pairs.sufficient_lookahead([(9, 0, 12), (0, 1, 11), (1, 2, 10)], {k: 1 for k in range(13)}) == 1


def test_documents(spark, library):
    texts = [*ODD_TEXTS, "one two", "one two", "it's <|endoftext|> here"]
    docs = table(spark, texts).selectExpr("doc_id", "text", "'x' AS ids", "1 AS tokens")
    rows = byte_pairs.decode(byte_pairs.encode(docs, FILE), FILE).collect()
    assert {r.doc_id: (r.ids, r.text) for r in rows} == {
        1 + k: (library.encode(t or "", add_special_tokens=False).ids, t or "") for k, t in enumerate(texts)}
    assert byte_pairs.decode(byte_pairs.encode(table(spark, []), FILE), FILE).count() == 0


def test_digests(spark, library, scratch):
    table(spark, ["Hello, world", None]).write.parquet(f"{scratch}/documents.parquet")
    first, empty = byte_pairs.document_tokens(spark, scratch).orderBy("doc_id").collect()
    ids = library.encode("Hello, world", add_special_tokens=False).ids
    assert tuple(first) == (1, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                            hashlib.sha256(b"Hello, world").hexdigest())
    assert tuple(empty) == (2, 0, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
