"""Alignment of two tokenizers against a plain version that looks at one text at a time."""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from querylens.llm.byte_pairs import TOKENIZER_FILE, MergeList
from querylens.llm.segmentation import MODEL_FILE
from querylens.llm.token_alignment import aligned
from tests.llm.corpus import ODD_TEXTS, table

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER_FILE, MODEL_FILE)]
# Made up for the test.
TEXTS = ["The quick brown fox jumps over it.", "the quick, quick fox", "the quick, quick fox", "<|endoftext|> and <s>",
         "a▁b", "unbelievably -- strange ==== words", "x" * 501 + " end", *ODD_TEXTS]


def plain(texts):
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    with open(FILES[0], encoding="utf-8") as file:
        a_bytes = MergeList(file.read()).bytes_of

    def b_bytes(k):
        piece = b.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(k) else piece.replace("▁", " ").encode()

    found, held = [], Counter()
    for text in texts:
        ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
        spelt = [[a_bytes[i] for i in ids[0]], [b_bytes(i) for i in ids[1]]]
        groups = []
        if text and all(b"".join(s) == f" {text}".encode() for s in spelt):
            groups = cut(ids, [list(accumulate(map(len, s))) for s in spelt])
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        held.update(links.keys())
        found.append((groups, links))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    return [(sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()),
             sum(n for pair, n in links.items() if held[pair] == best[pair[0]]),
             sum(n * held[pair] for pair, n in links.items()),
             hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest()
             if groups else "") for groups, links in found]


def cut(ids, ends):
    groups, at = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        group = []
        for k in range(2):
            start = at[k]
            at[k] = bisect_right(ends[k], end)
            group.append(ids[k][start:at[k]])
        groups.append(group)
    return groups


def rows_of(result):
    return {r.doc_id: tuple(r)[1:] for r in result.collect()}


def test_equals_a_plain_alignment(spark):
    docs = table(spark, TEXTS).repartition(3)
    got = rows_of(aligned(docs, *FILES))
    assert got == {1 + k: row for k, row in enumerate(plain(TEXTS))}


def test_texts_without_an_exact_spelling_have_no_tokens(spark):
    got = rows_of(aligned(table(spark, [None, "", "a▁b"]), *FILES))
    assert set(got.values()) == {(0, 0, 0, 0, 0, 0, "")}


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_tables(spark, texts):
    assert aligned(table(spark, texts), *FILES).count() == len(texts)


def test_clashing_columns_and_repeated_rows(spark):
    docs = table(spark, ["one two", "one two"]).selectExpr("7L AS doc_id", "text", "1 AS portion", "'x' AS pairs", "0 AS at")
    rows = aligned(docs, *FILES).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links
