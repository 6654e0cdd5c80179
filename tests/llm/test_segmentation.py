"""Segmentations against all segmentations of short made-up texts, and exact round trips."""

from __future__ import annotations

import itertools
import os

import pytest

from querylens.llm.segmentation import MODEL_FILE, PieceModel, decode, encode

from .corpus import ODD_TEXTS, SCHEMA, table

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), MODEL_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")


def _all_costs(model, text):
    """The cost of every way to cut ``text`` into pieces, cheapest first."""
    costs = []
    for cuts in itertools.product((False, True), repeat=len(text) - 1):
        ends = [k + 1 for k, cut in enumerate(cuts) if cut] + [len(text)]
        parts = [model.costs.get(text[a:b]) for a, b in zip([0, *ends], ends)]
        if all(parts):
            costs.append(sum(p[0] for p in parts))
    return sorted(costs)


def test_best_paths_match_all_segmentations():
    with open(MODEL, "rb") as file:
        model = PieceModel(file.read())
    for text in (" the", " interesting", "aaaaaaaa", " a", "  running"):
        wanted = _all_costs(model, text)
        found = model.nbest(text, 5)
        assert [cost for cost, _ in found] == wanted[:5]
        assert len({ids for _, ids in found}) == len(found)
        first = model.segment(text)
        assert (first.cost, tuple(first.pieces)) == found[0] or first.cost == wanted[0]
        assert first.gap == (wanted[1] - wanted[0] if len(wanted) > 1 else float("inf"))


def test_many_words_at_once_are_cut_like_single_ones():
    with open(MODEL, "rb") as file:
        model = PieceModel(file.read())
    words = [" the", "a", "\n", "   ", " interesting", "aaaaaaaa", " naïve", "漢字", " 🦉x", "\0", " a\0b", "x" * 64, "x" * 65, " y" * 90]
    found = {segment.text: segment for segment in model.segment_all(words)}
    assert found == {word: model.segment(word) for word in words}
    assert all(segment.exact for segment in found.values())
    assert list(model.segment_all([])) == []


def test_texts_come_back_exactly(spark):
    texts = ODD_TEXTS + [" leading", "trailing ", "a▁b", "two  blanks\n\n", "naïve café 漢字"]
    encoded = encode(table(spark, texts), MODEL).cache()
    assert all(r.round_trip for r in encoded.collect())
    back = {r.doc_id: r.text for r in decode(encoded, MODEL).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts, 1)}


def test_alternatives_are_other_ways_to_write_the_text(spark):
    with open(MODEL, "rb") as file:
        model = PieceModel(file.read())
    text = "interesting words are running"
    row = encode(table(spark, [text]), MODEL, best=4).first()
    seen, last = {tuple(row.ids)}, row.score
    for other in row.alternatives:
        ids = list(row.ids)
        for change in sorted(other.changes, key=lambda c: -c["at"]):
            ids[change["at"]:change["at"] + change.n] = change.ids
        assert model.decode(ids) == text and tuple(ids) not in seen and other.score <= last
        seen.add(tuple(ids))
        last = other.score
    assert len(seen) == 4
    assert encode(spark.createDataFrame([], SCHEMA), MODEL).count() == 0
