"""SentencePiece encoding and decoding with the N best segmentations of every text."""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from querylens.llm.tables import read_table, with_defaults

MODEL_FILE = "piece_bpe_32k.model"
BEST = 3
# Costs are whole numbers, so that equally good paths compare as equal.
UNIT = 1_000_000
# Words whose segments a Python process remembers, before those of the next texts are added.
_REMEMBERED = 400_000
# Longer words are segmented one by one.
_LONG_WORD = 64
_NEVER = 1 << 60
_SEGMENT = re.compile(" *[^ \n]+| +|\n")


class Segment(NamedTuple):
    """The best segmentation of one word with the blanks before it, how much worse the second best is,
    and whether the pieces spell the word.
    """

    text: str
    pieces: array
    cost: int
    gap: float
    exact: bool


class PieceModel:
    """The pieces of a SentencePiece model with their costs (negative log-probabilities).

    A unigram model holds log-probabilities. A BPE model holds merge ranks instead; its
    pieces get the probabilities that Zipf's law gives to these ranks. Characters without
    a piece are spelt in byte pieces, so every text can be encoded and decoded exactly.
    """

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [k for k in range(source.vocab_size()) if not (source.is_control(k) or source.is_unknown(k) or source.is_unused(k))]
        plain = [k for k in ids if not source.is_byte(k)]
        scores = {k: source.get_score(k) for k in plain}
        if all(score == int(score) for score in scores.values()):
            total = math.log(sum(1 / (1 + k) for k in range(len(plain))))
            scores = {k: -math.log(1 - score) - total for k, score in scores.items()}
        self.surface = {k: source.id_to_piece(k).replace("▁", " ").encode() for k in plain}
        self.costs = {self.surface[k].decode(): (round(-UNIT * scores[k]), (k,)) for k in plain}
        self.bytes = {int(source.id_to_piece(k)[1:-1], 16): k for k in ids if source.is_byte(k)}
        self.surface |= {k: bytes([value]) for value, k in self.bytes.items()}
        self.byte_cost = round(-UNIT * min(scores.values()))
        if len(self.bytes) < 256:
            raise ValueError("the model has no pieces for single bytes, so it cannot encode every text")
        if any(re.search("[^ ] |\n", piece) for piece in self.costs):
            raise ValueError("the model has pieces that span words or lines")
        # Beginnings of pieces that are none themselves, so that a search knows when to go on.
        for piece in list(self.costs):
            for end in range(1, len(piece)):
                self.costs.setdefault(piece[:end], ())
        self.known: dict[str, Segment] = {}
        self._single = {piece for piece, entry in self.costs.items() if len(piece) == 1 and entry}
        # The same pieces as a tree for many words at once: from a beginning and one more character to the next.
        numbers = {"": 0} | {piece: k for k, piece in enumerate(self.costs, 1)}
        steps = sorted((numbers[piece[:-1]] << 21 | ord(piece[-1]), k) for piece, k in numbers.items() if piece)
        self._steps, self._next = np.array(steps, np.int64).T.copy()
        self._ids = np.array([-1, *(entry[1][0] if entry else -1 for entry in self.costs.values())], np.int32)
        self._paid = np.array([0, *(entry[0] if entry else 0 for entry in self.costs.values())], np.int64)

    def _lattice(self, text: str) -> tuple[list[list[tuple[int, int, tuple[int, ...]]]], list[int]]:
        """The pieces that end at every position, and the lowest cost from the start to there."""
        table, size = self.costs, len(text)
        into, ahead = [[] for _ in range(size + 1)], [0] + [math.inf] * size
        for begin in range(size):
            paid = ahead[begin]
            if text[begin] not in table or not table[text[begin]]:
                spelt = tuple(self.bytes[b] for b in text[begin].encode())
                into[begin + 1].append((begin, self.byte_cost * len(spelt), spelt))
                ahead[begin + 1] = min(ahead[begin + 1], paid + self.byte_cost * len(spelt))
            for end in range(begin + 1, size + 1):
                piece = table.get(text[begin:end])
                if piece:
                    into[end].append((begin, *piece))
                    if paid + piece[0] < ahead[end]:
                        ahead[end] = paid + piece[0]
                elif piece is None:
                    break
        return into, ahead

    def segment(self, text: str) -> Segment:
        """The cheapest path through the lattice of ``text``, and the gap to the next one.

        The next one leaves the cheapest path somewhere, so it is the cheapest of all paths
        that use a piece off it.
        """
        into, ahead = self._lattice(text)
        on_path, at = {}, len(text)
        while at:
            begin, _, ids = next(e for e in into[at] if ahead[e[0]] + e[1] == ahead[at])
            on_path[at] = ids
            at = begin
        behind, second = [math.inf] * len(text) + [0], math.inf
        for end in range(len(text), 0, -1):
            rest, best = behind[end], on_path.get(end)
            for begin, cost, ids in into[end]:
                if cost + rest < behind[begin]:
                    behind[begin] = cost + rest
                if ids is not best and ahead[begin] + cost + rest < second:
                    second = ahead[begin] + cost + rest
        pieces = array("i", [k for end in reversed(on_path) for k in on_path[end]])
        return Segment(text, pieces, ahead[-1], second - ahead[-1], self._spelt(pieces) == text)

    def segment_all(self, words: list[str]) -> Iterator[Segment]:
        """What :meth:`segment` returns for each of ``words``, in any order.

        The lattices of all words are built and searched together, one character further at
        a time. Very long words and those with characters that have no piece go one by one.
        """
        plain = [word for word in words if len(word) <= _LONG_WORD and self._single.issuperset(word)]
        if len(plain) < len(words):
            yield from map(self.segment, set(words).difference(plain))
        if not plain:
            return
        # Every word is followed by one character without a piece, whose place stands for the word's end.
        chars = np.frombuffer(("\0".join(plain) + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, plain), np.int64, len(plain))
        ends = np.cumsum(sizes + 1) - 1
        word = np.repeat(np.arange(len(plain)), sizes + 1)
        offset = np.arange(len(chars)) - (ends - sizes)[word]

        begin, end, node = self._edges(chars)
        cost = self._paid[node]
        ahead, via = np.where(offset == 0, 0, _NEVER), np.zeros(len(chars), np.int64)
        for edges in _by_step(offset[begin]):
            total = ahead[begin[edges]] + cost[edges]
            better = total < ahead[end[edges]]
            edges = edges[better]
            ahead[end[edges]], via[end[edges]] = total[better], edges
        behind = np.full(len(chars), _NEVER)
        behind[ends] = 0
        for edges in reversed(_by_step(offset[end])):
            behind[begin[edges]] = np.minimum(behind[begin[edges]], cost[edges] + behind[end[edges]])

        on_path, at = np.zeros(len(begin), bool), ends
        while len(at):
            on_path[via[at]] = True
            at = begin[via[at]]
            at = at[offset[at] > 0]
        second = np.full(len(plain), _NEVER)
        np.minimum.at(second, word[begin[~on_path]], (ahead[begin] + cost + behind[end])[~on_path])
        gaps = np.where(second < _NEVER, second - ahead[ends], np.inf).tolist()
        path = np.flatnonzero(on_path)
        path = path[np.argsort(begin[path])]
        pieces = array("i", self._ids[node[path]].tobytes())
        until = np.cumsum(np.bincount(word[begin[path]], minlength=len(plain))).tolist()
        exact = self._spelt(pieces) == "".join(plain)
        for text, start, stop, paid, gap in zip(plain, [0, *until], until, ahead[ends].tolist(), gaps):
            own = pieces[start:stop]
            yield Segment(text, own, paid, gap, exact or self._spelt(own) == text)

    def _edges(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in ``chars``: where they begin and end, and their numbers in the tree."""
        begin = at = np.arange(len(chars))
        node, found = np.zeros(len(chars), np.int64), []
        while len(begin):
            step = node << 21 | chars[at]
            place = np.minimum(np.searchsorted(self._steps, step), len(self._steps) - 1)
            known = self._steps[place] == step
            begin, at, node = begin[known], at[known] + 1, self._next[place[known]]
            whole = self._ids[node] >= 0
            found.append((begin[whole], at[whole], node[whole]))
        return tuple(map(np.concatenate, zip(*found)))

    def nbest(self, text: str, best: int) -> list[tuple[int, tuple[int, ...]]]:
        """The ``best`` cheapest paths through the lattice of ``text``: cost and piece ids.

        The search runs backwards from the end. What it has paid plus the forward cost of
        where it stands is exactly the cheapest path that it can still complete, so paths
        come out in order.
        """
        into, ahead = self._lattice(text)
        found, pushed = [], 0
        queue: list[tuple] = [(ahead[-1], len(text), 0, 0, None)]
        while queue and len(found) < best:
            total, at, _, paid, path = heapq.heappop(queue)
            if at == 0:
                ids: list[int] = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((total, tuple(ids)))
            for begin, cost, piece in into[at]:
                pushed += 1
                heapq.heappush(queue, (paid + cost + ahead[begin], begin, pushed, paid + cost, (piece, path)))
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of pieces, without the blank that encoding put before it."""
        return self._spelt(ids)[1:]

    def _spelt(self, ids: Sequence[int]) -> str:
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> PieceModel:
    """The model, built once in every Python process and kept with its words for later tasks."""
    return PieceModel(model)


def _by_step(offsets: np.ndarray) -> list[np.ndarray]:
    """The places of each value in ``offsets`` (at most _LONG_WORD), from the smallest value on."""
    return np.split(np.argsort(offsets.astype(np.uint8), kind="stable"), np.cumsum(np.bincount(offsets))[:-1])


def _alternatives(segments: list[Segment], best: int, nbest) -> list[tuple[int, tuple[tuple[int, tuple[int, ...]], ...]]]:
    """The ``best`` cheapest choices over all segments: extra cost, and the segments that differ with their pieces.

    A choice among the N best differs from the best in at most N - 1 segments, and there
    are always such choices among the N - 1 segments with the smallest gaps.
    """
    totals: list[tuple[int, tuple]] = [(0, ())]
    for k in np.argsort([s.gap for s in segments], kind="stable")[:best - 1].tolist():
        segment = segments[k]
        options = [(0, ()), *((cost - segment.cost, ((k, ids),)) for cost, ids in nbest(segment.text)
                              if ids != tuple(segment.pieces))]
        totals = heapq.nsmallest(best, [(extra + more, changes + change)
                                        for extra, changes in totals for more, change in options])
    return totals


def encode(docs: DataFrame, model_file: str, best: int = BEST, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """Every text as pieces of a SentencePiece model, with its ``best`` cheapest segmentations.

    Returns doc_id, ids (the best segmentation), score (its log-probability), alternatives
    (the next best ones: score and changes, each of which puts ``ids`` in place of ``n``
    pieces from ``at`` on) and round_trip (whether the pieces decode to the text). A null
    text counts as empty, and an empty text has no pieces and no alternatives.

    ``model_file`` is read once, where the job is started.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = with_defaults(docs, doc_id=id_column, text=text_column)
    change = pa.struct([("at", pa.int32()), ("n", pa.int32()), ("ids", pa.list_(pa.int32()))])
    other = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(model.value)
        known = pieces.known
        nbest = lru_cache(20_000)(lambda text: pieces.nbest(text, best))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                flat, ends, scores, others, same = array("i"), [0], [], [], []
                texts = part.column("text").to_pylist()
                split = [_SEGMENT.findall(f" {text}") if text else [] for text in texts]
                distinct = set().union(*split)
                if len(known) >= _REMEMBERED:
                    for word in known.keys() - distinct:
                        del known[word]
                known.update((segment.text, segment) for segment in pieces.segment_all(list(distinct.difference(known))))
                for text, words in zip(texts, split):
                    segments = [known[word] for word in words]
                    _, cut, costs, _, exact = zip(*segments) if segments else [()] * 5
                    flat.frombytes(b"".join(cut))
                    total = sum(costs)
                    starts = list(accumulate(map(len, cut), initial=0))
                    scores.append(-total / UNIT)
                    others.append([{"score": -(total + extra) / UNIT, "changes": [
                        {"at": starts[k], "n": len(cut[k]), "ids": ids} for k, ids in sorted(changes)]}
                        for extra, changes in _alternatives(segments, best, nbest)[1:]])
                    same.append(all(exact) and "".join(words)[1:] == (text or ""))
                    ends.append(len(flat))
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ids, pa.array(scores, pa.float64()), pa.array(others, other), pa.array(same, pa.bool_())],
                    ["doc_id", "ids", "score", "alternatives", "round_trip"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>, score double, alternatives array<struct<score: double, "
                                "changes: array<struct<at: int, n: int, ids: array<int>>>>>, round_trip boolean")


def decode(encoded: DataFrame, model_file: str, id_column: str = "doc_id", pieces_column: str = "ids") -> DataFrame:
    """The texts of piece sequences: columns doc_id and text. A null sequence gives an empty text."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())
    rows = with_defaults(encoded, doc_id=id_column, ids=pieces_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model.value)
        for batch in batches:
            texts = [pieces.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` in pieces of the model MODEL_FILE in the folder that TOKENIZER_DIR names."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return (encode(read_table(spark, root, "documents"), model_file)
            .withColumn("n_pieces", F.size("ids").cast("long")))
