"""Byte-level BPE as a streaming transducer: a token leaves as soon as no later text can change it.

A merge can only be undone by text to its right through a chain of merges, each applied
later than the one before. The longest such chain of a merge list is its lookahead: a
token that ends that many bytes before the end of what was read is final. So encoding
needs room for the lookahead and one block, however long a word or a text is.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from querylens.llm import textbytes
from querylens.llm.tables import read_table, with_defaults

TOKENIZER_FILE = "byte_bpe_50k.json"
# Characters that are handed to an encoder at once.
CHUNK = 1 << 16
# Words whose tokens a Python process remembers, and the length of the longest one.
_REMEMBERED = 400_000
_SHORT = 64
_NEVER = 1 << 60

# The words that byte-level tokenizers merge separately: contractions, then runs of letters,
# digits or other marks with one blank before them, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORD = regex.compile(WORDS)
# A blank before anything but white space always starts a word, whatever stands around it.
_START = regex.compile(r"(?= \S)")
_LAST_START = regex.compile(r"(?r) \S")
_LOOSE_BLANK = re.compile(r" (?:\s|$)")
_CLASSES = [regex.compile(c) for c in (r"\p{L}+", r"\p{N}+", r"\s+", r"[^\s\p{L}\p{N}]+")]


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves, the others for the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class MergeList:
    """Vocabulary and ranked merges of a byte-level BPE tokenizer, from its JSON description."""

    def __init__(self, description: str):
        parts = json.loads(description)
        model, split = parts["model"], parts["pre_tokenizer"]
        if (model["type"], split["type"], split["add_prefix_space"], parts["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("not a plain byte-level BPE tokenizer")
        alphabet, vocabulary = _byte_alphabet(), model["vocab"]
        self.bytes_of = {i: bytes(alphabet[c] for c in token) for token, i in vocabulary.items()}
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.of_byte = [0] * 256
        for char, byte in alphabet.items():
            self.of_byte[byte] = vocabulary[char]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges],
                                              {i: len(token) for i, token in self.bytes_of.items()})
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        self._pair_ranks = np.argsort(pairs)
        self._pairs = pairs[self._pair_ranks]
        self._results = np.array(self.merged, np.int32)
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a word: the merge with the lowest rank is applied first, the leftmost of equal ones."""
        tokens = [self.of_byte[b] for b in word]
        rank_of = self.ranks.get
        ranks = [rank_of(pair, _NEVER) for pair in zip(tokens, tokens[1:])]
        while ranks and (rank := min(ranks)) != _NEVER:
            at = ranks.index(rank)
            tokens[at:at + 2] = [self.merged[rank]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((tokens[at - 1], tokens[at]), _NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((tokens[at], tokens[at + 1]), _NEVER)
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._pair_ranks[at], _NEVER)

    def merge_all(self, words: list[bytes]) -> Iterator[bytes]:
        """The same for many words at once, as 32-bit ids: every round applies the next merge of each word."""
        size = np.array([len(w) for w in words], np.int64)
        tokens = np.array(self.of_byte, np.int32)[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), size)
        ranks = np.full(len(tokens), _NEVER)
        inner = np.flatnonzero(word[:-1] == word[1:])
        ranks[inner] = self._ranks(tokens[inner], tokens[inner + 1])
        done_words, done_tokens = [], []
        while len(tokens):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            size = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(ranks, starts)
            open_words = np.repeat(lowest != _NEVER, size)
            done_words.append(word[~open_words])
            done_tokens.append(tokens[~open_words])
            hits = np.flatnonzero((ranks == np.repeat(lowest, size)) & open_words)
            at = hits[np.flatnonzero(np.diff(word[hits], prepend=-1))]
            tokens[at] = self._results[ranks[at]]
            stays = open_words
            stays[at + 1] = False
            ranks[at] = ranks[at + 1]
            place = np.cumsum(stays) - 1
            at = place[at]
            tokens, word, ranks = tokens[stays], word[stays], ranks[stays]
            right = at[at + 1 < len(word)]
            right = right[word[right] == word[right + 1]]
            ranks[right] = self._ranks(tokens[right], tokens[right + 1])
            left = at[at > 0] - 1
            left = left[word[left] == word[left + 1]]
            ranks[left] = self._ranks(tokens[left], tokens[left + 1])
        order = np.argsort(word := np.concatenate([*done_words, np.zeros(0, np.int64)]), kind="stable")
        data = np.concatenate([*done_tokens, np.zeros(0, np.int32)])[order].tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return (data[a:b] for a, b in zip([0, *ends], ends))

    def learn(self, texts: list[str]) -> None:
        """Remember the tokens of all short words of some texts."""
        if len(self.known) >= _REMEMBERED:
            self.known.clear()
        new = [w for w in set().union(*map(_split, texts)) - self.known.keys() if len(w) <= _SHORT]
        parts = {w: [w] if w[1:].isalpha() and w[0] == " " else _WORD.findall(w) for w in new}
        words = list(set().union(*parts.values()) - self.known.keys())
        self.known.update(zip(words, self.merge_all([w.encode() for w in words])))
        self.known.update((w, b"".join([self.known[p] for p in of])) for w, of in parts.items() if len(of) > 1)


def _split(text: str) -> list[str]:
    """The text cut where words certainly start."""
    if _LOOSE_BLANK.search(text):
        return _START.split(text)
    first, *others = text.split(" ")
    return [first, *[" " + word for word in others]] if first else [" " + word for word in others]


def sufficient_lookahead(merges: list[tuple[int, int, int]], length: dict[int, int]) -> int:
    """How many bytes before the end of the text read so far the tokens are final.

    ``merges`` holds (left, right, result) by rank. Later text can take the left part of a
    merge away from what stands before it only if that part, or a token that begins with it,
    would have been the right part of a merge with a higher rank. So the reach of a merge is
    the length of its left part, plus the farthest reach of earlier merges whose left part
    begins its right part.
    """
    farthest: dict[int, int] = {}
    begins_with: dict[int, list[int]] = {}
    for left, right, result in merges:
        reach, open_tokens = 0, [right]
        while open_tokens:
            token = open_tokens.pop()
            reach = max(reach, farthest.get(token, 0))
            open_tokens += begins_with.get(token, ())
        farthest[left] = max(farthest.get(left, 0), length[left] + reach)
        begins_with.setdefault(result, []).append(left)
    return max(farthest.values(), default=0)


class Encoder:
    """Encodes one text that is fed in chunks. ``feed`` and ``finish`` return 32-bit token ids as bytes."""

    def __init__(self, merges: MergeList):
        self._merges = merges
        self._block = max(merges.lookahead, 64)
        self._held = ""  # characters that may belong to a special token or to an unfinished word
        self._word = b""  # bytes of an unfinished long word, without its final tokens
        self._class: regex.Pattern | None = None  # what continues that word

    def feed(self, chunk: str) -> bytes:
        text, out = self._held + chunk, []
        self._held = ""
        while found := [(at, -len(s), s) for s in self._merges.special if (at := text.find(s)) >= 0]:
            at, _, special = min(found)
            out += [self._read(text[:at]), self._close(), array("i", [self._merges.special[special]]).tobytes()]
            text = text[at + len(special):]
        # The end of the chunk may be the beginning of a special token.
        keep = max((n for s in self._merges.special for n in range(1, len(s)) if text.endswith(s[:n])), default=0)
        out.append(self._read(text[:len(text) - keep]))
        self._held += text[len(text) - keep:]
        return b"".join(out)

    def finish(self) -> bytes:
        """The tokens of what was held back. The encoder is then ready for the next text."""
        text, self._held = self._held, ""
        return self._read(text) + self._close()

    def _read(self, text: str) -> bytes:
        out = []
        if self._class is not None:
            run = self._class.match(text)
            end = run.end() if run else 0
            if end == len(text):
                return self._extend(text)
            # The last white space of a run belongs to the next word.
            white = self._class is _CLASSES[2]
            out += [self._extend(text[:end]), self._close_word(drop_last=white)]
            text = self._held + text[end:]
            self._held = ""
        last = _LAST_START.search(text)
        cut = last.start() if last else 0
        out.append(self._words(text[:cut]))
        rest = text[cut:]
        if len(rest) > self._block:
            *done, before, word = ["", "", *_WORD.findall(rest)]
            if len(word) <= self._block // 2:
                rest = before + word
            else:
                done.append(before)
                rest = ""
            out += [self._word_tokens(w) for w in done if w]
            if not rest:
                self._class = next(c for c in _CLASSES if c.fullmatch(word[-1]))
                out.append(self._extend(word))
        self._held = rest
        return b"".join(out)

    def _close(self) -> bytes:
        """End the text: what is held back has no successor."""
        text, self._held = self._held, ""
        return self._close_word() + self._words(text)

    def _extend(self, text: str) -> bytes:
        """Add to the unfinished long word and return its tokens that became final."""
        out, data = array("i"), text.encode("utf-8", "surrogatepass")
        for at in range(0, len(data), self._block):
            self._word += data[at:at + self._block]
            # White space may lose its last character, of at most three bytes, to the next word.
            final = len(self._word) - self._merges.lookahead - 3
            if final < self._block:
                continue
            end = 0
            for token in self._merges.merge(self._word):
                if end + len(self._merges.bytes_of[token]) > final:
                    break
                out.append(token)
                end += len(self._merges.bytes_of[token])
            self._word = self._word[end:]
        return out.tobytes()

    def _close_word(self, drop_last: bool = False) -> bytes:
        word, self._word, self._class = self._word, b"", None
        if drop_last:
            start = len(word) - 1
            while word[start] & 0xC0 == 0x80:
                start -= 1
            word, self._held = word[:start], word[start:].decode()
        return array("i", self._merges.merge(word)).tobytes()

    def _words(self, text: str) -> bytes:
        """The tokens of whole words, whose neighbours do not matter."""
        if not text:
            return b""
        known = self._merges.known
        return b"".join([known.get(word) or self._long(word) for word in _split(text)])

    def _long(self, text: str) -> bytes:
        return b"".join([self._word_tokens(word) for word in _WORD.findall(text)])

    def _word_tokens(self, word: str) -> bytes:
        if len(word) > self._block:
            return self._extend(word) + self._close_word()
        return array("i", self._merges.merge(word.encode())).tobytes()


class Decoder:
    """Turns token ids back into text piece by piece; a character split between tokens waits for its last byte.

    Ids outside the vocabulary are passed over, and bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self, merges: MergeList):
        self._bytes_of = merges.bytes_of
        self._state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int]) -> str:
        spelt = self._bytes_of.get
        return self._state.decode(b"".join([spelt(i, b"") for i in ids]))

    def finish(self) -> str:
        """The rest of the text. The decoder is then ready for the next one."""
        return self._state.decode(b"", True)


@lru_cache(1)
def _loaded(description: str) -> MergeList:
    return MergeList(description)


def _described(df: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text as tokens of a byte-level BPE tokenizer: columns doc_id and ids.

    A null text counts as empty, and an empty text has no tokens. Special tokens are
    recognised where their text occurs; none are added. Repeated rows are encoded each.
    ``tokenizer_file`` is read once, where the job is started.
    """
    description = _described(docs, tokenizer_file)
    rows = with_defaults(docs, doc_id=id_column, text=text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _loaded(description.value)
        encoder = Encoder(merges)
        for batch, _ in textbytes.steps(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            merges.learn(texts)
            tokens = [b"".join([*(encoder.feed(text[at:at + CHUNK]) for at in range(0, len(text), CHUNK)),
                                encoder.finish()]) for text in texts]
            ends = np.cumsum([0, *(len(t) // 4 for t in tokens)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(tokens), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """The texts of token sequences: columns doc_id, ids and text. A null sequence gives an empty text."""
    description = _described(encoded, tokenizer_file)
    rows = with_defaults(encoded, doc_id=id_column, ids=ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(_loaded(description.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = []
                for ids in part.column("ids"):
                    ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                    texts.append("".join([*(decoder.feed(ids[k:k + CHUNK].tolist()) for k in range(0, len(ids), CHUNK)),
                                          decoder.finish()]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text that they decode to.

    The tokenizer is TOKENIZER_FILE in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    decoded = decode(encode(read_table(spark, root, "documents"), tokenizer_file), tokenizer_file)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
