"""Language-model scores by context mixing.

The model predicts the bits of every word, one after the other. Hashed contexts of
several lengths each predict a bit; a gate, chosen by how much the longest contexts have
seen, picks the weights that combine them, and an adaptive map corrects the result. How
often the whole word has occurred then refines the word's probability, and so does how
often it followed the same one to three words in any training text; each such context
weighs more the more it has seen. Where two words have been seen in the same text before,
the word that followed them is predicted again, with a confidence that grows while such
predictions come true.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from querylens.llm import textbytes
from querylens.llm.tables import fold, read_table, stored, stored_by, with_defaults

# Bytes of context of the predictors. A context never reaches beyond the word's start.
ORDERS = (1, 2, 3, 4, 6)
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
GATES = 12
LEVELS = 33
# Distinct words that one task fits mixing weights on, on average. Every word is in one such portion.
PORTION = 100_000
# Bytes of words whose bits are shuffled together before the weights learn from them.
FIT_BYTES = 20_000
# Longest run of words that is counted: a word and the three before it.
LONGEST = 4
# Bytes of text whose runs are counted together before they are sent. Larger chunks send fewer runs.
CHUNK_BYTES = 4 << 20
# Runs of one length whose counts one task compares at once, on average. The number of buckets follows from it.
BUCKET = 1 << 21
# Lengths of a run of fulfilled predictions that are told apart.
RUNS = 12


def _bits(data: np.ndarray, begin: np.ndarray, hashed: textbytes.SpanHasher,
          here: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the 8 bits of every byte, or of those at ``here``: the slot in each order's table, and the bit.

    ``begin`` holds where the word of each byte starts.
    """
    here = np.arange(len(data)) if here is None else here
    contexts = [hashed(np.maximum(begin[here], here - order), here) for order in ORDERS]
    data = data[here]
    for k in range(8):
        node = (data.astype(np.uint64) | np.uint64(256)) >> np.uint64(8 - k)
        slots = np.stack([((c ^ (node * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0x9E3779B97F4A7C15))
                          >> np.uint64(64 - SLOT_BITS) for c in contexts]).astype(np.int64)
        yield slots, (data >> (7 - k)) & 1


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in one run of bytes, each closed by a blank; where each byte's word starts; and all starts."""
    data = np.frombuffer(b"".join(w + b" " for w in words), np.uint8)
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    starts = np.cumsum(sizes) - sizes
    return data, np.repeat(starts, sizes), starts


@dataclass
class Speller:
    """Bit counts per order and slot, mixing weights per gate, and the adaptive map."""

    counts: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def __post_init__(self) -> None:
        self.evidence = np.log((self.counts[1] + 0.4) / (self.counts[0] + 0.4)).astype(np.float32)
        self.gates = _gate(self.counts.sum(axis=0)[-1])

    def log10(self, data: np.ndarray, begin: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The log-probability of every word's bytes and its end."""
        hashed, here = textbytes.SpanHasher(data), np.arange(len(data))
        # Bytes that agree in their longest context have the same probability.
        longest = hashed(np.maximum(begin, here - max(ORDERS)), here)
        _, first, which = np.unique(longest ^ textbytes.scramble(data + np.uint64(1)), return_index=True, return_inverse=True)
        total = np.zeros(len(first))
        for slots, bit in _bits(data, begin, hashed, first):
            gate = self.gates[slots[-1]]
            mixed = self.weights[gate, -1]
            for k in range(len(ORDERS)):
                mixed = mixed + self.weights[gate, k] * self.evidence[k][slots[k]]
            chance = _refine(self.refined, gate, mixed)
            total += np.log10(np.where(bit == 1, chance, 1 - chance))
        return np.add.reduceat(total[which], starts) if len(starts) else np.zeros(0)


def _gate(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(seen + 1), GATES - 1).astype(np.int64)


def _level(mixed: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(mixed * 2) + LEVELS // 2, 0, LEVELS - 1).astype(np.int64)


def _refine(refined: np.ndarray, gate: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    """The mean of the mixed probability and what came true at this gate and level."""
    return np.clip((1 / (1 + np.exp(-np.clip(mixed, -30, 30))) + refined[gate, _level(mixed)]) / 2, 1e-7, 1 - 1e-7)


def _start() -> tuple[np.ndarray, np.ndarray]:
    """The mixing weights before any bit was seen, and how often each level came true."""
    weights = np.full((GATES, len(ORDERS) + 1), 0.3)
    weights[:, -1] = 0
    at = 1 / (1 + np.exp(-(np.arange(LEVELS) - LEVELS // 2) / 2))
    return weights, np.repeat(np.stack([1 - at, at], axis=1)[None], GATES, axis=0) * 4


def _learn(counts: np.ndarray, words: list[bytes], rate: float = 0.02, block: int = 4096) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mixing weights learnt online from one pass over ``words``, with the bits seen per gate
    and how often each level of a gate was followed by a zero or a one.

    The words are among those counted, so each bit is predicted from the counts without itself.
    """
    weights, _ = _start()
    seen, hits = np.zeros(GATES, np.int64), np.zeros((GATES, LEVELS, 2), np.int64)
    shuffle = np.random.Generator(np.random.PCG64(1)).permutation
    data, begin, _ = _joined([words[k] for k in shuffle(len(words))])
    # The zeros and ones of a slot lie side by side, so that they are looked up together.
    pairs, tables = np.moveaxis(counts, 0, 2).reshape(-1, 2), np.arange(len(ORDERS))[:, None] * SLOTS
    for first in range(0, len(data), FIT_BYTES):
        # The longest context of the first byte lies before it.
        back = min(first, max(ORDERS))
        part = slice(first - back, first + FIT_BYTES)
        near = data[part]
        parts = list(_bits(near, np.maximum(begin[part] - (first - back), 0), textbytes.SpanHasher(near)))
        slots, bits = np.concatenate([s[:, back:] for s, _ in parts], axis=1), np.concatenate([b[back:] for _, b in parts])
        order = shuffle(len(bits))
        bits, found = bits[order].astype(int), pairs.take(slots[:, order] + tables, axis=0)
        for at in range(0, len(order), block):
            bit = bits[at:at + block]
            zeros, ones = (np.maximum(found[:, at:at + block, v] - (bit == v), 0) for v in (0, 1))
            inputs = np.vstack((np.log((ones + 0.4) / (zeros + 0.4)), np.ones(len(bit))))
            gate = _gate((zeros + ones)[-1])
            mixed = (weights[gate].T * inputs).sum(axis=0)
            error = bit - 1 / (1 + np.exp(-np.clip(mixed, -30, 30)))
            size = np.bincount(gate, minlength=GATES)
            for k, values in enumerate(inputs):
                weights[:, k] += rate * np.bincount(gate, error * values, minlength=GATES) / np.sqrt(np.maximum(size, 1))
            seen += size
            hits += np.bincount((gate * LEVELS + _level(mixed)) * 2 + bit, minlength=hits.size).reshape(hits.shape)
    return weights, seen, hits


def _speller(counts: np.ndarray, weights: np.ndarray, hits: np.ndarray) -> Speller:
    hits = hits + _start()[1]
    return Speller(counts, weights, hits[:, :, 1] / hits.sum(axis=2))


def fit_mixing(counts: np.ndarray, words: list[bytes]) -> Speller:
    """Weights and adaptive map, learnt from one pass over ``words``."""
    weights, _, hits = _learn(counts, words)
    return _speller(counts, weights, hits)


def _learn_all(vocabulary: DataFrame, distinct: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`_learn` returns, learnt from every word of ``vocabulary`` by many tasks.

    Each task learns from a portion of the words. A gate's weights are the mean over all
    portions, in which each counts by the bits that it saw at this gate.
    """
    shared = vocabulary.sparkSession.sparkContext.broadcast(counts)
    portions = -(-distinct // PORTION) or 1

    def learn(portion: pa.Table) -> pa.Table:
        weights, seen, hits = _learn(shared.value, sorted(portion["word"].to_pylist()))
        found = np.concatenate((seen[:, None], weights * seen[:, None], hits.reshape(GATES, -1)), axis=1).ravel()
        return pa.table({"cell": np.arange(len(found)), "total": found})

    sums = (vocabulary.select("word", F.pmod(F.xxhash64("word"), F.lit(portions)).alias("portion"))
            .groupBy("portion").applyInArrow(learn, "cell long, total double")
            .groupBy("cell").agg(F.sum("total").alias("total")).toArrow())
    found = np.zeros(GATES * (len(ORDERS) + 2 + 2 * LEVELS))
    found[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    seen, weights, hits = np.split(found.reshape(GATES, -1), [1, len(ORDERS) + 2], axis=1)
    weights = np.where(seen > 0, weights / np.maximum(seen, 1), _start()[0])
    return weights, seen[:, 0], hits.reshape(GATES, LEVELS, 2)


def _repeats(row: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word: whether the two words before it occurred earlier in the text, whether the
    same word followed them there, and how many such predictions in a row held before it.

    The last array has one more item, for what follows the last word.
    """
    known, hit = np.zeros(len(word), bool), np.zeros(len(word), bool)
    contexts, first = textbytes.windows(textbytes.scramble(word.astype(np.uint64)), row, 2)
    contexts ^= textbytes.scramble(row[first].astype(np.uint64) + np.uint64(1))
    follows = first + 2 < len(word)
    follows[follows] = row[first[follows] + 2] == row[first[follows]]
    contexts, at = contexts[follows], first[follows] + 2
    order = np.argsort(contexts, kind="stable")
    same = np.flatnonzero(contexts[order][1:] == contexts[order][:-1])
    now, before = at[order[same + 1]], at[order[same]]
    known[now] = True
    hit[now] = word[now] == word[before]
    missed = np.maximum.accumulate(np.concatenate(([-1], np.where(hit, -1, np.arange(len(word))))))
    return known, hit, np.minimum(np.arange(len(word) + 1) - 1 - missed, RUNS - 1)


def _repeat_rates(chunks: DataFrame) -> np.ndarray:
    """How often a repeat is predicted rightly after each length of run, in the training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, RUNS), np.int64)
        for t in _each(batches):
            words = t.which < len(t.spelt) - 1
            known, hit, run = _repeats(t.row[words], t.which[words])
            totals += [np.bincount(run[:-1][chosen & t.learnt[words]], minlength=RUNS) for chosen in (known, hit)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(RUNS)), *map(pa.array, totals)], ["run", "known", "hits"])

    found = (chunks.select(*CHUNK).mapInArrow(count, "run long, known long, hits long").groupBy("run")
             .agg(F.sum("known").alias("known"), F.sum("hits").alias("hits")).toPandas().set_index("run"))
    found = found.reindex(range(RUNS), fill_value=0)
    return np.clip((found["hits"].to_numpy(float) + 0.5) / (found["known"].to_numpy(float) + 2), 1e-4, 0.999)


def count_words(chunks: DataFrame) -> DataFrame:
    """How often every word occurs in the training texts: columns word and n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _each(batches):
            times = np.bincount(t.which[t.learnt], minlength=len(t.spelt))[:-1]
            found = pa.RecordBatch.from_arrays([pa.array(t.spelt[:-1], pa.binary()), pa.array(times)], ["word", "n"])
            yield found.filter(pa.array(times > 0))

    return chunks.select(*CHUNK).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _bit_counts(vocabulary: DataFrame) -> np.ndarray:
    """Zeros and ones in every order's every slot, over all distinct words. The size is fixed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(ORDERS), 2 * SLOTS), np.int64)
        for batch in batches:
            data, begin, _ = _joined(batch.column("word").to_pylist())
            for slots, bit in _bits(data, begin, textbytes.SpanHasher(data)):
                for total, slot in zip(totals, slots):
                    total += np.bincount(2 * slot + bit, minlength=2 * SLOTS)
        flat = totals.ravel()
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["cell", "n"])

    found = vocabulary.select("word").mapInArrow(count, "cell long, n long").groupBy("cell").agg(
        F.sum("n").alias("n")).select(F.col("cell").cast("int"), F.col("n").cast("float")).toArrow()
    flat = np.zeros(len(ORDERS) * SLOTS * 2, np.float32)
    flat[found["cell"].to_numpy()] = found["n"].to_numpy()
    return np.ascontiguousarray(np.moveaxis(flat.reshape(len(ORDERS), SLOTS, 2), 2, 0))


# What a chunk of texts holds: its rows without their text, its distinct words, and the words' order.
CHUNK = ("docs", "words", "tokens", "size")
# Distinct runs of a chunk, sent to the bucket that counts them.
QUESTIONS = "chunk long, bucket long, size long, runs binary, n binary"


@dataclass
class _Tokens:
    """The tokens of some texts in order: which distinct word each is, the last of which stands for a text's end."""

    docs: pa.RecordBatch
    spelt: list[bytes]
    which: np.ndarray

    def __post_init__(self) -> None:
        ends = self.which == len(self.spelt) - 1
        self.row = np.cumsum(ends) - ends
        self.learnt = self.docs.column("learnt").to_numpy(zero_copy_only=False)[self.row]

    def hashes(self) -> np.ndarray:
        """A hash for every distinct word."""
        data, _, starts = _joined(self.spelt[:-1])
        return np.append(textbytes.SpanHasher(data)(starts, np.append(starts[1:], len(data))[:len(starts)] - 1), np.uint64(1))

    def runs(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every run of ``length`` tokens of a text, and where it ends."""
        found, first = textbytes.windows(hashes[self.which], self.row, length)
        return found, first + length - 1


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tokens]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _tokens(row)


def _tokens(row: dict) -> _Tokens:
    words = pa.decompress(row["words"][8:], int.from_bytes(row["words"][:8], "little"), "zstd", asbytes=True)
    return _Tokens(_thawed(row["docs"]), words.split(b" "), _unpacked(row["tokens"], row["size"]).astype(np.int64))


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed after sorting their bytes by place value."""
    places = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(places, "zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(places.T).view(np.uint64).ravel()


def _asked(t: _Tokens, length: int, hashes: np.ndarray, repeated: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``length`` tokens that may occur elsewhere too, and where they end.

    ``repeated`` tells at which tokens a pair ends that does. A run that holds any other
    pair occurs only here.
    """
    runs, at = t.runs(hashes, length)
    if repeated is not None:
        chosen = np.logical_and.reduce([repeated[at - k] for k in range(length - 1)])
        runs, at = runs[chosen], at[chosen]
    return runs, at


def _dealt(runs: np.ndarray, length: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs in ascending order, the bucket of each, and which of them each run is.

    Each length has 2**bits buckets. Of the hash that follows the bucket's bits, a single
    word keeps 48 bits and a longer run 40: two runs of a bucket are then confused once in
    some 500,000 questions.
    """
    kept = min(48 if length == 1 else 40, 64 - bits)
    runs, which = np.unique(runs >> np.uint64(64 - bits - kept), return_inverse=True)
    return runs & np.uint64((1 << kept) - 1), (runs >> np.uint64(kept)).astype(np.int64) + (length << bits), which


def _questions(chunk: int, runs: np.ndarray, length: int, bits: int, learnt: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """The distinct runs by bucket, with how often each occurs in the chunk's training texts and whether
    it occurs twice in the chunk. Sorted hashes are sent as their differences."""
    runs, bucket, which = _dealt(runs, length, bits)
    counts = 2 * np.bincount(which, learnt, len(runs)).astype(np.int64) + (np.bincount(which, times, len(runs)) > 1)
    used, starts = np.unique(bucket, return_index=True)
    parts = list(zip(starts, np.append(starts[1:], len(runs))))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(used), chunk)), pa.array(used), pa.array([b - a for a, b in parts], pa.int64()),
         pa.array([_packed(np.diff(runs[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
         pa.array([_packed(counts[a:b]) for a, b in parts], pa.binary())], ["chunk", "bucket", "size", "runs", "n"])


def _answer(sent: pa.Table) -> pa.Table:
    """For one bucket's runs, in the order of each chunk's: twice how often each occurs in all
    training texts, and one more if it occurs more than once in all texts."""
    sizes = sent["size"].to_pylist()
    runs = np.concatenate([np.cumsum(_unpacked(r, size), dtype=np.uint64) for r, size in zip(sent["runs"].to_pylist(), sizes)])
    counts = np.concatenate([_unpacked(n, size) for n, size in zip(sent["n"].to_pylist(), sizes)]).astype(np.int64)
    _, which = np.unique(runs, return_inverse=True)
    totals = 2 * np.bincount(which, counts >> 1).astype(np.int64) + (np.bincount(which, 1 + (counts & 1)) > 1)
    answers = [_packed(part) for part in np.split(totals[which], np.cumsum(sizes)[:-1])]
    return pa.table({"chunk": sent["chunk"], "bucket": sent["bucket"], "size": sent["size"], "n": pa.array(answers, pa.binary())})


def _answers(sent: DataFrame) -> DataFrame:
    return sent.groupBy("bucket").applyInArrow(_answer, "chunk long, bucket long, size long, n binary")


def _received(answered: pa.Table, length: int, bits: int) -> np.ndarray:
    """The answers for all distinct runs of ``length`` tokens of a chunk, in ascending order of the runs."""
    own = [r for r in answered.sort_by("bucket").to_pylist() if r["bucket"] >> bits == length]
    return np.concatenate([np.zeros(0, np.uint64), *(_unpacked(r["n"], r["size"]) for r in own)]).astype(np.int64)


def _count_pairs(chunks: DataFrame, bits: int) -> DataFrame:
    """For every chunk, the answers for its distinct words and for the pair that ends at each token."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                t = _tokens(row)
                hashes = t.hashes()
                yield _questions(row["chunk"], hashes, 1, bits, np.bincount(t.which, t.learnt, len(hashes)), np.bincount(t.which, minlength=len(hashes)))
                runs, at = t.runs(hashes, 2)
                yield _questions(row["chunk"], runs, 2, bits, t.learnt[at], np.ones(len(at)))

    def receive(chunk: pa.Table, answered: pa.Table) -> pa.Table:
        t = _tokens(chunk.to_pylist()[0])
        hashes = t.hashes()
        words = _received(answered, 1, bits)[_dealt(hashes, 1, bits)[2]]
        runs, at = t.runs(hashes, 2)
        pairs = np.zeros(len(t.which), np.int64)
        pairs[at] = _received(answered, 2, bits)[_dealt(runs, 2, bits)[2]]
        return pa.table({"chunk": chunk["chunk"], "singles": pa.array([_packed(words)], pa.binary()), "pairs": pa.array([_packed(pairs)], pa.binary())})

    answers = _answers(chunks.mapInArrow(send, QUESTIONS))
    return stored_by(chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        receive, "chunk long, singles binary, pairs binary"), "pair-counts", "chunk")


def _count_longer(chunks: DataFrame, bits: int) -> DataFrame:
    """For every chunk, how often the longer runs that end at each token occur in training, and what
    :func:`_followed` returns. ``chunks`` has the counts of words and pairs. Only runs of pairs that
    occur elsewhere are sent."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                t = _tokens(row)
                hashes, repeated = t.hashes(), _unpacked(row["pairs"], row["size"]) & np.uint64(1) == 1
                for length in range(3, LONGEST + 1):
                    runs, at = _asked(t, length, hashes, repeated)
                    yield _questions(row["chunk"], runs, length, bits, t.learnt[at], np.ones(len(at)))

    def receive(chunk: pa.Table, answered: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        t = _tokens(row)
        hashes, repeated = t.hashes(), _unpacked(row["pairs"], row["size"]) & np.uint64(1) == 1
        longer = np.zeros((LONGEST - 2, len(t.which)), np.int64)
        for length in range(3, LONGEST + 1):
            _, everywhere = t.runs(hashes, length)
            longer[length - 3, everywhere] = t.learnt[everywhere]
            runs, at = _asked(t, length, hashes, repeated)
            longer[length - 3, at] = _received(answered, length, bits)[_dealt(runs, length, bits)[2]] >> 1
        followed = _followed(t, _times(t, row["singles"], row["pairs"], longer))
        return pa.table({"chunk": chunk["chunk"], "longer": pa.array([_packed(longer.ravel())], pa.binary()), "followed": pa.array([followed.ravel()])})

    answers = _answers(chunks.mapInArrow(send, QUESTIONS))
    return stored_by(chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        receive, "chunk long, longer binary, followed array<bigint>"), "run-counts", "chunk")


def _times(t: _Tokens, singles: bytes, pairs: bytes, longer: np.ndarray) -> np.ndarray:
    """How often the run of each length that ends at each token occurs in the training texts."""
    words = _unpacked(singles, len(t.spelt)).astype(np.int64)[t.which]
    return np.concatenate((np.stack((words, _unpacked(pairs, len(t.which)).astype(np.int64))) >> 1, longer))


def _context_gate(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(seen), GATES - 1).astype(np.int64)


def _place(t: _Tokens) -> np.ndarray:
    """How many tokens of its text stand before each token."""
    here = np.arange(len(t.row))
    return here - np.searchsorted(t.row, t.row)


def _followed(t: _Tokens, times: np.ndarray) -> np.ndarray:
    """For each length of context and gate: how many training tokens follow a context that
    occurs elsewhere too, and how many of them follow it nowhere else."""
    found, place = np.zeros((2, LONGEST, GATES), np.int64), _place(t)
    for k in range(1, LONGEST):
        at = np.flatnonzero((place >= k) & t.learnt)
        at = at[times[k - 1, at - 1] > 1]
        gate = _context_gate(times[k - 1, at - 1])
        found[0, k] = np.bincount(gate, minlength=GATES)
        found[1, k] = np.bincount(gate[times[k, at] == 1], minlength=GATES)
    return found


def _context_weights(counted: DataFrame) -> np.ndarray:
    """For each length of context and gate: how often what follows it has followed it before.

    Every occurrence in the training texts is judged by all the others.
    """
    sums = counted.select(F.posexplode("followed").alias("cell", "n")).groupBy("cell").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(2 * LONGEST * GATES)
    for r in sums:
        found[r["cell"]] = r["n"]
    n, new = found.reshape(2, LONGEST, GATES)
    return np.minimum((n - new) / (n + 1), 0.999)


def _by_context(inside: np.ndarray, times: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the contexts add to each token's probability, and the share that they leave to its own count.

    ``inside`` tells for each length of context at which tokens it lies within the text.
    """
    added, left = np.zeros(inside.shape[1]), np.ones(inside.shape[1])
    for k in range(1, LONGEST):
        at = np.flatnonzero((inside[k] != 0) & (np.append(0, times[k - 1, :-1]) > 0))
        seen = times[k - 1, at - 1]
        weight = weights[k, _context_gate(seen)]
        added[at] = weight * times[k, at] / seen + (1 - weight) * added[at]
        left[at] *= 1 - weight
    return added, left


def _frozen(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _thawed(docs: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(docs).read_next_batch()


def _in_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` as chunks of a few megabytes of text: a number, the columns CHUNK and how many texts are learnt from."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for k, (batch, texts) in enumerate(textbytes.steps(batches, "text", CHUNK_BYTES)):
            data, words = textbytes.LOWER[texts.data], textbytes.words(texts)
            found = pa.array(textbytes.SpanHasher(data)(words.begin, words.end)).dictionary_encode()
            which, joined = found.indices.to_numpy().astype(np.int64), data.tobytes()
            at = np.zeros(len(found.dictionary), np.int64)
            at[which[::-1]] = np.arange(len(which))[::-1]
            spelt = b" ".join([*(joined[a:b] for a, b in zip(words.begin[at].tolist(), words.end[at].tolist())), b""])
            tokens = np.insert(which, np.searchsorted(words.row, np.arange(len(texts)), "right"), len(at))
            rows = pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "learnt", "scored")), pa.array(np.diff(texts.starts))],
                                              ["doc_id", "learnt", "scored", "bytes"])
            yield pa.RecordBatch.from_pydict({
                "chunk": [first + k], "docs": pa.array([_frozen(rows)], pa.binary()),
                "words": pa.array([len(spelt).to_bytes(8, "little") + pa.compress(spelt, "zstd", asbytes=True)], pa.binary()),
                "tokens": pa.array([_packed(tokens)], pa.binary()), "size": [len(tokens)],
                "learnt": [int(np.count_nonzero(batch.column("learnt").to_numpy(zero_copy_only=False)))]})

    return stored_by(docs.mapInArrow(pack, "chunk long, docs binary, words binary, tokens binary, size long, learnt long"), "text-chunks", "chunk")


def score_texts(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log-probability of every text of ``docs`` under a model of the ``training`` texts.

    Returns what :func:`score_marked` does. Where the training texts are among ``docs``,
    that function handles them once instead of twice.
    """
    scored = with_defaults(docs, doc_id=id_column, text=text_column).select("*", F.lit(False).alias("learnt"), F.lit(True).alias("scored"))
    learnt = with_defaults(training, text=text_column).select(
        F.lit(None).cast(scored.schema["doc_id"].dataType).alias("doc_id"), "text", F.lit(True).alias("learnt"), F.lit(False).alias("scored"))
    return score_marked(scored.unionByName(learnt))


def score_marked(docs: DataFrame) -> DataFrame:
    """The log-probability of the texts marked ``scored`` under a model of those marked ``learnt``.

    ``docs`` has the columns doc_id, text, learnt and scored. A text is its words, A-Z
    lower-cased, and one end. Where a word has occurred c times
    among N, its own probability is (c - d) / N plus a share of the probability that the
    mixed bit predictors give to its spelling; d is the discount that makes room for new
    words. The one, two and three words before it then each mix in how often the word
    followed them in training. Part of the probability goes to repeating what the text
    said before. A null text counts as empty and consists of its end.

    Returns one row per scored document: doc_id, n_tokens, n_known (tokens that occur in
    training), train_tokens, base_score (log10 under word counts with one half added),
    score (log10 under the model) and bits_per_byte.
    """
    chunks = _in_chunks(docs.select("doc_id", "text", "learnt", "scored"))
    all_tokens, ends = (n or 0 for n in chunks.agg(F.sum("size"), F.sum("learnt")).first())
    vocabulary = stored(count_words(chunks), "vocabulary")
    sizes = vocabulary.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    tokens, distinct = (sizes[0] or 0) + ends, sizes[1] + (ends > 0)
    discount = min(max(sizes[2] / max(sizes[2] + 2 * sizes[3], 1), 0.1), 0.9)
    spelling_share = discount * distinct / tokens if tokens else 1.0
    base = tokens + 0.5 * (distinct + 1)

    counts = _bit_counts(vocabulary)
    weights, _, hits = _learn_all(vocabulary, sizes[1], counts)
    speller = _speller(counts, weights, hits)

    chunks, bits = chunks.select("chunk", *CHUNK), (all_tokens // BUCKET).bit_length()
    chunks = chunks.join(_count_pairs(chunks, bits), "chunk")
    counted = _count_longer(chunks, bits)
    known = docs.sparkSession.sparkContext.broadcast((speller, _context_weights(counted), _repeat_rates(chunks)))

    def score(row: dict) -> pa.RecordBatch:
        model, weights, rates = known.value
        t = _tokens(row)
        rows, is_end = t.docs.num_rows, t.which == len(t.spelt) - 1
        times = _times(t, row["singles"], row["pairs"], _unpacked(row["longer"], (LONGEST - 2) * row["size"]).astype(np.int64).reshape(LONGEST - 2, -1))
        count, spelling = times[0], model.log10(*_joined(t.spelt))[t.which]
        added, left = _by_context(_place(t) >= np.arange(LONGEST)[:, None], times, weights)
        with np.errstate(divide="ignore"):
            chance = np.logaddexp(np.log(added + left * np.maximum(count - discount, 0) / max(tokens, 1)),
                                  np.log(left * spelling_share) + spelling * np.log(10))
        words = t.row[~is_end]
        known_pair, hit, run = _repeats(words, t.which[~is_end])
        again = np.log(rates[run]), np.log(1 - rates[run])
        own = chance[~is_end]
        chance[~is_end] = np.where(hit, np.logaddexp(again[0][:-1], again[1][:-1] + own), own + np.where(known_pair, again[1][:-1], 0))
        ends_at = np.searchsorted(words, np.arange(rows), "right")
        chance[is_end] += np.where(np.bincount(words, minlength=rows) > 1, again[1][ends_at], 0)
        total = np.bincount(t.row, chance, minlength=rows) / np.log(10)
        return pa.RecordBatch.from_pydict({
            "doc_id": t.docs.column("doc_id"), "n_tokens": pa.array(np.bincount(t.row, minlength=rows)),
            "n_known": pa.array(np.bincount(t.row[count > 0], minlength=rows)),
            "train_tokens": pa.array(np.full(rows, tokens)),
            "base_score": pa.array(np.bincount(t.row, np.log10((count + 0.5) / base), minlength=rows)),
            "score": pa.array(total), "bits_per_byte": pa.array(-total / np.log10(2) / np.maximum(t.docs.column("bytes").to_numpy(), 1))}).filter(t.docs.column("scored"))

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(score, batch.to_pylist())

    kind = docs.schema["doc_id"].dataType.simpleString()
    return chunks.join(counted.drop("followed"), "chunk").mapInArrow(
        score_all, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents`` under a model of four fifths of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    scores = score_marked(docs.select("doc_id", "text", (~held_out).alias("learnt"), F.lit(True).alias("scored")))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
