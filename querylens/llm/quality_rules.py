"""Text quality by weak supervision: rules vote, and their accuracies are learnt from their agreement."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from querylens.llm import textbytes
from querylens.llm.tables import kept_rows, read_table, stored, with_defaults

MIN_WORDS = 50
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LOWER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
_SENTENCE_END = np.isin(np.arange(256), list(b".!?:;"))
# Bytes of plain words: letters of any script, apostrophes and hyphens.
_PLAIN = _UPPER | _LOWER | np.isin(np.arange(256), list(b"'-")) | (np.arange(256) >= 0x80)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_upper", "n_letters", "n_stops", "n_plain")


def _repeats(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier one of their row, and which equal any other."""
    keyed = hashes ^ textbytes.scramble(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keyed, kind="stable")
    same = keyed[order][1:] == keyed[order][:-1]
    later, any_other = np.zeros(len(keyed), bool), np.zeros(len(keyed), bool)
    later[order[1:][same]] = True
    any_other[order[1:][same]] = True
    any_other[order[:-1][same]] = True
    return later, any_other


def measure(texts: textbytes.Texts) -> dict[str, np.ndarray]:
    """The counts of MEASURES for every text."""
    data, rows = texts.data, len(texts)
    words, lines = textbytes.words(texts), textbytes.lines(texts)
    hashed = textbytes.SpanHasher(data)

    def count(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marks)))[texts.starts])

    word_bytes = ~textbytes.IS_SPACE[data]
    filled = np.concatenate(([0], np.cumsum(word_bytes)))
    with_word = filled[lines.end] > filled[lines.begin]
    later, _ = _repeats(hashed(lines.begin, lines.end)[with_word], lines.row[with_word])

    triples, first = textbytes.windows(hashed(words.begin, words.end), words.row, 3)
    _, repeated = _repeats(triples, words.row[first])
    covered = np.zeros(len(words.row), bool)
    for k in range(3):
        covered[first[repeated] + k] = True
    # A plain word may end in one mark, such as a comma.
    odd = np.concatenate(([0], np.cumsum(~_PLAIN[data])))
    plain = _PLAIN[data[words.begin]] & (odd[np.maximum(words.end - 1, words.begin)] == odd[words.begin])
    return {
        "n_words": words.per_row(rows),
        "word_chars": count(word_bytes & ((data & 0xC0) != 0x80)),
        "n_symbols": count(SYMBOLS[data]),
        "n_dup_lines": np.bincount(lines.row[with_word][later], minlength=rows),
        "n_repeat_words": np.bincount(words.row[covered], minlength=rows),
        "n_upper": count(_UPPER[data]),
        "n_letters": count(_UPPER[data] | _LOWER[data]),
        "n_stops": np.bincount(words.row[_SENTENCE_END[data[words.end - 1]]], minlength=rows),
        "n_plain": np.bincount(words.row[plain], minlength=rows),
    }


def base_failed() -> Column:
    """The minimum that no vote overrides: enough words, and at most half of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _vote(value: Column, good_up_to: float, bad_from: float) -> Column:
    """1 for good, 0 for bad, null where the rule abstains."""
    return F.when(value <= good_up_to, 1).when(value >= bad_from, 0)


def rules() -> dict[str, Column]:
    """The rules' votes, from the counts. Each abstains on texts too short for it and between its bounds."""
    words, letters = F.col("n_words"), F.col("n_letters")
    length = F.try_divide(F.col("word_chars"), words)
    return {
        "symbols": _vote(F.try_divide(F.col("n_symbols"), words), 0.02, 0.1),
        "plain_words": _vote(-F.try_divide(F.col("n_plain"), words), -0.9, -0.7),
        "repetition": _vote(F.try_divide(F.col("n_repeat_words"), words), 0.1, 0.4),
        "capitals": F.when(letters >= 20, _vote(F.col("n_upper") / letters, 0.15, 0.4)),
        "word_length": F.when((length >= 3) & (length <= 9), 1).when((length < 2) | (length > 15), 0),
        "repeated_lines": _vote(F.try_divide(10 * F.col("n_dup_lines"), words), 0.1, 0.5),
        "sentences": F.when(words >= 20, _vote(-F.col("n_stops") / words, -0.01, 0.0)),
    }


def fit_accuracies(votes: np.ndarray, counts: np.ndarray, prior: float = 0.8,
                   tolerance: float = 1e-6) -> np.ndarray:
    """Posterior probability of good quality for every pattern of votes.

    Expectation-maximisation over a two-class model in which rules err
    independently. ``votes`` holds one pattern a row (1, 0, or NaN where a rule
    abstains) and ``counts`` how many texts have it, so the work depends on the
    number of rules alone. Each rule knows one fault, so it
    starts as voting "bad" on 40 % of the bad texts and on 5 % of the good ones; that
    fixes which class is the good one, and weighs as much as one more text.
    """
    cast, good = ~np.isnan(votes), np.nan_to_num(votes)
    start = np.repeat([[0.4], [0.95]], votes.shape[1], axis=1)
    right = start
    posterior = np.full(len(votes), prior)
    while True:
        yes = np.log(prior) + (cast * np.where(good == 1, np.log(right[1]), np.log(1 - right[1]))).sum(axis=1)
        no = np.log(1 - prior) + (cast * np.where(good == 0, np.log(right[0]), np.log(1 - right[0]))).sum(axis=1)
        before, posterior = posterior, 1 / (1 + np.exp(np.clip(no - yes, -700, 700)))
        if np.abs(posterior - before).max(initial=0) < tolerance:
            return posterior
        right = start.copy()
        for label, share in ((1, posterior), (0, 1 - posterior)):
            weight = (share * counts)[:, None] * cast
            agree = (weight * (good == label)).sum(axis=0)
            right[label] = (agree + start[label]) / (weight.sum(axis=0) + 1)
        # A "bad" vote may be rare among bad texts, as each rule knows one fault, but it is
        # never rarer there than among good ones: that would turn its meaning round.
        right[0] = np.maximum(right[0], 1 - right[1])
        prior = float(np.clip((posterior * counts).sum() / max(counts.sum(), 1), 0.01, 0.99))


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with the counts of the column 'text' beside them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in textbytes.steps(batches, "text"):
            counts = measure(texts)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), *(pa.array(counts[m], pa.int64()) for m in MEASURES)],
                [*columns, *MEASURES])

    kept = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.mapInArrow(run, f"{kept}, " + ", ".join(f"{m} long" for m in MEASURES))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, rule votes and the posterior probability of good quality of every document.

    A text that fails the minimum (``base_failed``) is rejected; any other is kept if
    its posterior is at least one half. A null text has no words. The rules' accuracies
    come from all documents, through the number of documents per pattern of votes.

    Returns doc_id, the counts of MEASURES, base_failed, quality (the posterior) and kept.
    """
    votes = rules()
    measured = stored(
        _measured(with_defaults(docs, doc_id=id_column, text=text_column), ["doc_id"])
        .withColumns({f"vote_{name}": vote for name, vote in votes.items()}), "quality-counts")
    cast = [f"vote_{name}" for name in votes]
    patterns = measured.groupBy(cast).count().toPandas()
    patterns["quality"] = fit_accuracies(
        patterns[cast].to_numpy(float), patterns["count"].to_numpy(float))
    # As many entries as there are patterns: at most 3 to the power of the number of rules.
    code = F.concat(*(F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in cast))
    keys = ["".join("-" if v != v else str(int(v)) for v in row) for row in patterns[cast].to_numpy(float)]
    posterior = docs.sparkSession.createDataFrame(
        list(zip(keys, patterns["quality"].tolist())), "pattern string, quality double")
    return (measured.withColumn("pattern", code).join(F.broadcast(posterior), "pattern")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
            .select("doc_id", *MEASURES, "base_failed", "quality", "kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts on all ``documents``."""
    return judge_quality(read_table(spark, root, "documents"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the rules keep."""
    return kept_rows(docs, judge_quality)
