"""Column helpers against plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from querylens.functions import normalize_text, rounded_ratio, utc_date, week_start, word_count

# Python's str.isspace set plus the four information separators, as the normalizer strips them.
_EDGE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _round_half_away(n: int, d: int, scale: int, factor: int) -> Decimal:
    q = Decimal(n * factor) / Decimal(d)
    return q.copy_abs().quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP) * (1 if q >= 0 else -1)


def test_rounded_ratio_ties_and_signs(spark):
    df = spark.createDataFrame([(23, 160), (201, 200), (-5, 1000), (1, 3), (0, 7), (5, 0), (None, 4)],
                               "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2, 100, 9)).collect()]
    assert got == [Decimal("14.38"), Decimal("100.50"), Decimal("-0.50"), Decimal("33.33"),
                   Decimal("0.00"), None, None]


def test_rounded_ratio_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**6, 10**6), rng.randint(1, 10**5)) for _ in range(2000)]
    pairs += [(k, 200) for k in range(0, 400)]
    df = spark.createDataFrame(pairs, "n long, d long")
    for scale, factor in [(2, 100), (4, 1), (1, 100), (0, 1)]:
        got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), scale, factor)).collect()]
        want = [_round_half_away(n, d, scale, factor) for n, d in pairs]
        assert got == want


def test_normalize_text_matches_python(spark):
    # Made-up query texts with padding, separators and case-mapping corner cases.
    texts = ["  Weather Today\t", "　ＦＵＬＬ width　", "İstanbul", "ﬁne ligature",
             "\x1c\x1dsep\x1e\x1f", "inner  spaces  kept", "\n\r\v\f", "", None, "ΟΔΟΣ",
             "emoji 🙂 Ok ", " line "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(normalize_text(F.col("t"))).collect()]
    want = [None if t is None else t.lower().strip(_EDGE) for t in texts]
    assert got == want
    again = spark.createDataFrame([(g,) for g in got], "t string").select(normalize_text(F.col("t")))
    assert [r[0] for r in again.collect()] == got


def test_word_count_splits_at_unicode_white_space(spark):
    texts = ["a b  c", "", "   ", None, "one", "tab\tsep　wide", "x\x1cy"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(word_count(F.col("t"))).collect()]
    assert got == [3, 0, 0, None, 1, 3, 1]


def test_dates_are_exact_in_the_far_future(spark):
    late = "timestamp_micros(unix_micros(TIMESTAMP '2300-01-01 00:00:00+00:00') + 86399999999)"
    assert spark.range(1).select(utc_date(F.expr(late)).cast("string")).first()[0] == "2300-01-01"


def test_calendar_keys_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        at = dt.datetime(2024, 1, 8, 0, 30, tzinfo=dt.timezone.utc)
        row = spark.createDataFrame([(at,)], "t timestamp").select(
            utc_date(F.col("t")).alias("d"), week_start(utc_date(F.col("t"))).alias("w")).first()
        assert row["d"] == dt.date(2024, 1, 8) and row["w"] == dt.date(2024, 1, 8)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
