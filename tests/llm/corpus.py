"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Nulls, blanks, one very long word, a long repetitive text and letters of several scripts.
ODD_TEXTS = [None, "", " \n\t ", "x" * 70_000, "one two three\n" * 4_000, "\n\na\n a\na\n",
             "Crème BRÛLÉE für 你好 🙂 end", "a b c d", "$$$ &&& ### <b>|</b>", "\x00\x1c z"]


def table(spark, texts, first_id: int = 1):
    rows = [(first_id + i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
