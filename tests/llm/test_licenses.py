"""Licence scans of made-up documents that quote public licences."""

from __future__ import annotations

from querylens.llm.licenses import RULES, SENTENCES, match_rules, scan_licenses

from .corpus import ODD_TEXTS, SCHEMA, table


def test_every_rule_is_found_in_wrapped_comments(spark):
    texts, wanted = [], []
    for name, order in RULES:
        words = ". ".join(SENTENCES[s] for s in order).upper().split(" ")
        texts.append("int main() { }\n# " + "\n#  ".join(" ".join(words[k:k + 6]) for k in range(0, len(words), 6)) + " end")
        wanted.append([name])
    assert [r.licenses for r in scan_licenses(table(spark, texts)).orderBy("doc_id").collect()] == wanted


def test_places_and_near_misses(spark):
    texts = ["Intro text. Released under the MIT License. Licensed under CC BY-NC 4.0.",
             "Released under the MIT", "Redistributions of source code", "Licensed under the Apache License, Version 1.1"]
    got = {r.doc_id: r for r in scan_licenses(table(spark, texts)).collect()}
    assert got[1].licenses == ["MIT", "CC-BY-NC-4.0"]
    assert [(s.first_word, s.n_words) for s in got[1].sentences] == [(2, 5), (7, 7)]
    assert got[2].licenses == got[3].licenses == got[4].licenses == []


def test_reserved_rights_tags_and_short_references(spark):
    wanted = {"(c) Us. All rights reserved.": ["All rights reserved"], "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
              "SPDX-License-Identifier: EPL-2.0": ["EPL-2.0"], "Under CC0 1.0 Universal": ["CC0-1.0"],
              "Creative Commons Attribution 4.0 International": ["CC-BY-4.0"],
              "GNU Affero General Public License v3.0": ["AGPL-3.0"],
              "All rights reserved.\nReleased under the MIT License": ["MIT"]}
    got = scan_licenses(table(spark, list(wanted))).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == list(wanted.values())


def test_sentences_do_not_cross_documents(spark):
    got = scan_licenses(table(spark, ["Released under the", "MIT License"])).collect()
    assert all(r.licenses == [] for r in got)


def test_order_and_length_decide():
    assert match_rules(["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"], RULES) == ["BSD-3-Clause"]
    assert match_rules(["bsd-source", "bsd-grant", "bsd-binary"], RULES) == []
    assert match_rules(["mit-reference", "mit-reference"], RULES) == ["MIT"]


def test_odd_texts_and_empty_table(spark):
    got = scan_licenses(table(spark, ODD_TEXTS)).collect()
    assert len(got) == len(ODD_TEXTS) and all(r.licenses == [] and r.sentences == [] for r in got)
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
