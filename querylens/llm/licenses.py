"""Licence scans: known sentences are recognised, and their order tells the licence."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from querylens.llm import textbytes
from querylens.llm.tables import read_table, with_defaults

# Sentences of well-known public licences and of the notices that refer to them.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 "and associated documentation files",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software",
    "mit-as-is": "The software is provided \"as is\", without warranty of any kind, express or implied",
    "mit-reference": "Released under the MIT License",
    "mit-reference-2": "Licensed under the MIT License",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials provided "
                  "with the distribution",
    "bsd-name": "may be used to endorse or promote products derived from this software without specific prior "
                "written permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted",
    "apache-2-reference": "Licensed under the Apache License, Version 2.0",
    "apache-2-limits": "you may not use this file except in compliance with the License",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU General Public License as published by the Free Software Foundation",
    "lgpl-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the "
                  "GNU Lesser General Public License as published by the Free Software Foundation",
    "version-2-or-later": "either version 2 of the License, or (at your option) any later version",
    "version-2.1-or-later": "either version 2.1 of the License, or (at your option) any later version",
    "version-3-or-later": "either version 3 of the License, or (at your option) any later version",
    "gpl-2-reference": "licensed under the GNU General Public License, version 2",
    "gpl-3-reference": "licensed under the GNU General Public License, version 3",
    "mpl-2-reference": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-4-reference": "Licensed under CC BY 4.0",
    "cc-by-sa-4-reference": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-4-reference": "Licensed under CC BY-NC 4.0",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    "all-rights-reserved": "All rights reserved",
    "agpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                  "GNU Affero General Public License as published by the Free Software Foundation",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely",
    "boost-reference": "Distributed under the Boost Software License, Version 1.0",
    "wtfpl-reference": "Do What The Fuck You Want To Public License",
}

# Names by which texts refer to a licence, apart from its SPDX identifier.
NAMES = {
    "MIT": ["under the MIT License", "under the terms of the MIT License", "The MIT License (MIT)"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["under the ISC License"],
    "GPL-2.0": ["GNU General Public License v2.0", "GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License v2.1", "GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0", "GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License v3.0", "GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0"],
}
for _code, _kind in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_code}-{_version}"] = [f"CC {_code} {_version}", f"Creative Commons {_kind} {_version}"]

# What follows "SPDX-License-Identifier:", besides the keys of NAMES.
SPDX = ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later",
        "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later", "Unlicense", "Zlib", "BSL-1.0", "0BSD",
        "WTFPL", "Artistic-2.0", "EUPL-1.2", "CDDL-1.0", "PostgreSQL", "OFL-1.1", "MIT-0", "MIT OR Apache-2.0", "Apache-2.0 OR MIT"]

SENTENCES |= {f"{name}-name-{k}": text for name, texts in NAMES.items() for k, text in enumerate(texts, 1)}
SENTENCES |= {f"{name}-spdx": f"SPDX-License-Identifier: {name}" for name in [*NAMES, *SPDX]}

# Which sentences, in this order and next to each other, make which licence.
RULES = [
    ("MIT", ("mit-grant", "mit-notice", "mit-as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-reference",)),
    ("MIT", ("mit-reference-2",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-2-reference", "apache-2-limits")),
    ("Apache-2.0", ("apache-2-reference",)),
    ("GPL-2.0-or-later", ("gpl-grant", "version-2-or-later")),
    ("GPL-3.0-or-later", ("gpl-grant", "version-3-or-later")),
    ("LGPL-2.1-or-later", ("lgpl-grant", "version-2.1-or-later")),
    ("LGPL-3.0-or-later", ("lgpl-grant", "version-3-or-later")),
    ("GPL-2.0", ("gpl-2-reference",)),
    ("GPL-3.0", ("gpl-3-reference",)),
    ("MPL-2.0", ("mpl-2-reference",)),
    ("CC-BY-4.0", ("cc-by-4-reference",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-reference",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-reference",)),
    ("Unlicense", ("unlicense-grant",)),
    ("AGPL-3.0-or-later", ("agpl-grant", "version-3-or-later")),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-reference",)),
    ("WTFPL", ("wtfpl-reference",)),
    *((name, (f"{name}-name-{k}",)) for name, texts in NAMES.items() for k in range(1, len(texts) + 1)),
    *((name, (f"{name}-spdx",)) for name in [*NAMES, *SPDX]),
]
# A copyright line with reserved rights often stands above a licence, which then holds.
RULES += [(name, ("all-rights-reserved", *order)) for name, order in RULES]
RULES.append(("All rights reserved", ("all-rights-reserved",)))

# Words are runs of letters and digits, so that line breaks, comment marks and quotes do not matter.
_IN_WORD = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz0123456789")) | (np.arange(256) >= 0x80)
# A sentence is looked for where its first words are.
_LEAD = 3


def _normalised(texts: textbytes.Texts) -> tuple[textbytes.Spans, np.ndarray]:
    data = textbytes.LOWER[texts.data]
    words = textbytes.runs(texts, _IN_WORD[data])
    return words, textbytes.SpanHasher(data)(words.begin, words.end)


class SentenceIndex:
    """Known sentences by the hash of their first words."""

    def __init__(self, sentences: dict[str, str]):
        self._by_lead: dict[int, list[tuple[str, np.ndarray]]] = defaultdict(list)
        for name, sentence in sentences.items():
            words, hashes = _normalised(textbytes.read_texts(pa.array([sentence])))
            if len(hashes) < _LEAD:
                raise ValueError(f"sentence {name!r} has fewer than {_LEAD} words")
            lead, _ = textbytes.windows(hashes[:_LEAD], words.row[:_LEAD], _LEAD)
            self._by_lead[int(lead[0])].append((name, hashes))
        for known in self._by_lead.values():
            known.sort(key=lambda item: -len(item[1]))
        self._leads = np.array(sorted(self._by_lead), np.uint64)

    def find(self, texts: textbytes.Texts) -> Iterator[tuple[int, str, int, int]]:
        """Row, name, first word and number of words of every known sentence, in order, the longest where several fit."""
        words, hashes = _normalised(texts)
        leads, first = textbytes.windows(hashes, words.row, _LEAD)
        starts, free = np.searchsorted(words.row, np.arange(len(texts))), 0
        for k in np.flatnonzero(np.isin(leads, self._leads)):
            at = int(first[k])
            for name, sentence in self._by_lead[int(leads[k])]:
                end = at + len(sentence)
                if at >= free and end <= len(hashes) and words.row[end - 1] == words.row[at] and (
                        hashes[at:end] == sentence).all():
                    yield int(words.row[at]), name, at - int(starts[words.row[at]]), len(sentence)
                    free = end
                    break


def match_rules(found: list[str], rules: list[tuple[str, tuple[str, ...]]]) -> list[str]:
    """The licences of a sequence of sentence names, each once, in order; the longest rule wins at every place."""
    licences, at = [], 0
    while at < len(found):
        fitting = [(len(order), name) for name, order in rules if tuple(found[at:at + len(order)]) == order]
        if fitting:
            length, name = max(fitting, key=lambda rule: rule[0])
            licences.append(name)
        at += length if fitting else 1
    return list(dict.fromkeys(licences))


def scan_licenses(docs: DataFrame, sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, tuple[str, ...]]] | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licences that every document names or contains.

    Returns doc_id, licenses (names without repeats, in text order) and sentences (name,
    first word and number of words of each recognised sentence, also of those that
    complete no rule). Both are empty for a null text and for one without licence text.
    """
    known, order = SentenceIndex(sentences or SENTENCES), rules or RULES
    rows = with_defaults(docs, doc_id=id_column, text=text_column)
    place = pa.struct([("name", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in textbytes.steps(batches, "text"):
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for row, name, first, size in known.find(texts):
                found[row].append({"name": name, "first_word": first, "n_words": size})
            licences = [match_rules([s["name"] for s in own], order) if own else [] for own in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(licences, pa.list_(pa.string())), pa.array(found, pa.list_(place))],
                ["doc_id", "licenses", "sentences"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, licenses array<string>, "
                                 "sentences array<struct<name: string, first_word: long, n_words: long>>")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences of all ``documents``."""
    return scan_licenses(read_table(spark, root, "documents"))
