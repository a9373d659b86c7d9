"""Scan documents for licence notices by comparing passages with templates.

The whole text is normalised to lower-case words and digits, so line breaks and comment
signs do not matter. A window as long as a licence template is compared with it by the
Dice coefficient of their sets of word bigrams. Windows start where a bigram of the
template stands, and only where enough of them follow to reach the required coefficient.
Of overlapping matches the one that explains most of the text stays, so a long notice
wins over a short one within it. A window that names another version or another licence
of the GNU family than the template is no match, however close the rest is. Headings are
so short that they count only where they fill a line. Both spellings, license and licence,
are read alike.

Edge cases: null, empty and very long texts are scanned alike; when templates tie, the
one listed first wins; rows that share an id are scanned one by one; extra columns are
ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

TOKEN = re.compile(r"[A-Za-z0-9]+")
#: Signs that still belong to the last word of a notice.
ENDING = re.compile(r"[^\sA-Za-z0-9]*")
#: Words that tell licences with otherwise equal notices apart.
TELLING = {"affero", "lesser", *"123456789"}

_GNU = [("GPL-3.0", "General", "3"), ("GPL-2.0", "General", "2"), ("LGPL-3.0", "Lesser General", "3"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-2.0", "Library General", "2"), ("AGPL-3.0", "Affero General", "3")]
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."

#: Licences by the names that notices call them, and all identifiers that files are tagged with.
_NAMED = {"MIT": ["MIT"], "ISC": ["ISC"], "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD"],
          "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"], "Zlib": ["zlib"]}
_VERSIONED = {"Apache-2.0": "Apache License, Version 2.0", "MPL-2.0": "Mozilla Public License, Version 2.0",
              "MPL-1.1": "Mozilla Public License, Version 1.1", "BSL-1.0": "Boost Software License, Version 1.0",
              "EPL-1.0": "Eclipse Public License, v 1.0", "EPL-2.0": "Eclipse Public License, v 2.0"}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
_TAGS = [*_NAMED, *_VERSIONED, *[name for name, _, _ in _GNU], "CC0-1.0", "Unlicense",
         *[f"CC-{kind}-{version}" for kind in _CC for version in _CC_VERSIONS]]

#: Headings of licence texts that are too short to count inside a line.
HEADINGS = [(name, text) for name, called in _NAMED.items() for c in called for text in (f"{c} License", f"The {c} License")]

#: Notices by which texts and programs name their licence, and texts of short licences.
TEMPLATES = [
    *[(name, f"SPDX-License-Identifier: {name}") for name in _TAGS],
    *[(name, f"{verb} under the {c} License.") for name, called in _NAMED.items() for c in called
      for verb in ("Released", "Licensed", "Distributed")],
    *[(name, lead + text) for name, text in _VERSIONED.items() for lead in ("", "Licensed under the ")],
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    *[(name, text.format(kind, version)) for name, kind, version in _GNU for text in (
        "This work is licensed under the GNU {} Public License, version {}.",
        "Licensed under the GNU {} Public License, version {}.",
        "GNU {} Public License, version {}",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License version {} as published by the Free Software Foundation.")],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *[(f"CC-{kind}-{version}", text) for kind, long in _CC.items() for version, area in _CC_VERSIONS.items() for text in (
        f"Licensed under CC {kind} {version}.",
        f"Creative Commons {long} {version}",
        f"This work is licensed under a Creative Commons {long} {version} {area} License.")],
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def tokens(text: str) -> list[str]:
    """The normalised words of a text."""
    return " ".join(TOKEN.findall(text)).lower().replace("licence", "license").split()


class TemplateIndex:
    """Licence templates by bigram, with the number of bigrams that a match must share."""

    def __init__(self, templates: list[tuple[str, str]], dice: float, headings: Sequence[tuple[str, str]] = ()):
        self.dice, self.notices = dice, len(templates)
        templates = [*templates, *headings]
        self.names = [name for name, _ in templates]
        words = [tokens(text) for _, text in templates]
        self.lengths = [len(w) for w in words]
        self.telling = [TELLING & set(w) for w in words]
        self.sets = [set(zip(w, w[1:])) for w in words]
        self.least = [math.ceil(len(s) * dice / (2 - dice) - 1e-9) for s in self.sets]
        self.holders: dict[tuple[str, str], list[int]] = {}
        for i, pairs in enumerate(self.sets):
            for pair in pairs:
                self.holders.setdefault(pair, []).append(i)

    def matches(self, words: list[str]) -> list[tuple[int, float, int, int, int]]:
        """``-gain, -dice, template, first word, end`` of every window close enough to a template;
        the gain is the number of shared bigrams less those that only one side has."""
        places: dict[int, list[int]] = {}
        for at, pair in enumerate(zip(words, words[1:])):
            for i in self.holders.get(pair, ()):
                places.setdefault(i, []).append(at)
        found = []
        for i, starts in places.items():
            length, least, template = self.lengths[i], self.least[i], self.sets[i]
            for at, last in zip(starts, starts[least - 1:]):
                if last - at >= length - 1:
                    continue
                window = words[at:at + length]
                pairs = set(zip(window, window[1:]))
                both, size = len(pairs & template), len(pairs) + len(template)
                if 2 * both >= self.dice * size and TELLING.intersection(window) <= self.telling[i]:
                    found.append((size - 3 * both, -2 * both / size, i, at, at + len(window)))
        return found

    def scan(self, text: str | None) -> list[dict]:
        """Every notice with its character offsets, in text order."""
        text = text or ""
        found = self.matches(tokens(text))
        if not found:
            return []
        spans, taken, notices = [m.span() for m in TOKEN.finditer(text)], set(), []
        for _, dice, i, first, end in sorted(found):
            if taken.isdisjoint(range(first, end)) and (i < self.notices or self._fills_line(text, spans, first, end)):
                taken.update(range(first, end))
                notices.append({"license": self.names[i], "dice": -dice, "start": spans[first][0],
                                "end": ENDING.match(text, spans[end - 1][1]).end()})
        return sorted(notices, key=lambda notice: notice["start"])

    @staticmethod
    def _fills_line(text: str, spans: list[tuple[int, int]], first: int, end: int) -> bool:
        """Whether the words stand on one line with no other words."""
        start, stop = spans[first][0], spans[end - 1][1]
        before, after = spans[first - 1][1] if first else 0, spans[end][0] if end < len(spans) else len(text)
        return ("\n" not in text[start:stop] and (first == 0 or "\n" in text[before:start])
                and (end == len(spans) or "\n" in text[stop:after]))


def license_notices(documents: DataFrame, templates: list[tuple[str, str]] | None = None,
                    dice: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, the closest ``license`` with its ``dice`` (null if
    there is none), and all ``notices`` with their character offsets."""
    index = TemplateIndex(templates, dice) if templates else TemplateIndex(TEMPLATES, dice, HEADINGS)
    ship_package(documents.sparkSession)

    @F.pandas_udf("array<struct<license: string, dice: double, start: int, end: int>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([index.scan(text) for text in batch])

    best = F.get(F.sort_array(F.transform("notices", lambda n: F.struct(
        (-n["dice"]).alias("low"), n["start"].alias("start"), n["license"].alias("license")))), F.lit(0))
    return (documents.select("doc_id", scan.asNondeterministic()("text").alias("notices"))
            .select("doc_id", best["license"].alias("license"), (-best["low"]).alias("dice"), "notices"))
