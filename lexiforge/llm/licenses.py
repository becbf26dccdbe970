"""Recognising license notices in texts by patience alignment with templates.

Words that occur once in a stretch of text and once in a template are anchors.
Their longest increasing subsequence is aligned, and each gap between two
aligned anchors is aligned in the same way; equal words at the ends of a gap
are taken first.  The share of the template's words that find a partner is its
coverage, so small edits, such as names and years, lower it only a little.  The
words that tell licenses apart, such as versions, must all find their partners.

A text is searched where it holds words of a template close to each other.  A
stretch that cannot reach the wanted coverage, counted word by word, is left out.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from functools import lru_cache
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from .batches import as_strings, pieces

WORD = re.compile(r"\w+")
MIN_COVERAGE = 0.8
# Foreign words that may stand between two words of one notice.
MAX_GAP = 12
FOUND = "array<struct<license:string,coverage:double,start:int,stop:int>>"
FOUND_ARROW = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("stop", pa.int32())]))

# Words that tell one license, or one version of it, from another.  A ".0" is often left out and tells nothing.
TELLING = frozenset(
    "1 2 3 4 5 v1 v2 v3 mit isc bsd apache mozilla mpl eclipse epl boost gnu gpl gplv2 gplv3 lgpl lgplv2 lgplv3 agpl agplv3 lesser library "
    "affero cc cc0 by sa nc nd attribution sharealike share alike noncommercial commercial noderivatives noderivs derivatives derivative derivs "
    "neither".split()
)
# These tell nothing where they stand between the words of another notice.
COMMON = frozenset(("by",))
# A longer template is a full text: it names its license in its first words, and further on it may name others.
LONGEST_NOTICE = 400
TITLE_WORDS = 8

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
    "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
    "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
_BSD_TERMS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)
_BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED '
    "TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _gnu(name: str, short: str, version: str) -> tuple[str, ...]:
    v = version.removesuffix(".0")
    terms = f"is free software; you can redistribute it and/or modify it under the terms of the {name}"
    return (
        f"This work is licensed under the {name}, version {v}",
        f"Licensed under the {name}, version {v}",
        f"Licensed under the {name} v{v}",
        f"Licensed under the {short} version {v}",
        f"Licensed under the {short} v{v}",
        f"Licensed under the {short}v{v}",
        f"Licensed under {short}-{version}",
        f"{terms} as published by the Free Software Foundation; either version {v} of the License, or (at your option) any later version",
        f"{terms}, version {v}, as published by the Free Software Foundation",
        f"{terms} as published by the Free Software Foundation; version {v} of the License",
    )


def _creative_commons() -> dict[str, tuple[str, ...]]:
    spellings = {"BY": ("Attribution",) * 2, "NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share Alike"), "ND": ("NoDerivatives", "NoDerivs")}
    found = {}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        names = sorted({"-".join(x) for x in product(*(spellings[part] for part in kind.split("-")))})
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            long = (f"This work is licensed under a Creative Commons {name} {version} International License" for name in names)
            title = (f"Creative Commons {name} {version} International Public License" for name in names)
            found[f"CC-{kind}-{version}"] = (f"Licensed under CC {kind} {version}", *long, *title)
    return found


# Notices under which texts and code are commonly published.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at",
    ),
    "MIT": ("Released under the MIT License", _MIT, f"{_MIT}, and to permit persons to whom the Software is furnished to do so, subject to the following "
            f"conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. {_WARRANTY}"),
    "GPL-2.0": _gnu("GNU General Public License", "GPL", "2.0"),
    "GPL-3.0": _gnu("GNU General Public License", "GPL", "3.0"),
    "LGPL-2.0": _gnu("GNU Library General Public License", "LGPL", "2.0"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "LGPL", "3.0"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "AGPL", "3.0"),
    "MPL-1.1": (
        "Licensed under the Mozilla Public License, Version 1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at",
    ),
    "EPL-1.0": ("made available under the terms of the Eclipse Public License v1.0",),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License 2.0",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0",),
    "ISC": (
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ),
    **_creative_commons(),
    "BSD": ("Released under the BSD License", _BSD),
    "BSD-2-Clause": (f"{_BSD}: {_BSD_TERMS} {_BSD_WARRANTY}", "Released under the BSD 2-Clause License"),
    "BSD-3-Clause": (f"{_BSD}: {_BSD_TERMS} {_BSD_NAMES} {_BSD_WARRANTY}", "Released under the BSD 3-Clause License"),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute "
        "it freely, subject to the following restrictions",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "all-rights-reserved": ("All rights reserved",),
}
# Files of the folder license_texts.
FULL_TEXTS = ("Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0")


@lru_cache(maxsize=1)
def known_templates() -> dict[str, tuple[str, ...]]:
    """``TEMPLATES`` with the identifier line of each license, and the full texts."""
    found = {name: texts if name in ("BSD", "all-rights-reserved") else (*texts, f"SPDX-License-Identifier: {name}") for name, texts in TEMPLATES.items()}
    for name in FULL_TEXTS:
        found[name] += (files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8"),)
    return found


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by their first part, in which the second part rises too."""
    tops: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(tops, b)
        back.append(piles[k - 1] if k else -1)
        if k == len(tops):
            tops.append(b)
            piles.append(i)
        else:
            tops[k], piles[k] = b, i
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of places of equal words, rising in both lists."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        ours, theirs = Counter(text[a:a_end]), Counter(template[b:b_end])
        at = {template[k]: k for k in range(b, b_end) if theirs[template[k]] == 1}
        anchors = rising([(k, at[text[k]]) for k in range(a, a_end) if ours[text[k]] == 1 and text[k] in at])
        found += anchors
        if anchors:
            ends = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [(x + 1, x2, y + 1, y2) for (x, y), (x2, y2) in zip(ends, ends[1:])]
    return sorted(found)


class Template:
    def __init__(self, license_id: str, text: str):
        self.license_id = license_id
        self.words = WORD.findall(text.lower())
        self.counts = Counter(self.words)
        full = len(self.words) > LONGEST_NOTICE
        title = self.words[:TITLE_WORDS] if full else self.words
        self.opening = title if full else title[:2]
        self.telling = [k for k, w in enumerate(title) if w in TELLING]
        self.telling_words = frozenset(self.words[k] for k in self.telling)

    def told_places(self, words: list[str], pairs: list[tuple[int, int]]) -> list[int] | None:
        """Where the telling words stand in ``words``; None if one is missing or a foreign one stands among them."""
        partner = {b: a for a, b in pairs}
        if any(k not in partner for k in self.telling):
            return None
        told = [partner[k] for k in self.telling]
        if told:
            aligned = {a for a, _ in pairs}
            if any(k not in aligned and words[k] in TELLING and words[k] not in COMMON for k in range(told[0], told[-1])):
                return None
            # A further number makes it another version, as 2.1 is not 2.
            after = told[-1] + 1
            if words[told[-1]][-1].isdigit() and after < len(words) and after not in aligned and words[after] in "123456789":
                return None
        return told

    def stretches(self, words: list[str], places: dict[str, list[int]]) -> list[tuple[int, int]]:
        """Ranges of ``words`` that hold the template's words at most ``MAX_GAP`` apart, cut where it begins anew."""
        at = sorted(k for w in self.counts for k in places.get(w, ()))
        out, start, seen = [], 0, 0
        for i in range(1, len(at) + 1):
            seen += 1
            again = i < len(at) and seen >= len(self.words) * MIN_COVERAGE and words[at[i] : at[i] + len(self.opening)] == self.opening
            if i == len(at) or at[i] - at[i - 1] > MAX_GAP or again:
                out.append((at[start], at[i - 1] + 1))
                start, seen = i, 0
        return out


class Licenses:
    def __init__(self, templates: dict[str, tuple[str, ...]], min_coverage: float = MIN_COVERAGE):
        self.templates = [Template(name, text) for name, texts in templates.items() for text in texts]
        self.min_coverage = min_coverage

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """(license, coverage, start, stop) of each notice by start; positions count characters.

        Of notices that share their telling words, or all words if they have
        none, only the one with the most aligned words stays.
        """
        lowered = text.lower()
        if len(lowered) != len(text):
            lowered = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
        words = WORD.findall(lowered)
        present = set(words)
        possible = [
            t
            for t in self.templates
            if t.telling_words <= present
            and len(words) >= self.min_coverage * len(t.words)
            and len(t.counts.keys() - present) <= (1 - self.min_coverage) * len(t.words) + 1e-9
        ]
        if not possible:
            return []
        vocabulary = {w for t in possible for w in t.counts}
        places: dict[str, list[int]] = {}
        for k, w in enumerate(words):
            if w in vocabulary:
                places.setdefault(w, []).append(k)
        found = []
        for template in possible:
            if sum(min(n, len(places.get(w, ()))) for w, n in template.counts.items()) < self.min_coverage * len(template.words):
                continue
            for start, stop in template.stretches(words, places):
                if (Counter(words[start:stop]) & template.counts).total() < self.min_coverage * len(template.words):
                    continue
                pairs = align(words[start:stop], template.words)
                coverage = len(pairs) / len(template.words)
                if coverage < self.min_coverage:
                    continue
                # The word after the stretch may still belong to the version.
                told = template.told_places(words[start : stop + 1], pairs)
                if told is not None:
                    aligned = [start + a for a, _ in pairs]
                    found.append((len(pairs), coverage, template.license_id, aligned, [start + a for a in told] or aligned))
        if not found:
            return []
        spans = [m.span() for m in WORD.finditer(lowered)]
        chosen: list[tuple[str, float, int, int]] = []
        taken: set[int] = set()
        for _, coverage, name, aligned, told in sorted(found, key=lambda f: (-f[0], -f[1], f[3][0], f[2])):
            if taken.isdisjoint(told):
                taken.update(aligned)
                chosen.append((name, coverage, spans[aligned[0]][0], spans[aligned[-1]][1]))
        return sorted(chosen, key=lambda f: (f[2], f[0]))


@lru_cache(maxsize=4)
def _licenses(templates: tuple[tuple[str, tuple[str, ...]], ...] | None, min_coverage: float) -> Licenses:
    return Licenses(dict(templates) if templates else known_templates(), min_coverage)


def license_notices(text: str | Column, templates: dict[str, tuple[str, ...]] | None = None, min_coverage: float = MIN_COVERAGE) -> Column:
    """The license notices in each text: an array of (license, coverage, start, stop).  Null texts have none."""
    key = tuple(templates.items()) if templates else None

    def find(texts: pa.Array) -> pa.Array:
        known = _licenses(key, min_coverage)
        names = ("license", "coverage", "start", "stop")
        return pa.array([[dict(zip(names, f)) for f in known.find(t)] for piece in pieces(texts) for t in as_strings(piece)], FOUND_ARROW)

    return arrow_udf(find, FOUND)(text)
