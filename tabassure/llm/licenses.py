"""License scans by patience alignment.

A text is compared with license templates word by word, ignoring case.  Words
that are unique in both serve as anchors; the longest run of anchors in the
same order is kept, and the gaps between them are aligned in the same way.  The
share of the template's words that find a partner is its coverage.

A document may hold several licenses, or one several times, amid other text.
So the places where a few words in a row agree with the template are found
first, and each place is aligned by itself.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabassure.llm import texts

TEXTS = Path(__file__).with_name("license_texts")

# Short texts, and notices in wordings of their own.
_BASIC = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
}
_NAMES = {
    "MIT": ["the MIT License."],
    "ISC": ["the ISC License."],
    "BSD-2-Clause": ["the BSD 2-Clause License.", "the 2-Clause BSD License."],
    "BSD-3-Clause": ["the BSD 3-Clause License.", "the 3-Clause BSD License."],
    "Apache-2.0": ["the Apache License, Version 2.0.", "the Apache License 2.0."],
    "MPL-2.0": ["the Mozilla Public License, version 2.0.", "the Mozilla Public License 2.0."],
    "CC0-1.0": ["CC0 1.0 Universal."],
}
_GNU = {"GPL": ("", "2", "3"), "LGPL": ("Lesser ", "2.1", "3"), "AGPL": ("Affero ", "3")}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_NETWORK_USE = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of
this License, if you modify the Program, your modified version must prominently offer all users interacting with it
remotely through a computer network (if your version supports such interaction) an opportunity to receive the
Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge,
through some standard or customary means of facilitating copying of software. """


def _gnu_header(kind: str, version: str) -> str:
    return f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind}General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public
License for more details."""


def _templates() -> dict[str, list[str]]:
    """Texts, file headers and notices of common licenses, each in one or more wordings.

    Licenses of a family that differ in a few passages are made from one text, close enough to tell them apart.
    """
    out = {name: [text] for name, text in _BASIC.items()}
    names = {name: list(several) for name, several in _NAMES.items()}
    for path in sorted(TEXTS.glob("*.txt")):
        out[f"{path.stem} text"] = [path.read_text(encoding="utf-8")]
    bsd = out["BSD-2-Clause text"][0]
    bsd = bsd[bsd.index("Redistribution"):]
    out["BSD-2-Clause text"] = [bsd]
    out["BSD-3-Clause text"] = [bsd.replace("THIS SOFTWARE IS", _NO_ENDORSEMENT + "THIS SOFTWARE IS", 1)]
    gpl = out["GPL-3.0 text"][0]
    before, after = gpl.index("13. Use with"), gpl.index("14. Revised")
    affero = gpl[:before] + _NETWORK_USE + gpl[after:]
    out["AGPL-3.0 text"] = [affero.replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
                            .replace("29 June 2007", "19 November 2007")]
    out["MPL-2.0 header"] = [_MPL_HEADER]
    for family, (kind, *versions) in _GNU.items():
        for version in versions:
            name = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
            out[f"{name} header"] = [_gnu_header(kind, version)]
            names[name] = [f"the GNU {kind}General Public License, version {version}.",
                           f"the GNU {kind}General Public License v{name.split('-')[1]}."]
    share_alike = out["CC-BY-SA-4.0 text"][0]
    for short, long in _CREATIVE_COMMONS.items():
        out[f"CC-{short}-4.0 text"] = [share_alike.replace("Attribution-ShareAlike", long)]
        names[f"CC-{short}-4.0"] = [f"CC {short} 4.0.", f"a Creative Commons {long} 4.0 International License."]
    for name, several in names.items():
        known = out.setdefault(f"{name} notice", [])
        known += [w for n in several for lead in ("Released", "Licensed") if (w := f"{lead} under {n}") not in known]
    return out


TEMPLATES = _templates()


def align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Positions of equal words in text and template that a patience alignment pairs, in order."""
    paired, open_gaps = [], [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            paired.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            paired.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        at = {w: i for i, w in enumerate(template[c:d], c) if in_template[w] == 1 and in_text[w] == 1}
        anchors = _longest_rise([(i, at[w]) for i, w in enumerate(text[a:b], a) if w in at])
        if anchors:
            borders = [(a - 1, c - 1), *anchors, (b, d)]
            open_gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(borders, borders[1:])]
            paired += anchors
    return sorted(paired)


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second numbers rise, by patience sorting."""
    tops, piles, before = [], [], []
    for n, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [value]
        piles[pile:pile + 1] = [n]
    out, n = [], piles[-1] if piles else -1
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, off = texts.flat_bytes(column)
    data = texts.LOWER[data]
    start, end, word_off = texts.word_spans(data, off)
    return texts.PrefixHash(data).of(start, end), word_off


def _gaps(taken: list[tuple[int, int]], low: int, high: int) -> list[tuple[int, int]]:
    """What the sorted stretches ``taken`` leave free between low and high."""
    free = []
    for a, b in taken[max(bisect_left(taken, (low, 0)) - 1, 0):]:
        if a >= high:
            break
        if a > low:
            free.append((low, a))
        low = max(low, b)
    return free + [(low, high)] if low < high else free


def _copies(text: np.ndarray, template: np.ndarray, begins: np.ndarray, least: float) -> list[tuple[int, int, int]]:
    """First word, end and number of aligned words of each copy of the template, which begin near ``begins``.

    The beginning that most runs of words speak for is aligned first, then the others in what is still free.
    """
    size, slack = len(template), len(template) // 4 + 1
    kinds, most = np.unique(template, return_counts=True)

    def may_cover(part: np.ndarray) -> bool:
        """Whether enough words of the template occur at all, in any order."""
        at = np.minimum(np.searchsorted(kinds, part), len(kinds) - 1)
        n = np.bincount(at[kinds[at] == part], minlength=len(kinds))
        return np.minimum(n, most).sum() >= least * size

    if not may_cover(text):
        return []
    places, support = np.unique(begins, return_counts=True)
    wanted, taken, found = template.tolist(), [], []
    near, hopeless = slack // 2, np.zeros(len(places), bool)
    for at in np.argsort(-support, kind="stable").tolist():
        if hopeless[at]:
            continue
        place, before = int(places[at]), len(found)
        for low, high in _gaps(taken, max(place - slack - near, 0), min(place + size + slack + near, len(text))):
            if high - low < least * size or not may_cover(text[low:high]):
                continue
            first = max(low, place)
            pairs = align(text[first:min(place + size, high)].tolist(), wanted)
            if len(pairs) < size and len(wider := align(text[low:high].tolist(), wanted)) > len(pairs):
                first, pairs = low, wider
            if len(pairs) >= least * size:
                insort(taken, (first + pairs[0][0], first + pairs[-1][0] + 1))
                found.append((first + pairs[0][0], first + pairs[-1][0] + 1, len(pairs)))
        if len(found) == before:  # the words looked at hold those of all beginnings close by
            hopeless[np.searchsorted(places, place - near):np.searchsorted(places, place + near, "right")] = True
    return sorted(found)


def _sure_run(size: int, least: float, most: int) -> int:
    """How many words in a row, up to ``most``, stay equal wherever a covered template of this size has other words."""
    equal = math.ceil(least * size)
    return max(1, min(most, math.ceil(equal / (size - equal + 1))))


def _best(rows: list[tuple]) -> list[tuple]:
    """Of places that share more than half of the shorter one, the one with most words aligned less words missing."""
    kept, first, end = [], np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    for score, row in sorted(rows, key=lambda r: (-r[0], r[1][2])):
        n, a, b = len(kept), row[2], row[2] + row[3]
        shared = np.minimum(end[:n], b) - np.maximum(first[:n], a)
        if not (2 * shared > np.minimum(end[:n] - first[:n], b - a)).any():
            first[n], end[n] = a, b
            kept.append(row)
    return kept


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: Mapping[str, Sequence[str]] = TEMPLATES,
         least_coverage: float = 0.75, run: int = 3) -> DataFrame:
    """``doc_id, license, first_word, n_words, coverage`` of each place where a template is covered well enough.

    ``first_word`` counts from 0 and ``n_words`` spans from the first to the last word aligned.  A document without a
    license has no row; null and empty texts never have one.  A place must share ``run`` words in a row with the
    template, or fewer where a short template can be covered without.  Where several templates fit the same words, the
    best has the row.  Ids must be integers.
    """
    names = [name for name, several in templates.items() for _ in several]
    words, begins = _word_hashes(pa.array([text for several in templates.values() for text in several]))
    wanted = [words[a:b] for a, b in zip(begins[:-1], begins[1:])]
    widths = np.array([_sure_run(len(w), least_coverage, run) for w in wanted])
    indexes = []
    for width in np.unique(widths).tolist():
        runs, run_off = texts.shingle_hashes(words, begins, width)
        order = np.argsort(runs, kind="stable")
        of = np.searchsorted(run_off, order, "right") - 1
        mine = widths[of] == width
        order, of = order[mine], of[mine]
        indexes.append((width, runs[order], of, order - run_off[of]))

    def hits(words: np.ndarray, word_off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and template of each run of words that both have, as one number, and where the template would begin."""
        groups, begin = [], []
        for width, keys, of, within in indexes:
            found, found_off = texts.shingle_hashes(words, word_off, width)
            low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
            n = high - low
            which = np.repeat(np.arange(len(found)), n)
            entry = np.arange(len(which)) + np.repeat(low - np.cumsum(n) + n, n)
            doc = np.searchsorted(found_off, which, "right") - 1
            size = np.diff(word_off)[doc]
            fits = size >= least_coverage * sizes[of[entry]]
            groups.append((doc * len(names) + of[entry])[fits])
            begin.append((which - found_off[doc] - within[entry])[fits])
        groups, begin = np.concatenate(groups), np.concatenate(begin)
        order = np.argsort(groups, kind="stable")
        return groups[order], begin[order]

    sizes = np.array([len(w) for w in wanted])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for piece in texts.slices(batch, text_col):
                ids = piece.column(id_col)
                words, word_off = _word_hashes(piece.column(text_col))
                groups, begin = hits(words, word_off)
                edges = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True]))) if len(groups) else []
                places = defaultdict(list)
                for a, b in zip(edges[:-1], edges[1:]):
                    i, t = divmod(int(groups[a]), len(names))
                    text, size = words[word_off[i]:word_off[i + 1]], len(wanted[t])
                    for first, end, n in _copies(text, wanted[t], begin[a:b], least_coverage):
                        places[i].append((2 * n - size, (ids[i].as_py(), names[t], first, end - first, n / size)))
                for found in places.values():
                    rows += _best(found)
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, result)], schema=result)

    result = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("first_word", pa.int64()),
                        ("n_words", pa.int64()), ("coverage", pa.float64())])
    return docs.select(id_col, text_col).mapInArrow(
        find, "doc_id long, license string, first_word long, n_words long, coverage double")
