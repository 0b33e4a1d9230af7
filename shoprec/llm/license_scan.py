"""License notices in texts: winnowed fingerprints find candidates, banded alignment confirms them.

Templates are winnowed: of every few neighbouring word trigrams the one with the smallest
hash is a fingerprint, so a text that shares five words in a row with a template, or all of
a shorter one, has a fingerprint of it.  An inverted index from fingerprints to places in the
templates gives candidate diagonals, along which template and text are aligned.  Reported are the matched share and its place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoprec.llm.text_bytes import byte_chunks
from shoprec.llm.toxicity import MIX, split_words

# Whole notices by license, in the parts that are also found alone.
NOTICES = {
    "Apache-2.0": (
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
            "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
            'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS '
            'IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language '
            "governing permissions and limitations under the License.",
        ),
    ),
    "MIT": (
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
            "shall be included in all copies or substantial portions of the Software.",
            'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
            "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
            "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
            "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        ),
    ),
    "GPL-3.0": (
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
            "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
            "You should have received a copy of the GNU General Public License along with this program. If not, see "
            "<https://www.gnu.org/licenses/>.",
        ),
    ),
    "GPL-2.0": (
        (
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
            "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
            "You should have received a copy of the GNU General Public License along with this program. If not, see "
            "<https://www.gnu.org/licenses/>.",
        ),
    ),
    "LGPL-3.0": (
        (
            "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
            "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
            "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details.",
            "You should have received a copy of the GNU Lesser General Public License along with this library. If not, see "
            "<https://www.gnu.org/licenses/>.",
        ),
    ),
    "LGPL-2.1": (
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
            "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later "
            "version.",
            "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
            "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details.",
            "You should have received a copy of the GNU Lesser General Public License along with this library. If not, see "
            "<https://www.gnu.org/licenses/>.",
        ),
    ),
    "AGPL-3.0": (
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
            "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for more details.",
            "You should have received a copy of the GNU Affero General Public License along with this program. If not, see "
            "<https://www.gnu.org/licenses/>.",
        ),
    ),
    "BSD": (
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
            "disclaimer in the documentation and/or other materials provided with the distribution.",
            'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, '
            "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO "
            "EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
            "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR "
            "PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
            "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
            "POSSIBILITY OF SUCH DAMAGE.",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
            "disclaimer in the documentation and/or other materials provided with the distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
            "from this software without specific prior written permission.",
            'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, '
            "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO "
            "EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
            "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR "
            "PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
            "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
            "POSSIBILITY OF SUCH DAMAGE.",
        ),
    ),
    "ISC": (
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies.",
            'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
            "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
            "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
            "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
        ),
    ),
    "MPL-2.0": (
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        ),
    ),
    "CC0-1.0": (
        (
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        ),
    ),
}
# Lines that name a license.
LINES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",),
    "all-rights-reserved": ("All rights reserved.",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "CC0-1.0": ("Licensed under CC0 1.0.",),
}


def _alone(parts: tuple[str, ...]) -> tuple[str, ...]:
    """Parts that tell the license by themselves: the later ones of the GNU notices fit several versions."""
    return tuple(p for p in parts if p == parts[0] or "GNU" not in p)


TEMPLATES = {
    name: tuple(dict.fromkeys([*LINES.get(name, ()), *(t for parts in NOTICES.get(name, ()) for t in (*_alone(parts), " ".join(parts)))]))
    for name in {**LINES, **NOTICES}
}

GRAM, WINNOW = 3, 3
LEAST_COVERAGE = 0.8


def trigrams(words: np.ndarray) -> np.ndarray:
    """A hash of every GRAM words in a row."""
    n = max(0, len(words) - GRAM + 1)
    grams = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(GRAM):
            grams = (grams ^ words[i : i + n]) * MIX
            grams ^= grams >> np.uint64(31)
    return grams


def winnow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place) of the fingerprints of a word sequence: the least trigram of every WINNOW in a row."""
    grams = trigrams(words)
    if not len(grams):
        return grams, np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, min(WINNOW, len(grams)))
    chosen = np.unique(views.argmin(axis=1) + np.arange(len(views)))
    return grams[chosen], chosen


@dataclass
class TemplateIndex:
    names: list[str]
    words: list[np.ndarray]
    postings: dict[int, list[tuple[int, int]]]
    fingerprints: np.ndarray

    @classmethod
    def build(cls, templates: dict[str, tuple[str, ...]]) -> "TemplateIndex":
        names, words, postings = [], [], defaultdict(list)
        for name, texts in templates.items():
            for text in texts:
                _, starts, data = next(byte_chunks(pa.array([text]), whole=True))
                names.append(name)
                words.append(split_words(starts, data).hashes)
                for fingerprint, place in zip(*winnow(words[-1])):
                    postings[int(fingerprint)].append((len(words) - 1, int(place)))
        return cls(names, words, dict(postings), np.array(sorted(postings), np.uint64))

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hash, place) of the trigrams of ``words`` that are fingerprints."""
        grams = trigrams(words)
        if not len(self.fingerprints):
            return grams[:0], np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.fingerprints, grams), len(self.fingerprints) - 1)
        places = np.flatnonzero(self.fingerprints[at] == grams)
        return grams[places], places


def align(template: np.ndarray, text: np.ndarray, diagonal: int) -> tuple[float, int, int]:
    """(coverage, first, last + 1): best alignment of the whole template near ``diagonal`` of the text.

    Coverage is the number of equal words over the longer of template and matched stretch, so
    words put in between count against it.  Only cells within the band are computed.
    """
    n = len(template)
    exact = text[max(0, diagonal) : diagonal + n]
    if diagonal >= 0 and len(exact) == n and (exact == template).all():
        return 1.0, diagonal, diagonal + n
    band = max(2, n // 8)
    low, high = max(0, diagonal - band), min(len(text), diagonal + n + band)
    part = text[low:high].tolist()
    # Of each cell: equal words so far, minus the first text word used, so that short stretches win.
    best = {}
    for i, word in enumerate(template.tolist()):
        row = {}
        left = None
        for j in range(max(0, diagonal - low + i - band), min(len(part), diagonal - low + i + band + 1)):
            found = max(filter(None, (best.get(j), left)), default=None)
            if part[j] == word:
                before = max((best[k] for k in (j - 1,) if k in best and best[k]), default=None)
                match = (before[0] + 1, before[1], j) if before else (1, -j, j)
                found = max(found, match) if found else match
            row[j] = left = found
        best = row
    matched, first, last = max(filter(None, best.values()), default=(0, 0, -1))
    return matched / max(n, last + first + 1), low - first, low + last + 1


def notices(words: np.ndarray, index: TemplateIndex) -> list[tuple[str, float, int, int]]:
    """(license, coverage, first word, last word + 1) of every notice; of overlapping ones the best covered, longest."""
    diagonals = {(t, int(place) - at) for gram, place in zip(*index.hits(words)) for t, at in index.postings[int(gram)]}
    found = [(*align(index.words[t], words, d), t) for t, d in diagonals]
    found = sorted((f for f in found if f[0] >= LEAST_COVERAGE), key=lambda f: (-f[0] * len(index.words[f[3]]), f[1], f[3]))
    kept: list[tuple[str, float, int, int]] = []
    taken: set[int] = set()
    for coverage, first, last, t in found:
        if taken.isdisjoint(range(first, last)):
            taken.update(range(first, last))
            kept.append((index.names[t], coverage, first, last))
    return sorted(kept, key=lambda k: k[2])


NOTICE = T.StructType(
    [T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
)


def with_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, text_col: str = "text", to: str = "licenses") -> DataFrame:
    """``docs`` with an array of the license notices in each whole text, in text order.

    start and end are code points.  Null and empty texts have an empty array; an older column
    of the new name is replaced.
    """
    docs, index = docs.drop(to), TemplateIndex.build(templates)
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for rows, starts, data in byte_chunks(batch.column(text_col), whole=True):
                words = split_words(starts, data)
                if not len(words.hashes):
                    continue
                lengths = np.diff(np.append(words.offsets, len(words.trigrams)))
                for piece in np.unique(words.pieces[index.hits(words.hashes)[1]]):
                    first, last = np.searchsorted(words.pieces, [piece, piece + 1])
                    for name, coverage, a, b in notices(words.hashes[first:last], index):
                        ends = words.begins[first + a], words.begins[first + b - 1] + lengths[first + b - 1]
                        start, end = (int(np.count_nonzero((data[starts[piece] : e] & 0xC0) != 0x80)) for e in ends)
                        found[rows[piece]].append({"license": name, "coverage": float(coverage), "start": start, "end": end})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, to])

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField(to, T.ArrayType(NOTICE))]))
