"""Find licence notices in documents.

MinHash values of overlapping text windows retrieve the notices that a window may hold;
exact containment of the notice's word shingles decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from sparkrec.llm.text import read_table, slices, words_of

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Chance that no band of a window retrieves a notice that the window holds.
MISS = 1e-6

_GNU = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
    "Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
_GNU_LICENSES = {
    "GPL-2.0": ("This program", "General Public License", "2"),
    "GPL-3.0": ("This program", "General Public License", "3"),
    "LGPL-2.1": ("This library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("This library", "Lesser General Public License", "3"),
    "AGPL-3.0": ("This program", "Affero General Public License", "3"),
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

# One-line notices have the licence's name; "header" is what stands in source files, "text"
# a characteristic passage and "full text" the licence itself.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "ISC": "Released under the ISC License.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
    **{k: f"This work is licensed under the GNU {name}, version {version}." for k, (_, name, version) in _GNU_LICENSES.items()},
    **{f"CC-{k}-{v}": f"Licensed under CC {k} {v}." for k in _CC_ELEMENTS for v in _CC_VERSIONS},
    **{f"CC-{k}-{v} header": f"Creative Commons {name} {v} {kind}" for k, name in _CC_ELEMENTS.items() for v, kind in _CC_VERSIONS.items()},
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights "
    "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "BSD text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met",
    "Apache-2.0 text": "Unless required by applicable law or agreed to in writing, software distributed under the License is "
    "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
    "required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
    "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
    "governing permissions and limitations under the License.",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
    "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "GPL text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation",
    **{f"{k} header": _GNU.format(*parts) for k, parts in _GNU_LICENSES.items()},
    **{
        f"{file.name.removesuffix('.txt')} full text": file.read_text(encoding="utf-8")
        for file in sorted(files("sparkrec.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)
    },
}


class Notice(NamedTuple):
    name: str
    shingles: frozenset[tuple[str, ...]]
    signature: np.ndarray


class Library(NamedTuple):
    """Notices by their number of shingles, and the sorted hashes of all their shingles."""

    by_size: dict[int, list[Notice]]
    hashes: np.ndarray


def band_count(miss: float = MISS) -> int:
    """Bands of one value each, so that a window twice as long as the notice retrieves it
    with probability 1 - ``miss``.  If the window holds the least share of the notice that
    counts, their Jaccard similarity is at least c / (2 + (1 - c)), and that is the chance
    of each band."""
    similarity = MIN_CONTAINMENT / (2 + 1 - MIN_CONTAINMENT)
    return math.ceil(math.log(miss) / math.log(1 - similarity))


# One odd multiplier for each band.
MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, band_count(), np.uint64) * np.uint64(2) + np.uint64(1)


def _plain(words: pa.Array) -> pa.Array:
    """Words in lower case without punctuation at their ends."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"^[^\pL\pN]+|[^\pL\pN]+$", "")


def _shingle_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hash of the SHINGLE_WORDS words that begin at each word but the last few."""
    n = len(hashes) - SHINGLE_WORDS + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(SHINGLE_WORDS if n > 0 else 0):
        out = (out ^ hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _hashes(words: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def prepare(notices: dict[str, str]) -> Library:
    """Each notice needs SHINGLE_WORDS words or more."""
    by_size: dict[int, list[Notice]] = {}
    known = [np.empty(0, np.uint64)]
    for name, text in notices.items():
        words = [w for w in _plain(words_of(pa.array([text]))[0]).to_pylist() if w]
        if len(words) < SHINGLE_WORDS:
            raise ValueError(f"notice {name!r} is shorter than {SHINGLE_WORDS} words")
        shingles = frozenset(zip(*(words[k:] for k in range(SHINGLE_WORDS))))
        known.append(_shingle_hashes(_hashes(words)))
        signature = np.array([(known[-1] * m).min() for m in MULTIPLIERS])
        by_size.setdefault(len(words) - SHINGLE_WORDS + 1, []).append(Notice(name, shingles, signature))
    return Library(by_size, np.unique(np.concatenate(known)))


def _known(shingles: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the shingles that some notice has.  A table of the upper bits rules most out."""
    table = np.zeros(1 << 20, bool)
    table[hashes >> np.uint64(44)] = True
    maybe = np.flatnonzero(table[shingles >> np.uint64(44)])
    return maybe[np.isin(shingles[maybe], hashes)]


def _retrieve(shingles: np.ndarray, library: Library) -> list[tuple[Notice, int, int]]:
    """Candidates (notice, first and last shingle of the window).  Windows are twice as long as a
    notice and overlap by half, so that some window holds the notice as a whole.  Shingles that
    no notice has only lower a window's similarity, so they are left out."""
    at, out = _known(shingles, library.hashes), []
    if not len(at):
        return out
    values = [shingles[at] * m for m in MULTIPLIERS]
    for size, group in library.by_size.items():
        half = at // size
        begins = np.append(0, np.flatnonzero(np.diff(half)) + 1)
        half = half[begins]
        joined = np.flatnonzero(np.diff(half) == 1)
        hits: list[list[np.ndarray]] = [[] for _ in group]
        for band, value in enumerate(values):
            parts = np.minimum.reduceat(value, begins)
            least = parts.copy()
            least[joined] = np.minimum(parts[joined], parts[joined + 1])
            for found, notice in zip(hits, group):
                found.append(half[least == notice.signature[band]])
        out += [(n, int(w) * size, (int(w) + 2) * size) for n, found in zip(group, hits) for w in np.unique(np.concatenate(found))]
    return out


class Find(NamedTuple):
    notice: Notice
    places: frozenset[int]

    def share(self) -> float:
        return len(self.places) / len(self.notice.shingles)

    def fit(self) -> int:
        """Shingles found less shingles missed."""
        return 2 * len(self.places) - len(self.notice.shingles)


def _best(finds: list[Find]) -> list[Find]:
    """Licences quote and resemble each other: of finds that share most of their words, the one
    that fits best counts."""
    taken: set[int] = set()
    best = []
    for find in sorted(finds, key=lambda f: (-f.fit(), f.notice.name, min(f.places))):
        if 2 * len(find.places & taken) < len(find.places):
            best.append(find)
            taken |= find.places
    return best


def find_notices(texts: pa.Array, library: Library) -> list[tuple[int, str, int, int, float]]:
    """(text, notice, first word, words, containment) of every notice in the texts.  Words
    without a letter or digit, such as comment markers, are passed over but counted."""
    flat, counts = words_of(texts)
    coded = flat.dictionary_encode()
    plain, codes = _plain(coded.dictionary).to_pylist(), coded.indices.to_numpy()
    real = np.flatnonzero(np.array([w != "" for w in plain], bool)[codes])
    codes = codes[real]
    shingles = _shingle_hashes(_hashes(plain)[codes])
    # Texts lie end to end: a window may touch several, and a match lies in one of them.
    begins = np.cumsum(counts) - counts
    ends = np.searchsorted(real, np.cumsum(counts))
    finds: dict[int, list[Find]] = {}
    for notice, first, last in _retrieve(shingles, library):
        last = min(last, len(shingles))
        words = [plain[c] for c in codes[first : last + SHINGLE_WORDS - 1]]
        at: dict[int, dict[tuple[str, ...], int]] = {}
        for k, shingle in enumerate(zip(*(words[j:] for j in range(SHINGLE_WORDS)))):
            if shingle in notice.shingles:
                text = int(np.searchsorted(ends, first + k, side="right"))
                if first + k + SHINGLE_WORDS <= ends[text]:
                    at.setdefault(text, {}).setdefault(shingle, first + k)
        for text, places in at.items():
            find = Find(notice, frozenset(places.values()))
            if find.share() >= MIN_CONTAINMENT:
                finds.setdefault(text, []).append(find)
    out = []
    for text, found in finds.items():
        for find in _best(found):
            start, end = int(real[min(find.places)]), int(real[max(find.places) + SHINGLE_WORDS - 1]) + 1
            out.append((text, find.notice.name, start - int(begins[text]), end - start, find.share()))
    return out


def scan(docs: DataFrame, notices: dict[str, str]) -> DataFrame:
    """One row for each notice in the texts of ``docs`` (doc_id, text): ``license``,
    ``first_word`` (from 0), ``n_words`` and ``containment``.

    The notices go to every task, so they should be a list that people maintain, not a
    corpus.  A null text holds no notice; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(prepare(notices))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            rows = find_notices(batch.column("text"), shared.value)
            text, *rest = zip(*rows) if rows else [[]] * 5
            columns = [batch.column("doc_id").take(pa.array(text, pa.int64()))]
            columns += [pa.array(c, t) for c, t in zip(rest, (pa.string(), pa.int64(), pa.int64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "first_word", "n_words", "containment"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, first_word long, n_words long, containment double"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan(read_table(spark, data_dir, "documents", ["doc_id", "text"]), NOTICES)
