"""Licence notices in documents: which, how completely, and where.

Word shingles of the notice templates are winnowed (the smallest hash of every
few neighbours is kept) into an inverted index, which is small and fixed.  Each
document's shingles are looked up in it; only where enough are found are the
template and the text around it aligned, within a band of inserted or missing words.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gavel.llm.text import ALPHANUMERIC, hash_words, mix, slices, split_words
from gavel.session import ship_package

SHINGLE = 5  # words
WINNOW = 4  # neighbouring shingles of which one is indexed
BAND = 8  # words that may be inserted or missing, or
BAND_SHARE = 0.1  # this share of the template's, if that is more
MATCH = 16  # skipped words that one matched word makes up for
SEEDS = 0.1  # share of a template's indexed shingles that must be found before it is aligned, one at least
COVERAGE = 0.8  # share of a template's words that a notice has

#: The GNU licences' own header: the work, the licence and its version.
GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
       "Public License as published by the Free Software Foundation, either version {} of the License")
GNU_SHORT = "This work is licensed under the GNU {}General Public License, version {}."
CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Short notices by licence; whole texts are in the folder ``license_texts``.
TEMPLATES = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", "Licensed under the BSD License."),
    "ISC": ("Released under the ISC License.", "Licensed under the ISC License."),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "EPL-1.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0 which accompanies this distribution",),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    **{f"GPL-{v}.0": (GNU_SHORT.format("", v), GNU.format("program", "", v)) for v in (1, 2, 3)},
    **{f"LGPL-{v}": (GNU_SHORT.format("Lesser ", v.removesuffix(".0")), GNU.format("library", "Lesser ", v.removesuffix(".0")),
                     GNU.format("library", "Library ", v.removesuffix(".0"))) for v in ("2.0", "2.1", "3.0")},
    "AGPL-3.0": (GNU_SHORT.format("Affero ", 3), GNU.format("program", "Affero ", 3)),
    **{f"CC-{short}-4.0": (f"Licensed under CC {short} 4.0.",
                           f"This work is licensed under a Creative Commons {name} 4.0 International License.")
       for short, name in CREATIVE.items()},
}


def whole_texts() -> dict[str, str]:
    """The full texts of common licences."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))}


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash of each word and the SHINGLE - 1 words after it."""
    n = max(len(words) - SHINGLE + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        total = total * np.uint64(0x100000001B3) + words[i:i + n]
    return mix(total)


def align(text: np.ndarray, template: np.ndarray, start: int, band: int) -> tuple[int, int, int]:
    """(matched words, start, end) of the best local alignment of a template that may begin at ``start``.

    Matched words count ``MATCH``, words that are skipped or replaced cost one
    each; at most ``band`` words more or fewer are skipped on one side than on the
    other.  Each row of the band is one step; a cell holds score, first word and matched words in one number.
    """
    first, size = start - band, 2 * band + 1
    window = np.zeros(len(template) + size - 1, np.uint64)
    low, high = max(0, first), min(len(text), first + len(window))
    window[low - first:high - first] = text[low:high]
    point = 1 << 40
    slope = np.arange(size) * point
    hit, fresh = MATCH * point + 1, np.arange(len(window)) << 20
    cells, best = np.full(size, -point), (0, 0, 0)
    for i, word in enumerate(template):
        now = np.maximum(cells, fresh[i:i + size]) + np.where(window[i:i + size] == word, hit, -point)
        np.maximum(now[:-1], cells[1:] - point, out=now[:-1])
        cells = np.maximum.accumulate(now + slope) - slope
        top = int(cells.argmax())
        if cells[top] >> 40 > best[0]:
            best = int(cells[top] >> 40), int(cells[top]), i + top + 1
    return best[1] & 0xFFFFF, (best[1] >> 20 & 0xFFFFF) + first, best[2] + first


def license_notices(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None,
                    coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, notices) of every document: licence, coverage of its template, first word and word after the last.

    Case and punctuation don't count.  A notice has at least ``coverage`` of a
    template's words, in order; of templates that match at the same place the
    best is reported.  Null and empty texts have no notices.
    """
    ship_package(docs.sparkSession)
    names = [(name, t) for name, texts in (templates or TEMPLATES).items() for t in texts]
    if templates is None:
        names += whole_texts().items()
    words = split_words(pa.array([t for _, t in names]), ALPHANUMERIC, lower=True)
    hashes = hash_words(words)
    known = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    index: dict[int, set[tuple[int, int]]] = defaultdict(set)
    for number, own in enumerate(known):
        found = shingles(own)
        for at in range(max(len(found) - WINNOW + 1, min(len(found), 1))):
            place = at + int(np.argmin(found[at:at + WINNOW]))
            index[int(found[place])].add((number, place))
    keys = np.array(sorted(index), np.uint64)
    seeds = Counter(number for places in index.values() for number, _ in places)
    notice = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))

    def notices(own: np.ndarray, places: list[tuple[int, int]]) -> list[dict]:
        starts = defaultdict(list)
        for place, key in places:
            for number, at in index[key]:
                starts[number].append(place - at)
        found = []
        for number, shifts in starts.items():
            template, shifts = known[number], sorted(shifts)
            margin, tried = max(BAND, int(BAND_SHARE * len(template))), None
            for i, start in enumerate(shifts):
                if tried is not None and start - tried <= margin // 2:  # the same notice, a few words on
                    continue
                if bisect_right(shifts, start + margin // 2) - i < int(SEEDS * seeds[number]):
                    continue
                tried = start
                matched, a, b = align(own, template, start, margin)
                if matched >= coverage * len(template):
                    found.append((-matched, -matched / len(template), a, b, names[number][0]))
        out: list[dict] = []
        for _, share, a, b, name in sorted(found):
            if all(b <= x["start"] or a >= x["end"] for x in out):
                out.append({"license": name, "coverage": -share, "start": a, "end": b})
        return sorted(out, key=lambda x: x["start"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = hash_words(words)
            own = shingles(hashes)
            near = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            hits = np.flatnonzero(keys[near] == own)
            text = np.searchsorted(words.first, hits, side="right") - 1
            inside = hits + SHINGLE <= words.first[text + 1]
            by_text = defaultdict(list)
            for t, at, key in zip(text[inside].tolist(), hits[inside].tolist(), own[hits[inside]].tolist()):
                by_text[t].append((at - int(words.first[t]), key))
            out = [notices(hashes[words.first[t]:words.first[t + 1]], by_text[t]) if t in by_text else []
                   for t in range(batch.num_rows)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(out, notice)], ["doc_id", "notices"])
    return docs.selectExpr("cast(doc_id as long) AS doc_id", "text").mapInArrow(
        scan, "doc_id long, notices array<struct<license: string, coverage: double, start: int, end: int>>")
