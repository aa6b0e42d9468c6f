"""License notices and texts inside documents.

Every template is a set of shingles of five words. A document is covered by
overlapping windows whose length follows the templates': a template of n
shingles is looked for in windows of 2B shingles, B apart, where B is the
next power of two from n, so it always lies whole in some window and makes
up at least a quarter of it. Windows and templates are compared by MinHash
with one row per band. With 48 bands a window that holds a template agrees
with it on some band with a chance of 999,999 in a million. What is retrieved
so is verified by counting the template's shingles in the window. Where
templates overlap, the one with the most shingles in the text names the place.

Templates are the license texts in ``licenses``, by SPDX name, their usual
notices, and the ways in which people say that a license applies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.llm.words import mix, text_blocks, window_hashes, words_of
from ragloom.session import ship_package

SHINGLE = 5
BANDS = 48
# Short notices and the opening passages of common licenses, by SPDX name.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy"
                   " of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    *((name, "Redistribution and use in source and binary forms, with or without modification, are"
             " permitted provided that the following conditions are met") for name in ("BSD-2-Clause", "BSD-3-Clause")),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *((f"{short}-{version}.0".replace("2.1.0", "2.1"),
       f"is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General Public"
       f" License as published by the Free Software Foundation, either version {version} of the License, or (at your"
       " option) any later version.")
      for short, kind, versions in (("GPL", "", "1 2 3"), ("LGPL", "Lesser", "2.1 3"), ("LGPL", "Library", "2"),
                                    ("AGPL", "Affero", "3")) for version in versions.split()),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
             " hereby granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
            " and associated documentation files (the \"Software\"), to deal in the Software without"
            " restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
# What follows "licensed under the" and the like.
SPOKEN = {
    "0BSD": ["0BSD license", "Zero-Clause BSD license"],
    "AGPL-3.0": ["AGPL-3.0", "AGPLv3 license", "GNU AGPL v3", "GNU Affero General Public License version 3",
                 "GNU Affero General Public License v3.0"],
    "Apache-2.0": ["Apache 2.0", "Apache-2.0 license", "Apache License 2.0", "Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD license", "Simplified BSD license"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD license", "New BSD license", "Modified BSD license"],
    "CC0-1.0": ["CC0 license", "CC0 1.0", "Creative Commons Zero"],
    "GPL-1.0": ["GNU General Public License version 1"],
    "GPL-2.0": ["GPL-2.0", "GPLv2 license", "GNU GPL v2", "GNU General Public License version 2",
                "GNU General Public License v2.0"],
    "GPL-3.0": ["GPL-3.0", "GPLv3 license", "GNU GPL v3", "GNU General Public License version 3",
                "GNU General Public License v3.0"],
    "ISC": ["ISC license"],
    "LGPL-2.1": ["LGPL-2.1", "GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1"],
    "LGPL-3.0": ["LGPL-3.0", "LGPLv3 license", "GNU Lesser General Public License version 3",
                 "GNU Lesser General Public License v3.0"],
    "MIT": ["MIT license"],
    "MPL-2.0": ["MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "OFL-1.1": ["SIL Open Font License", "SIL Open Font License, version 1.1"],
    "Unlicense": ["Unlicense license"],
}
SAID = ["licensed under the", "released under the", "distributed under the", "available under the",
        "published under the", "provided under the", "covered by the", "under the terms of the"]
FOUND = "array<struct<license: string, start: bigint, end: bigint, containment: double>>"


def known_templates() -> list[tuple[str, str]]:
    """All (name, text) pairs; reads files that only the driver needs."""
    texts = [(p.stem, p.read_text("utf-8")) for p in sorted(Path(__file__).with_name("licenses").glob("*.txt"))]
    said = [(name, f"{how} {what}") for name, ways in SPOKEN.items() for what in ways for how in SAID]
    return TEMPLATES + texts + said


def _turns() -> np.ndarray:
    return mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


class Templates:
    """Templates by window scale, with their shingles and band values."""

    def __init__(self, templates: list[tuple[str, str]]):
        words = words_of([text for _, text in templates])
        begin, end, text_of = words.plain()
        hashes = words.pieces(begin, end)
        self.names = [name for name, _ in templates]
        self.sets = [np.unique(window_hashes(hashes[text_of == i], SHINGLE)) for i in range(len(templates))]
        self.scales: dict[int, list[int]] = {}
        for i, found in enumerate(self.sets):
            if not len(found):
                raise ValueError(f"a template needs {SHINGLE} words: {templates[i][1]!r}")
            self.scales.setdefault(1 << (len(found) - 1).bit_length(), []).append(i)
        self.bands = [[(s * turn >> np.uint64(32)).min() for turn in _turns()] for s in self.sets]


def retrieve(shingles: np.ndarray, templates: Templates) -> Iterator[tuple[int, int, int]]:
    """(template, first shingle, last shingle + 1) of windows that agree with
    a template on some band."""
    if not len(shingles):
        return
    agree = set()
    for band, turn in enumerate(_turns()):
        values = shingles * turn >> np.uint64(32)
        for scale, members in templates.scales.items():
            low = np.minimum.reduceat(values, np.arange(0, len(values), scale)) if scale > 1 else values.copy()
            low[:-1] = np.minimum(low[:-1], low[1:])
            wanted = np.array([templates.bands[i][band] for i in members])
            maybe = np.zeros(1 << 16, bool)  # by the last 16 bits, which spares most windows the comparison
            maybe[wanted & np.uint64(0xFFFF)] = True
            near = np.flatnonzero(maybe[low & np.uint64(0xFFFF)])
            at, member = np.nonzero(low[near, None] == wanted)
            agree.update((members[m], scale, w) for m, w in zip(member.tolist(), near[at].tolist()))
    for i, scale, at in sorted(agree):
        yield i, at * scale, min((at + 2) * scale, len(shingles))


def best_matches(places: list[dict]) -> list[dict]:
    """Of places that overlap, those with the most shingles, then the highest
    containment; names that fit equally well all stay."""
    rank = lambda p: (-p["shingles"], -p["containment"])
    kept: list[dict] = []
    for p in sorted(places, key=rank):
        if all(p["end"] <= k["start"] or k["end"] <= p["start"]
               or rank(p) == rank(k) and p["license"] != k["license"] for k in kept):
            kept.append(p)
    return [{k: v for k, v in p.items() if k != "shingles"}
            for p in sorted(kept, key=lambda p: (p["start"], p["license"]))]


def scan(texts: list[str | None], templates: Templates, containment: float) -> list[list[dict]]:
    """For each text the templates found in it, in order of place."""
    words = words_of(texts)
    begin, end, text_of = words.plain()
    shingles = window_hashes(words.pieces(begin, end), SHINGLE)
    found: list[dict] = [{} for _ in texts]
    for i, lo, hi in retrieve(shingles, templates):
        inside = lo + np.flatnonzero(np.isin(shingles[lo:hi], templates.sets[i]))
        inside = inside[text_of[inside] == text_of[inside + SHINGLE - 1]]
        for text in np.unique(text_of[inside]).tolist():
            own = inside[text_of[inside] == text]
            held = len(np.unique(shingles[own]))
            share = held / len(templates.sets[i])
            if share >= containment:
                base = words.offsets[text]
                chars = lambda stop: int(((words.data[base:stop] & 0xC0) != 0x80).sum())
                start, stop = chars(begin[own[0]]), chars(end[own[-1] + SHINGLE - 1])
                key = (start, templates.names[i])
                if key not in found[text] or found[text][key]["shingles"] < held:
                    found[text][key] = {"license": templates.names[i], "start": start, "end": stop,
                                        "containment": share, "shingles": held}
    return [best_matches(list(places.values())) for places in found]


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", containment: float = 0.8) -> DataFrame:
    """One row per document: id, licenses and found.

    ``licenses`` are the names of templates of which at least the share
    ``containment`` of the shingles lies in one window, sorted; of those that
    overlap only the best match counts. ``found`` says where, as character
    offsets. ``templates`` are (name, text) pairs of
    five words or more. Case, punctuation and line breaks do not matter.
    Null and empty texts, and texts of under five words, have no licenses.
    Rows that repeat an id are scanned each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    known = Templates(known_templates() if templates is None else templates)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                           ("containment", pa.float64())])
        for batch in text_blocks(batches, "text"):
            found = scan(batch.column("text").to_pylist(), known, containment)
            names = [sorted({f["license"] for f in places}) for places in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.list_(pa.string())), pa.array(found, pa.list_(place))],
                ["id", "licenses", "found"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, f"id {kind}, licenses array<string>, found {FOUND}").withColumnRenamed("id", id_col)
