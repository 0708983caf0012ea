"""Licence notices and whole licence texts in documents: which one, how much of it, and where.

The winnowed fingerprints of all notices form an inverted index. Documents whose own
fingerprints meet it are candidates; only there is the text around the hits aligned with the
notice, word by word within a band, which tolerates changed, missing and added words. Whole texts
have an index of their own: where enough of one's fingerprints lie together, runs of equal words
are matched. The words that tell related licences apart, such as versions, must be the same.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.winnow import winnow

# Notices by SPDX identifier, in the wording that their authors publish.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are "
                    "permitted provided that the following conditions are met",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                      "software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = {
    "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3"),
}

_GRAM, _WINDOW = 10, 6
_WORD = re.compile(r"v?\d+(?:\.\d+)*(?![^\W_])|[^\W_]+", re.IGNORECASE)
_BAND = 4
# Runs of fewer words than this don't count in whole texts.
_RUN = 4
# Share of a whole text's fingerprints that must lie together before it is aligned.
_TOGETHER = 0.1

# Words that tell related licences apart; those of one meaning have one name.
_KINDS = {"noncommercial": "nc", "sharealike": "sa", "noderivatives": "nd", "noderivs": "nd",
          "lesser": "lesser", "affero": "affero"}
_NOTICE_KINDS = _KINDS | {"commercial": "nc", "alike": "sa", "derivatives": "nd", "derivs": "nd"} | {
    w: w for w in ("nc", "sa", "nd", "library", "mit", "bsd", "apache", "gnu", "mozilla", "cc")}


def related_notices() -> list[tuple[str, str]]:
    """(SPDX identifier, notice) of the Creative Commons and GNU licences in their usual wordings."""
    out = []
    for code, words in _CREATIVE_COMMONS.items():
        for version, reach in (("4.0", "International"), ("3.0", "Unported")):
            name = f"CC-{code}-{version}"
            title = f"Creative Commons {words} {version} {reach} License"
            out += [(name, f"Licensed under CC {code} {version}"), (name, title),
                    (name, f"This work is licensed under a {title}")]
    for name, (kind, version) in _GNU.items():
        out += [(name, f"This work is licensed under the GNU {kind} Public License, version {version}"),
                (name, f"under the terms of the GNU {kind} Public License as published by the Free Software "
                       f"Foundation, either version {version} of the License, or (at your option) any later version")]
    return out


def whole_texts() -> dict[str, str]:
    """Whole licence texts by SPDX identifier."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return {f.stem: " ".join(f.read_text(encoding="utf-8").split()) for f in files}


def _words(text: str) -> list[tuple[str, int, int]]:
    """Words in lower case with their places; a version is one word, and 2.0 is the same as 2."""
    found = []
    for m in _WORD.finditer(text):
        word = m[0].lower()
        number = word.removeprefix("v")
        found.append((re.sub(r"(\.0)+$", "", number) if number[:1].isdigit() else word, m.start(), m.end()))
    return found


def _telling(words: list[str]) -> list[str]:
    """The words of a notice that tell it from those of related licences, in order."""
    return [_NOTICE_KINDS.get(w, w) for w in words if w in _NOTICE_KINDS or w[0].isdigit()]


def _runs(words: list[str]) -> list[tuple[str, ...]]:
    return list(zip(*(words[i:] for i in range(_RUN))))


def align_text(whole: list[str], words: list[str]) -> tuple[int, int, int]:
    """(matches, first, last word) of a whole licence text within ``words``, by runs of equal words.
    No matches if a word that tells related licences apart was added or is missing in between."""
    blocks = SequenceMatcher(None, _runs(whole), _runs(words), autojunk=False).get_matching_blocks()[:-1]
    if not blocks:
        return 0, 0, 0
    hit = np.zeros(len(whole), bool)
    for a, _, n in blocks:
        hit[a:a + n + _RUN - 1] = True
    a, first, _ = blocks[0]
    stop, last = (blocks[-1][i] + blocks[-1].size + _RUN - 1 for i in (0, 1))
    kinds = [{_KINDS[w] for w in part if w in _KINDS} for part in (whole[a:stop], words[first:last])]
    return (int(hit.sum()), first, last - 1) if kinds[0] == kinds[1] else (0, 0, 0)


def align(notice: list[str], words: list[str], band: int = _BAND) -> tuple[int, int, int]:
    """(matches, first, last word) of the best alignment of a notice with a part of ``words``.

    Word i of the notice may only meet words i - band to i + band of a start that is tried
    where the notice's words occur; changed, missing and added words cost one each."""
    best = (0, 0, 0)
    where = defaultdict(list)
    for j, w in enumerate(words):
        where[w].append(j)
    for start in sorted({j - i for i, w in enumerate(notice[:band + 1]) for j in where[w]}):
        # Per end in the text: score, matches, first and last matched word.
        row = {start + d: (0, 0, -1, -1) for d in range(-band, band + 1) if start + d >= 0}
        for i, word in enumerate(notice):
            new = {}
            for j in range(max(0, start + i + 1 - band), min(len(words), start + i + 1 + band) + 1):
                options = [(s - 1, *rest) for s, *rest in filter(None, (row.get(j), new.get(j - 1)))]
                if j and (before := row.get(j - 1)):
                    s, m, a, _ = before
                    hit = words[j - 1] == word
                    options.append((s + 1, m + 1, a if a >= 0 else j - 1, j - 1) if hit else (s - 1, *before[1:]))
                if options:
                    new[j] = max(options)
            row = new
        if row:
            _, matches, first, last = max(row.values())
            best = max(best, (matches, -first, last))
    return best[0], -best[1], best[2]


def _index(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted fingerprints of the texts, with the text and the place that each is from."""
    rows, at, hashes = winnow(pa.array([t.lower() for t in texts], pa.string()), _GRAM, _WINDOW)
    order = np.argsort(hashes, kind="stable")
    return hashes[order], rows[order], at[order]


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", least: float = 0.8) -> DataFrame:
    """(id, license, coverage, start, end) for each place where at least ``least`` of a notice's
    words stand in order; start and end are code points.

    A document without a notice has no row, one with several has a row for each. Null and empty
    texts have none. Of overlapping places the one with more of its words is reported. Without
    ``notices``, all notices and whole texts known here are looked for.
    """
    texts = {} if notices else whole_texts()
    entries = list(notices.items()) if notices else [*NOTICES.items(), *related_notices()]
    names = [n for n, _ in entries]
    wanted = [[w for w, _, _ in _words(t)] for _, t in entries]
    telling = [_telling(w) for w in wanted]
    keys, owner, place = _index([t for _, t in entries])
    sizes = [len(t.encode()) for _, t in entries]
    text_names, text_words = list(texts), [[w for w, _, _ in _words(t)] for t in texts.values()]
    text_keys, text_owner, text_place = _index(list(texts.values()))
    text_sizes = np.array([len(t.encode()) for t in texts.values()], np.int64)
    text_prints = np.bincount(text_owner, minlength=len(texts))

    def crowded(rows: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """Per row, the (text, byte where it would start) of whole texts with many fingerprints there."""
        low, high = np.searchsorted(text_keys, hashes), np.searchsorted(text_keys, hashes, "right")
        hit = np.flatnonzero(high > low)
        count = high[hit] - low[hit]
        entry = np.repeat(low[hit] - np.cumsum(count) + count, count) + np.arange(count.sum())
        row, text, spot = np.repeat(rows[hit], count), text_owner[entry], text_place[entry]
        found = defaultdict(list)
        if not len(row):
            return found
        # Stretches of starts overlap by half, so that no group of hits is split in both.
        step = text_sizes[text] // 8 + 64
        stretch = (np.repeat(at[hit], count) - spot) // step
        seen = np.unique(np.concatenate([np.stack((row, text, stretch - d, spot), 1) for d in (0, 1)]), axis=0)
        groups, prints = np.unique(seen[:, :3], axis=0, return_counts=True)
        for i in np.lexsort((-prints, groups[:, 0])):
            r, t, s = groups[i].tolist()
            if prints[i] >= _TOGETHER * text_prints[t]:
                found[r].append((t, s * (int(text_sizes[t]) // 8 + 64)))
        return found

    def whole_places(raw: bytes, starts: list[tuple[int, int]]) -> list[tuple]:
        found, done = [], defaultdict(list)
        for t, start in starts:
            size = int(text_sizes[t])
            if any(abs(start - d) < size // 2 for d in done[t]):
                continue
            a, b = max(0, start - 64), max(0, start + size + size // 2 + 192)
            words = _words(raw[a:b].decode("utf-8", "ignore"))
            matches, first, last = align_text(text_words[t], [w for w, _, _ in words])
            if matches >= least * len(text_words[t]):
                begin = len(raw[:a].decode("utf-8", "ignore"))
                found.append((2 * matches - len(text_words[t]), matches / len(text_words[t]),
                              begin + words[first][1], begin + words[last][2], text_names[t]))
                done[t].append(start)
        return found

    def places(raw: bytes, hits: list[tuple[int, int]], starts: list[tuple[int, int]]) -> list[tuple]:
        """Aligned notices and whole texts of one text; both lists hold (notice or whole text, byte
        where it would start)."""
        found, done = whole_places(raw, starts), {}
        for notice, start in sorted(hits):
            if start <= done.get(notice, -1):
                continue
            slack = 24 + sizes[notice] // 4
            a, b = max(0, start - slack), min(len(raw), start + sizes[notice] + slack)
            text = raw[a:b].decode("utf-8", "ignore")
            words = _words(text)
            matches, first, last = align(wanted[notice], [w for w, _, _ in words])
            coverage = matches / len(wanted[notice])
            if coverage >= least and _telling([w for w, _, _ in words[first:last + 1]]) == telling[notice]:
                begin = len(raw[:a].decode("utf-8", "ignore"))
                found.append((2 * matches - len(wanted[notice]), coverage, begin + words[first][1],
                              begin + words[last][2], names[notice]))
                done[notice] = start + sizes[notice] // 2
        kept = []
        for _, *place in sorted(found, key=lambda f: (-f[0], -f[1], f[2] - f[3], f[4])):
            if all(place[2] <= k[1] or place[1] >= k[2] for k in kept):
                kept.append(place)
        return kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            rows, at, hashes = winnow(pc.ascii_lower(texts), _GRAM, _WINDOW)
            low, high = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, "right")
            hits = defaultdict(set)
            for k in np.flatnonzero(high > low).tolist():
                for e in range(low[k], high[k]):
                    hits[int(rows[k])].add((int(owner[e]), max(0, int(at[k]) - int(place[e]))))
            starts = crowded(rows, at, hashes) if text_names else {}
            out = [(batch.column(0)[i].as_py(), name, coverage, a, b) for i in sorted({*hits, *starts})
                   for coverage, a, b, name in places(
                       texts[i].as_py().encode(), list(hits.get(i, ())), starts.get(i, []))]
            yield pa.record_batch([pa.array([r[c] for r in out], t) for c, t in enumerate(
                (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()))],
                ["id", "license", "coverage", "start", "end"])
    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(
        run, 'id bigint, license string, coverage double, start bigint, `end` bigint')


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of all documents, with coverage and place."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return scan_licenses(docs).withColumnRenamed("id", "doc_id")
