"""Licence notices in documents: a trained paragraph classifier with a template check.

A multinomial logistic regression over hashed one- and two-word features tells
licence families from each other, from unknown licences and from ordinary text.
It learns from the notices below, cut and altered at random, and from ordinary
lines of the corpus. It judges every line, and every paragraph in overlapping
windows of about a notice's length, so that a notice in the midst of a long line
or wrapped over several is seen too. A family it names is confirmed if the words
share enough of their pairs with one of the family's notices; else they are a
licence of an unknown family. A confirmed notice takes in the lines around it that
go on with its wording.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm import tables
from reelstats.llm.chunks import slices
from reelstats.llm.near_copies import TOKEN, WordCodes, mixed

#: Usual notices of each family.
NOTICES = {
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT license", "SPDX-License-Identifier: MIT", "This project is MIT licensed.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0", "Released under the Apache 2.0 license",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later", "Released under the GPL v2",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
    ],
    "LGPL": ["licensed under the GNU Lesser General Public License, version 2.1", "SPDX-License-Identifier: LGPL-2.1-only", "Released under the LGPL"],
    "AGPL": ["licensed under the GNU Affero General Public License, version 3", "SPDX-License-Identifier: AGPL-3.0-only", "Released under the AGPL"],
    "BSD": [
        "Released under the BSD License.", "Licensed under the 3-clause BSD license", "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0", "Licensed under the Mozilla Public License 2.0",
    ],
    "CC BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC BY-ND": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC0": ["Released under CC0 1.0.", "The author has dedicated the work to the public domain by waiving all rights", "This work is in the public domain."],
}
#: Licence wording of no listed family, and sentences that only sound like it.
UNKNOWN = [
    "All rights reserved.", "Licensed under the terms of the Foobar Public License, version 1.1.", "Released under a custom license, see LICENSE for details.",
    "This software is proprietary and may not be copied or distributed without written permission.", "Used by permission of the author.", "Licensed under the OpenThing License 3.",
    "Released under the Example Corp Source License.", "You may use this text under the terms of the license agreement.",
]
ORDINARY = [
    "She renewed her driving licence last week.", "The city grants a license to sell food.", "The public was free to use the general store.", "He works at the MIT lab in Cambridge.",
    "The Apache people live in the south-west.", "Permission to enter was granted by the guard.", "The new version of the software is out.", "The work is done under the bridge.",
]
NONE, OTHER = "none", "unknown"
CLASSES = [NONE, OTHER, *NOTICES]
FEATURES = 1 << 16
CONFIRMED = 0.5
# Words of a window, and from one window to the next: a notice of up to 9 words is whole in one of them.
WINDOW, STRIDE = 12, 4
# A window of no confirmed family has to be this likely a licence and to have two word pairs of any notice; a line of its own needs one half.
SURE = 0.95
VERSION = re.compile(r"(?<![\w.])v?(\d+(?:\.\d+)?)(?![\w])", re.I)


class LineCodes(WordCodes):
    """Word hashes, with a code of its own for the end of a line."""

    def __missing__(self, chunk: str) -> bytes:
        lines = chunk.split("\n")
        if len(lines) == 1:
            return super().__missing__(chunk)
        codes = self[chunk] = LINE_END.join(self[line] for line in lines)
        return codes


LINE_END = b"\0\0\0\0"
_WORDS = LineCodes(300_000)


def ngrams(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each word, and of it with the word before (0 at the first of a line)."""
    codes = codes.astype(np.uint64)
    pairs = mixed(np.concatenate([codes[:1], codes[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + codes)
    return (mixed(codes) % np.uint64(FEATURES - 1)).astype(np.int64) + 1, np.where(first, 0, (pairs % np.uint64(FEATURES - 1)).astype(np.int64) + 1)


def line_features(text: str) -> np.ndarray:
    codes = np.array([zlib.crc32(w.encode()) for w in TOKEN.findall(text.lower())], np.uint32)
    return np.concatenate(ngrams(codes, np.arange(len(codes)) == 0)) if len(codes) else np.zeros(1, np.int64)


class LineClassifier:
    """Sparse logistic regression, trained by stochastic gradient steps, with a fitted temperature."""

    def __init__(self, ordinary: list[str], copies: int = 60, passes: int = 6, seed: int = 1):
        rng = np.random.default_rng(seed)
        words = [w for line in ordinary for w in line.split()[:8]] or ["text"]

        def altered(line: str) -> str:
            own = line.split()
            if len(own) > 12 and rng.random() < 0.5:  # a part of a long notice
                at = rng.integers(0, len(own) - 10)
                own = own[at:at + rng.integers(10, len(own) + 1)]
            own = [w for w in own if rng.random() > 0.04]
            more = lambda: [str(w) for w in rng.choice(words, rng.integers(0, 5))] if rng.random() < 0.4 else []
            return " ".join(more() + own + more())

        rows = [(altered(line), c) for c, name in enumerate(CLASSES[2:], 2) for line in NOTICES[name] for _ in range(copies)]
        rows += [(altered(line), c) for c, lines in ((1, UNKNOWN), (0, ORDINARY)) for line in lines for _ in range(copies)]
        rows += [(line, 0) for line in ordinary]
        data = [(line_features(line), c) for line, c in rows]
        order = rng.permutation(len(data))
        aside, own = order[:len(data) // 6], order[len(data) // 6:]
        self.weights, self.bias, self.temperature = np.zeros((FEATURES, len(CLASSES)), np.float32), np.zeros(len(CLASSES), np.float32), 1.0
        for k in range(passes):
            for i in rng.permutation(own):
                features, c = data[i]
                step = self.probabilities(self.weights[features].sum(axis=0) / len(features) ** 0.5)
                step[c] -= 1
                np.add.at(self.weights, features, -0.5 / (1 + k) * step / len(features) ** 0.5)
                self.bias -= 0.02 / (1 + k) * step
        scores = np.array([self.weights[data[i][0]].sum(axis=0) / len(data[i][0]) ** 0.5 for i in aside])
        truth = np.array([data[i][1] for i in aside])

        def loss(temperature: float) -> float:
            self.temperature = temperature
            return -np.log(self.probabilities(scores)[np.arange(len(truth)), truth] + 1e-12).mean()

        self.temperature = min(np.geomspace(0.2, 5, 30), key=loss)

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        z = (scores + self.bias) / self.temperature
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)


def _pairs(text: str) -> set:
    words = [w for w in TOKEN.findall(text.lower()) if not w[0].isdigit()]
    return set(zip(words[:-1], words[1:], strict=True)) or set(words)


_TEMPLATES = {name: [_pairs(line) for line in lines] for name, lines in NOTICES.items()}
_WORDING = set().union(*(_pairs(line) for line in UNKNOWN), *(pairs for known in _TEMPLATES.values() for pairs in known))


def template_share(line: str, family: str) -> float:
    """The largest share of a notice's or the line's word pairs that the two have in common."""
    own = _pairs(line)
    return max((len(own & t) / max(1, min(len(own), len(t))) for t in _TEMPLATES[family]), default=0.0)


def likely_spans(model: LineClassifier, codes: np.ndarray, at: np.ndarray) -> dict[int, list[tuple]]:
    """Lines and windows that are likely notices, by the number of their text.

    ``codes`` are the words and line ends of all texts and ``at`` the texts' limits in
    them. A span is where it begins (line, word in it), where it ends (line, word
    after it), whether it is a whole line, and the chances of all classes.
    """
    ends, word = np.concatenate([[0], np.cumsum(codes == 0)]), np.flatnonzero(codes)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[word]
    line, place = ends[word] - ends[at[text]], np.arange(len(word))
    other = np.diff(text, prepend=-1) > 0
    in_line, in_part = other | (np.diff(line, prepend=0) > 0), other | (np.diff(line, prepend=0) > 1)  # an empty line ends a paragraph
    number = place - np.maximum.accumulate(np.where(in_line, place, 0))
    spans: dict[int, list[tuple]] = {}
    for whole, first in ((True, in_line), (False, in_part)):
        single, double = ngrams(codes[word], first)
        total = np.cumsum(model.weights[single] + model.weights[double], axis=0, dtype=np.float64)
        total = np.concatenate([np.zeros((1, len(CLASSES))), total])
        begins = np.flatnonzero(first)
        stops = np.append(begins[1:], len(word))
        if not whole:
            since, left = place - np.maximum.accumulate(np.where(first, place, 0)), stops[np.cumsum(first) - 1] - place
            begins = np.flatnonzero((since % STRIDE == 0) & ((since == 0) | (left > WINDOW - STRIDE)))
            stops = begins + np.minimum(WINDOW, left[begins])
        chances = model.probabilities((total[stops] - total[begins]) / np.sqrt(2 * (stops - begins))[:, None])
        for h in np.flatnonzero(chances[:, 0] < 0.5):
            a, b = begins[h], stops[h] - 1
            spans.setdefault(int(text[a]), []).append(((int(line[a]), int(number[a])), (int(line[b]), int(number[b]) + 1), whole, chances[h]))
    return spans


class Lines(list):
    """The lines of a text, which find each line's words once."""

    def __init__(self, text: str):
        super().__init__(text.split("\n"))
        self.words: dict[int, list[tuple[str, int, int]]] = {}

    def words_of(self, k: int) -> list[tuple[str, int, int]]:
        """The lower-case words of line ``k`` with their begin and end in it."""
        if k not in self.words:
            origin = [i for i, c in enumerate(self[k]) for _ in c.lower()]  # some letters have two in lower case
            self.words[k] = [(m[0], origin[m.start()], origin[m.end() - 1] + 1) for m in TOKEN.finditer(self[k].lower())]
        return self.words[k]

    def between(self, begin: tuple[int, int], end: tuple[int, int]) -> str:
        (a, first), (b, last) = begin, end
        start, stop = self.words_of(a)[first][1], self.words_of(b)[last - 1][2]
        return self[a][start:stop] if a == b else "\n".join([self[a][start:], *self[a + 1:b], self[b][:stop]])

    def trimmed(self, begin: tuple[int, int], end: tuple[int, int], family: str) -> tuple[tuple[int, int], tuple[int, int]]:
        """The part from the first to the last two words that a notice of the family has."""
        places = [(k, i) for k in range(begin[0], end[0] + 1) for i in range(len(self.words_of(k))) if begin <= (k, i) < end]
        known = set().union(*_TEMPLATES[family])
        own = [i for i, (a, b) in enumerate(zip(places[:-1], places[1:], strict=True)) if (self.words_of(a[0])[a[1]][0], self.words_of(b[0])[b[1]][0]) in known]
        if not own:
            return begin, end
        last, number = places[own[-1] + 1]
        return places[own[0]], (last, number + 1)


def judged(text: str, chances: np.ndarray) -> tuple[str, float, float]:
    """Family, probability and template share of a likely notice."""
    best = int(chances[1:].argmax()) + 1
    share = template_share(text, CLASSES[best]) if best > 1 else 0.0
    known = best > 1 and share >= CONFIRMED
    return CLASSES[best] if known else OTHER, float(chances[best] if known else 1 - chances[0]), share


def goes_on(line: str, after: str, family: str) -> bool:
    """Whether the wording of one of the family's notices runs on from ``line`` into the line ``after`` it."""
    first, second = ([w for w in TOKEN.findall(part.lower()) if not w[0].isdigit()] for part in (line, after))
    if not first or not second:
        return False
    pairs = {*zip(first[:-1], first[1:], strict=True), *zip(second[:-1], second[1:], strict=True)}
    return any((first[-1], second[0]) in known and 2 * len(pairs & known) >= len(pairs) for known in _TEMPLATES.get(family, []))


def notices_in(lines: Lines, spans: list[tuple]) -> list[tuple]:
    """One row for each notice in a text: first line, text, family, probability, template share and version."""
    whole = {begin[0]: judged(lines[begin[0]], chances) for begin, _, is_line, chances in spans if is_line}
    found, upto = [], -1
    for k, (family, chance, share) in sorted(whole.items()):
        if k <= upto:  # a notice before has it
            continue
        first = last = k
        while last + 1 < len(lines) and goes_on(lines[last], lines[last + 1], family):
            last += 1
        while first - 1 > upto and goes_on(lines[first - 1], lines[first], family):
            first -= 1
        upto = last
        found.append(((first, 0), (last + 1, 0), "\n".join(lines[first:last + 1]), family, chance, share))
    taken = {k for begin, end, *_ in found for k in range(begin[0], end[0])}
    parts: list[tuple] = []
    for begin, end, is_line, chances in sorted(spans, key=lambda span: span[:2]):
        if is_line or not taken.isdisjoint(range(begin[0], end[0] + 1)):
            continue
        text = lines.between(begin, end)
        family, chance, share = judged(text, chances)
        if family != OTHER:
            begin, end = lines.trimmed(begin, end, family)
        elif chance < SURE or len(_pairs(text) & _WORDING) < 2:
            continue
        if parts and begin < parts[-1][1]:  # two windows saw the same notice: the better one names it
            before = parts.pop()
            family, chance, share = max((family, chance, share), before[2:], key=lambda v: (v[0] != OTHER, v[2], v[1]))
            begin, end = min(begin, before[0]), max(end, before[1])
        parts.append((begin, end, family, chance, share))
    found += [(begin, end, lines.between(begin, end), *verdict) for begin, end, *verdict in parts]
    return [(begin[0], text, *verdict, (v := VERSION.search(text)) and v[1]) for begin, _, text, *verdict in sorted(found)]


def licence_notices(docs: DataFrame, ordinary_lines: int = 3000) -> DataFrame:
    """The licence notices in ``docs`` (doc_id, text), one row each.

    Returns ``doc_id``, ``line`` (from 0) where it begins, ``text`` (whole lines, or the
    part of a long one), ``family`` ("unknown" if no listed one is confirmed),
    ``probability`` that it is a notice of the named family or, for "unknown", any licence notice,
    ``template_share`` and ``version`` (null if it names none). About
    ``ordinary_lines`` documents give lines for training, without those that speak of
    licences; of a longer line its first 2000 characters. Null and empty texts have no notices; equal rows give equal notices.
    """
    docs = docs.select("doc_id", "text")
    n = max(1, docs.count())
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) < min(1.0, ordinary_lines / n) * (1 << 30))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    one = F.element_at(lines, (F.pmod(F.xxhash64("doc_id"), F.size(lines)) + 1).cast("int"))
    sample = drawn.select(F.substring(one, 1, 2000).alias("line")).where(~F.lower("line").rlike("licen[cs]e|copyright|permission|rights|public domain|spdx|cc0")).collect()
    model = LineClassifier(sorted(r["line"] for r in sample))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=1 << 20):
                codes, at = _WORDS.encode(pc.fill_null(part.column("text"), ""))
                if not len(codes):
                    continue
                found, texts, ids = [], part.column("text"), part.column("doc_id")
                for k, spans in likely_spans(model, codes, at).items():
                    found += [(ids[k].as_py(), *notice) for notice in notices_in(Lines(texts[k].as_py()), spans)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=schema.names)

    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("line", T.IntegerType()), T.StructField("text", T.StringType()), T.StructField("family", T.StringType()),
        T.StructField("probability", T.DoubleType()), T.StructField("template_share", T.DoubleType()), T.StructField("version", T.StringType()),
    ])
    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in schema]
    return docs.mapInArrow(scan, schema)


def licence_notices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return licence_notices(tables.documents(spark, base_dir))
