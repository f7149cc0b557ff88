"""Licence notices in documents: a trained classifier of word windows, confirmed by known notices.

Overlapping windows of several sizes cover each paragraph, so a notice fills most of some window wherever
it stands.  A window is a bag of hashed one- and two-word grams.  A logistic regression gives it a licence
family or none.  Its probabilities are calibrated by a temperature on windows that it has not seen.  A
window that is a licence notice, but of no family with enough confidence and likeness to a known notice,
is ``unknown``.  Of overlapping windows, the surest and most alike counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.textscan import Rolling, Slice, slices

NONE, UNKNOWN = "none", "unknown"
GRAM_BITS = 16
NO_GRAM = 1 << GRAM_BITS
#: Words in a window, and from one window's start to the next.
WINDOWS = ((6, 2), (9, 2), (13, 3), (19, 4), (28, 6))
BACKGROUND_ROWS, BACKGROUND_BYTES = 400, 20_000
MIN_PROBABILITY, MIN_LIKENESS, MIN_UNKNOWN_LIKENESS = 0.6, 0.5, 0.3

#: Usual notices of each licence family.
NOTICES = {
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "Released under the AGPL v3.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "boost": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Released under the Boost Software License.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License.",
        "Released under the EPL 2.0.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GPL v3.",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "Released under the LGPL v3.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in the Software without restriction.",
        "Licensed under the MIT license.",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "public-domain": ["This work is dedicated to the public domain.", "Released into the public domain under CC0 1.0."],
    "reserved": ["All rights reserved.", "Copyright 2019 Example Ltd. All rights reserved."],
    "unlicense": ["This is free and unencumbered software released into the public domain.", "This software is under the Unlicense, see unlicense.org."],
}
#: The licences' full names, which often stand alone.
FULL_NAMES = {
    "agpl": ["GNU Affero General Public License v3.0"],
    "apache": ["Apache License 2.0"],
    "boost": ["Boost Software License 1.0"],
    "bsd": ["BSD 2-Clause License", "BSD 3-Clause License"],
    "cc-by": ["Creative Commons Attribution 4.0 International"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "epl": ["Eclipse Public License 2.0"],
    "gpl": ["GNU General Public License v2.0", "GNU General Public License v3.0"],
    "isc": ["ISC License"],
    "lgpl": ["GNU Lesser General Public License v2.1", "GNU Lesser General Public License v3.0"],
    "mit": ["MIT License"],
    "mpl": ["Mozilla Public License 2.0"],
}
#: Notices of no listed family; they teach the classifier what an unknown licence looks like.
OTHER_NOTICES = [
    "Licensed under the terms of the Example Community License.",
    "Use of this text is governed by the license agreement of the publisher.",
    "This file is distributed under a custom license, see the terms of use.",
]

#: Ordinary sentences in the words of notices; they teach it what is none.
NO_NOTICES = [
    "She passed the test and got her driving license in the spring.",
    "The city granted the bar a license to sell wine until midnight.",
    "Fishing without a license is a crime in this state.",
    "The court ruled that the copyright of the song had expired.",
    "Copyright law is taught in the second year of the course.",
    "All citizens have equal rights under the law.",
    "The front seats are reserved for members of the public with tickets.",
    "The rights of workers were the subject of the general debate.",
    "The public library is open to the general public on all days.",
    "The domain of the king was given to the people of the town.",
    "The new version of the software was released under great pressure.",
    "The work of the foundation is dedicated to the public good.",
    "Students at the institute wrote a program that can modify itself.",
    "The source of the river and the form of its banks are subject to change.",
    "The terms of the contract were agreed by both parties.",
    "Prisoners were exchanged under the terms of the treaty.",
    "Workers are paid under the conditions of the new agreement.",
    "The album was released under the name of the band.",
    "He lives under the protection of the law and is governed by a council.",
    "Permission to build the bridge was granted by the council without a fee.",
    "The Apache helicopter and the eclipse of the sun were seen from the common.",
    "Creative people and the commons they share give a boost to the town.",
]

_FOLD = np.full(256, 32, np.uint8)
for _b in range(256):
    if _b >= 128 or chr(_b).isalnum() or _b == 10:
        _FOLD[_b] = _b + 32 if 65 <= _b <= 90 else _b


@dataclass
class Paragraphs:
    """The lines of a slice that hold a word: their texts, line numbers, word bounds and grams.

    ``pairs`` has the gram of each word and the next one, or ``NO_GRAM`` at a paragraph's end.
    """

    owner: np.ndarray
    line: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    pairs: np.ndarray

    def grams(self, start: int, end: int) -> np.ndarray:
        """The distinct grams of a window."""
        return np.unique(np.r_[self.words[start:end], self.pairs[start : end - 1]])

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, end and paragraph of all windows; a paragraph's last ones may be shorter."""
        place = np.repeat(np.arange(len(self.owner)), np.diff(self.bounds))
        word = np.arange(len(place))
        behind, last = word - self.bounds[place], self.bounds[place + 1]
        found = []
        for size, step in WINDOWS:
            at = np.flatnonzero((behind % step == 0) & ((behind == 0) | (word + size - step < last)))
            found.append((at, np.minimum(at + size, last[at]), place[at]))
        start, end, place = (np.concatenate(x) for x in zip(*found, strict=True))
        return start, end, place


def read_paragraphs(part: Slice) -> Paragraphs:
    part.data = _FOLD[part.data]
    low, _, owner = part.lines()
    start, end, _ = part.words()
    line = np.searchsorted(low, start, side="right") - 1
    filled, bounds = np.unique(line, return_index=True)
    bounds = np.append(bounds, len(start))
    words = part.rolling().ranges(start, end)
    pairs = np.full(len(words), NO_GRAM)
    pairs[:-1] = Rolling(words).windows(2) >> np.uint64(64 - GRAM_BITS)
    pairs[bounds[1:] - 1] = NO_GRAM
    first = np.searchsorted(owner, owner[filled])
    return Paragraphs(owner[filled], filled - first, bounds, (words >> np.uint64(64 - GRAM_BITS)).astype(np.int64), pairs)


@dataclass
class LicenceModel:
    """Weights per gram (the last row is for ``NO_GRAM``) and family, and each gram's share of each known notice."""

    names: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    family: np.ndarray
    known: np.ndarray

    def scores(self, p: Paragraphs, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = np.zeros((len(p.words) + 1, len(self.names)))
        np.cumsum(self.weights[p.words] + self.weights[p.pairs], axis=0, out=total[1:])
        own = total[end] - total[start] - self.weights[p.pairs[end - 1]]
        return own / np.sqrt(2 * (end - start) - 1)[:, None] + self.bias

    def likeness(self, grams: np.ndarray) -> np.ndarray:
        """The share of each known notice that a window with these grams contains."""
        return self.known[grams].sum(axis=0)


def _probabilities(scores: np.ndarray, temperature: float = 1.0) -> np.ndarray:
    e = np.exp((scores - scores.max(axis=1, keepdims=True)) / temperature)
    return e / e.sum(axis=1, keepdims=True)


def _as_paragraphs(lines: list[str]) -> Paragraphs:
    return read_paragraphs(next(slices(pa.array(lines), 1 << 40)))


def fit_licence_model(background: list[str], rounds: int = 120, seed: int = 3) -> LicenceModel:
    """Fit on variations of the known notices, against ordinary sentences and windows of paragraphs of the corpus."""
    rng = np.random.default_rng(seed)
    names = [NONE, UNKNOWN, *NOTICES]
    known = [(names.index(k), t) for k, ts in NOTICES.items() for t in [*ts, *FULL_NAMES.get(k, [])]] + [(1, t) for t in OTHER_NOTICES]
    ordinary = [(0, t) for t in NO_NOTICES]
    shown = _as_paragraphs([t for _, t in known])
    shares = np.zeros((NO_GRAM, len(known)))
    for i, (a, b) in enumerate(zip(shown.bounds[:-1], shown.bounds[1:], strict=True)):
        grams = shown.grams(a, b)
        shares[grams, i] = 1 / len(grams)
    plain = [w for t in background for w in t.split()] or ["the"]
    lines, truth = [], []
    for k, text in known + ordinary:
        for _ in range(40):  # words left out, and others around
            words = [w for w in text.split() if rng.random() > 0.1]
            around = [plain[i] for i in rng.integers(0, len(plain), rng.integers(0, 6))]
            cut = rng.integers(0, len(around) + 1)
            lines.append(" ".join([*around[:cut], *words, *around[cut:]]))
            truth.append(k)
    likely = {"license", "licensed", "licence", "copyright", "reserved."}
    for text in background:
        for line in text.split("\n"):
            if line.strip() and not likely & set(line.lower().split()):
                words = line.split()
                while words:
                    size = int(rng.integers(3, WINDOWS[-1][0] + 1))
                    lines.append(" ".join(words[:size]))
                    truth.append(0)
                    words = words[size:]
    keep = [i for i, t in enumerate(lines) if any(c.isalnum() for c in t)]
    read, truth = _as_paragraphs([lines[i] for i in keep]), np.array([truth[i] for i in keep])
    held = rng.random(len(truth)) < 0.2
    start, end = read.bounds[:-1], read.bounds[1:]
    size, place = np.sqrt(2 * (end - start) - 1), np.repeat(np.arange(len(truth)), end - start)
    share = np.where(np.bincount(truth, minlength=len(names))[truth] > 0, 1 / np.bincount(truth, minlength=len(names))[truth], 0)
    share = np.where(held, 0, share / share.sum())
    model = LicenceModel(names, np.zeros((NO_GRAM + 1, len(names))), np.zeros(len(names)), 1.0, np.array([k for k, _ in known]), shares)
    past, past_bias = np.full_like(model.weights, 1e-8), np.full_like(model.bias, 1e-8)
    for _ in range(rounds):
        error = (np.eye(len(names))[truth] - _probabilities(model.scores(read, start, end))) * share[:, None]
        spread = (error / size[:, None])[place]
        gradient = np.column_stack([np.bincount(read.words, e, NO_GRAM + 1) + np.bincount(read.pairs, e, NO_GRAM + 1) for e in spread.T])
        gradient -= 1e-6 * model.weights
        gradient[NO_GRAM] = 0
        past += gradient**2
        past_bias += error.sum(axis=0) ** 2
        model.weights += 0.3 * gradient / np.sqrt(past)
        model.bias += 0.3 * error.sum(axis=0) / np.sqrt(past_bias)
    scores, right = model.scores(read, start, end)[held], truth[held]
    loss = {t: -np.log(_probabilities(scores, t)[np.arange(len(right)), right] + 1e-12).mean() for t in np.geomspace(0.25, 8, 21)}
    model.temperature = min(loss, key=loss.get)
    return model


def _notices(model: LicenceModel, read: Paragraphs) -> Iterator[tuple[int, dict]]:
    """The notices of a slice, each with its text: of windows that overlap, the surest and most alike."""
    start, end, place = read.windows()
    scores = model.scores(read, start, end)
    # The others together can only outweigh "none" if the best of them is this close to it.
    near = np.flatnonzero(scores[:, 1:].max(axis=1) > scores[:, 0] - model.temperature * np.log(len(model.names)))
    chance = _probabilities(scores[near], model.temperature)
    near, chance = near[chance[:, 0] < 0.5], chance[chance[:, 0] < 0.5]
    found = []
    for i, p in zip(near.tolist(), chance, strict=True):
        alike = model.likeness(read.grams(start[i], end[i]))
        family = int(p[2:].argmax()) + 2
        name, score, like = model.names[family], p[family], alike[model.family == family].max()
        if score < MIN_PROBABILITY or like < MIN_LIKENESS:
            name, score, like = UNKNOWN, 1 - p[0], alike.max()
            if like < MIN_UNKNOWN_LIKENESS:
                continue
        found.append((int(place[i]), name == UNKNOWN, -float(score * like), int(start[i]), int(end[i]), name, float(score), float(like)))
    taken: dict[int, list[tuple[int, int, str]]] = {}
    for at, _, _, a, b, name, score, like in sorted(found):
        others = taken.setdefault(at, [])
        if all(name != n and (b <= c or d <= a) for c, d, n in others):
            others.append((a, b, name))
            yield int(read.owner[at]), {"line": int(read.line[at]), "licence": name, "score": score, "likeness": like}


def _scanned(model: LicenceModel) -> Callable:
    kind = pa.list_(pa.struct([("line", pa.int32()), ("licence", pa.string()), ("score", pa.float64()), ("likeness", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found: list[list[dict]] = [[] for _ in range(part.n)]
                read = read_paragraphs(part)
                if len(read.owner):
                    for i, notice in _notices(model, read):
                        found[i].append(notice)
                best = [max(f, key=lambda x: (x["licence"] != UNKNOWN, x["score"], -x["line"])) if f else None for f in found]
                columns = [
                    pa.array([b and b["licence"] for b in best], pa.string()),
                    pa.array([b and b["score"] for b in best], pa.float64()),
                    pa.array(found, kind),
                ]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.n), *columns], ["doc_id", "licence", "score", "notices"])

    return run


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the licence notices among the paragraphs (lines) of every document.

    Returns one row per input row: doc_id, licence (of the surest notice; null if there is none), score
    (its calibrated probability) and notices (line from 0, licence, score and likeness of each notice; a
    licence counts once a line).
    The classifier's ordinary paragraphs come from at most ``BACKGROUND_ROWS`` documents of at most
    ``BACKGROUND_BYTES`` bytes, taken in the order of a hash.  A null or empty text has no notices.  Rows
    without an id and repeated rows are scanned like any other.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    some = texts.where((F.octet_length("text") <= BACKGROUND_BYTES) & (F.trim("text") != ""))
    some = some.orderBy(F.xxhash64("doc_id", "text"), "text").limit(BACKGROUND_ROWS)
    model = fit_licence_model([r["text"] for r in some.collect()])
    return texts.mapInArrow(
        _scanned(model),
        "doc_id long, licence string, score double, notices array<struct<line:int,licence:string,score:double,likeness:double>>",
    )
