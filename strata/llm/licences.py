"""Licence statements in documents, found by a trained paragraph classifier.

A paragraph reaches up to the next blank line, so notices may be wrapped over several lines or
stand in a comment. A logistic regression over hashed words and word pairs gives every window of a
paragraph, and every short line, a probability for each licence and for ``unknown``. It is trained on known names in
common phrases, and, as unknown, on ordinary lines, on texts that only mention a licence, and on
licences with invented names. Phrases kept out of training set the temperature that calibrates it. A
prediction only counts when no other licence has wording that agrees better with the window.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.documents import read_documents
from strata.llm.words import mix, slices, word_hashes

BUCKETS = 1 << 14
#: Ordinary lines in the training set at most.
ORDINARY = 3000
#: Words that are classified together, and the distance between windows.
WINDOW, STEP = 40, 10
SURE = 0.8
#: Share of a known statement's word pairs (or of the window's, if it has fewer) that both must have.
AGREE = 0.6

#: Names under which texts refer to a licence.
NAMES = {
    "MIT": ["MIT License", "MIT", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache-2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPL-2.0", "GPLv2",
                "GNU GPL version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPL-3.0", "GPLv3",
                "GNU GPL version 3", "GNU GPL v3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPL-2.1",
                 "LGPLv2.1", "GNU LGPL version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPL-3.0",
                 "LGPLv3", "GNU LGPL version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPL-3.0",
                 "AGPLv3", "GNU AGPL version 3"],
    "BSD": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause", "BSD-2-Clause", "New BSD License", "BSD License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL-2.0", "Mozilla Public License, version 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0", "EPL-2.0", "Eclipse Public License, version 2.0"],
    "ISC": ["ISC License", "ISC"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"],
    "Unlicense": ["Unlicense", "The Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0-1.0", "Creative Commons Zero 1.0"],
    "CC-BY": ["CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License", "CC BY 3.0"],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 3.0"],
    "CC-BY-NC": ["CC BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License",
                 "CC BY-NC 3.0"],
}
FAMILIES = ["unknown", *NAMES]
#: Standard notices that state a licence in other words.
NOTICES = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
} | {name: ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{kind}General Public License as published by the Free Software Foundation, either version {version} of the License, "
            "or (at your option) any later version."]
     for name, kind, version in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
                                 ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))}
#: Phrases that state a licence; those in HELD only serve to calibrate.
PHRASES = ["Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
           "This project is licensed under the terms of the {}.", "SPDX-License-Identifier: {}", "License: {}",
           "The code is distributed under the {} or any later version.", "Available under the {}; see the LICENSE file."]
HELD = ["This package is made available under the {}.", "All files here are covered by the {}, or later.",
        "You may copy this text under the terms of the {}."]
#: Phrases that mention a licence without stating one.
MENTIONS = ["The {} is shorter than most others.", "We compared the {} with its predecessors.", "Who wrote the {}, and when?",
            "An article about the history of the {}.", "Projects often move away from the {}."]
OTHER_USES = ["The licence of the bar was renewed.", "A driving license is required.", "Permission to enter was granted by the owner.",
              "Ask our sales team about license fees.", "He lost his fishing license, version of events disputed.",
              "All rights reserved. No license is granted.", "The general public is welcome.", "Apache helicopters landed at the base."]

_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: A blank line, or one that has only the marks of a comment.
_BLANK = re.compile(rb"\n[ \t\r*#/;%-]*(?=\n)")


def _features(paragraphs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, hashes of each word with the one before it, and the paragraphs' offsets."""
    words, offsets = word_hashes(pa.array([p.translate(_PLAIN) for p in paragraphs], pa.large_binary()))
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])[:len(words)]
    return words, mix(before * np.uint64(3) + words), offsets


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int32)


def _vector(text: str) -> Vectors:
    words, pairs, _ = _features([text.encode()])
    used, counts = np.unique(_buckets(np.concatenate([words, pairs[1:]])), return_counts=True)
    return Vectors.sparse(BUCKETS, used.tolist(), counts.astype(float).tolist())


def examples(ordinary: list[str], phrases: list[str], chance: random.Random) -> list[tuple[int, str]]:
    """Labelled texts: every name in every phrase, alone and amid ordinary words, and as many unknown ones."""
    filler = " ".join(ordinary).split() or ["text"]

    def amid(text: str) -> str:
        start, before, after = chance.randrange(len(filler)), chance.randrange(16), chance.randrange(16)
        return " ".join([*filler[start:start + before], text, *filler[start + before:start + before + after]])

    rows = [(0, text) for text in [*ordinary, *OTHER_USES, ""]]
    for label, (family, names) in enumerate(NAMES.items(), start=1):
        stated = [p.format(name) for name in names for p in phrases] + NOTICES.get(family, []) * len(phrases)
        rows += [(label, text) for text in stated] + [(label, amid(text)) for text in stated]
        rows += [(0, amid(p.format(name))) for name in names for p in MENTIONS]
    for phrase in phrases:
        for version in ("", " 1.0", " 2.0", ", version 2", ", version 3", " v4"):
            for kind in ("License", "Public License", "Commercial License", "General Terms"):
                name = " ".join(chance.choices(filler, k=1 + chance.randrange(2))).title()
                rows.append((0, amid(phrase.format(f"{name} {kind}{version}"))))
    return rows


def train(ordinary: list[str], spark: SparkSession, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights (BUCKETS by family) and intercepts, scaled by the temperature that held-out phrases ask for."""
    chance, cut = random.Random(seed), len(ordinary) // 5
    used, held = examples(ordinary[cut:], PHRASES, chance), examples(ordinary[:cut], HELD, chance)
    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())])
    # One partition, as each one sends a whole gradient in every iteration.
    table = spark.createDataFrame([(float(y), _vector(x)) for y, x in used], schema).coalesce(1)
    model = LogisticRegression(regParam=1e-4, maxIter=60, family="multinomial", standardization=False).fit(table)
    weights, bias = model.coefficientMatrix.toArray().T, model.interceptVector.toArray()

    vectors = [_vector(x) for _, x in held]
    scores = np.array([v.values @ weights[v.indices] + bias for v in vectors])
    truth = np.array([y for y, _ in held])
    losses = {}
    for heat in (0.5, 0.7, 1.0, 1.5, 2.0, 3.0):
        scaled = scores / heat
        top = scaled.max(axis=1, keepdims=True)
        losses[heat] = (np.log(np.exp(scaled - top).sum(axis=1)) + top[:, 0] - scaled[np.arange(len(truth)), truth]).mean()
    heat = min(losses, key=losses.get)
    return (weights / heat).astype(np.float32), bias / heat


def _windows(lines: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Paragraph, first word and end of every window; the last one of a paragraph reaches its end.

    ``lines`` has the word offsets of all lines, ``first`` the number of each paragraph's first line. A line
    that is shorter than a window is one too, so that its neighbours can't hide what it says.
    """
    offsets, length = lines[first], np.diff(lines)
    counts = np.diff(offsets)
    per = np.where(counts > 0, 1 + -(-np.maximum(counts - WINDOW, 0) // STEP), 0)
    paragraph = np.repeat(np.arange(len(counts)), per)
    starts = offsets[:-1][paragraph] + STEP * (np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per))
    short = np.flatnonzero((length > 0) & (length < WINDOW))
    return (np.concatenate([paragraph, np.searchsorted(first, short, side="right") - 1]),
            np.concatenate([starts, lines[short]]),
            np.concatenate([np.minimum(starts + WINDOW, offsets[1:][paragraph]), lines[short + 1]]))


def _classifier(weights: np.ndarray, bias: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    known = [(label, set(_features([text.encode()])[1][1:].tolist())) for label, (family, names) in enumerate(NAMES.items(), start=1)
             for text in [p.format(name) for name in names for p in PHRASES] + NOTICES.get(family, [])]
    # No licence can gain more on ``unknown`` in a window than the sum of each word's best gain.
    gain = (weights[:, 1:] - weights[:, :1]).max(axis=1).astype(np.float64)
    least = np.log(SURE / (1 - SURE)) - np.log(len(FAMILIES) - 1) - (bias[1:] - bias[0]).max()

    def agreement(own: set[int]) -> np.ndarray:
        best = np.zeros(len(FAMILIES))
        for label, pairs in known:
            best[label] = max(best[label], len(own & pairs) / max(1, min(len(own), len(pairs))))
        return best

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                split = [_BLANK.split((text or "").encode()) for text in part.column("text").to_pylist()]
                owner = np.repeat(np.arange(len(split)), [len(x) for x in split])
                place = np.concatenate([np.arange(len(x)) for x in split])
                lines = [p.split(b"\n") for x in split for p in x]
                words, pairs, offsets = _features([line for x in lines for line in x])
                paragraph, starts, ends = _windows(offsets, np.cumsum([0, *map(len, lines)]))
                single, double = (np.concatenate([[0], np.cumsum(gain[_buckets(x)])]) for x in (words, pairs))
                most = single[ends] - single[starts] + double[ends] - double[starts + 1]
                likely = []
                for at in np.flatnonzero(most >= least).tolist():
                    start, end = starts[at], ends[at]
                    used = _buckets(np.concatenate([words[start:end], pairs[start + 1:end]]))
                    scores = weights[used].sum(axis=0) + bias
                    odds = np.exp(scores - scores.max())
                    label, sure = int(odds.argmax()), float(odds.max() / odds.sum())
                    if label == 0 or sure < SURE:
                        continue
                    agree = agreement(set(pairs[start + 1:end].tolist()))
                    if agree[label] >= AGREE and agree[label] == agree.max():
                        likely.append((float(agree[label]), sure, label, int(start), int(end), int(paragraph[at])))
                found: dict[tuple[int, int], tuple[float, float]] = {}
                taken: dict[int, list[tuple[int, int, int]]] = {}
                # Where windows overlap, the one that agrees best says which licence it is.
                for agreed, sure, label, start, end, at in sorted(likely, reverse=True):
                    spans = taken.setdefault(at, [])
                    if all(label == other or end <= a or b <= start for other, a, b in spans):
                        spans.append((label, start, end))
                        found.setdefault((at, label), (sure, agreed))
                if found:
                    rows = [at for at, _ in found]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key").take(pa.array(owner[rows])), pa.array(place[rows]),
                         pa.array([FAMILIES[label] for _, label in found]), pa.array([x for x, _ in found.values()]),
                         pa.array([x for _, x in found.values()])],
                        ["key", "paragraph", "family", "probability", "agreement"])
    return classify


def licence_statements(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the paragraphs that state a licence.

    Returns ``key``, ``paragraph`` (its number from 0; blank lines part them), ``family``, ``probability``
    and ``agreement`` (with the closest known statement): one row per paragraph and licence found in it. Every
    window of every text is scored; only training uses a sample: ORDINARY lines that name none of the
    known licences, drawn by a hash over the whole table. Null and empty texts have no statements; repeated
    rows give repeated results. Other columns are not read.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    named = "|".join(rf"\Q{name}\E" for names in [*NAMES.values(), *NOTICES.values()] for name in names)
    lines = rows.select("key", F.explode(F.split("text", "\n")).alias("line")).where(F.length("line") > 20)
    drawn = lines.orderBy(F.xxhash64("key", "line"), "line").limit(2 * ORDINARY).where(~F.col("line").rlike(f"(?i)\\b(?:{named})\\b"))
    ordinary = [r["line"][:2000] for r in drawn.limit(ORDINARY).collect()]
    kind = documents.schema[key].dataType.simpleString()
    return rows.mapInArrow(_classifier(*train(ordinary, documents.sparkSession)),
                           f"key {kind}, paragraph long, family string, probability double, agreement double"
                           ).withColumnRenamed("key", key)


def scan_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence statements of the whole ``documents`` table."""
    return licence_statements(read_documents(spark, sf_dir))
