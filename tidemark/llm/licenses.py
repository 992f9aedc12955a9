"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression on hashed words and word pairs tells the licence families
and ordinary text apart.  It is trained on variations of each family's usual
notices and on paragraphs of the corpus.  A paragraph counts as a notice only if
its probability passes a limit calibrated on ordinary paragraphs, and if it also
has most of the words of one of the family's notices.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The usual short notices of each licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org",
        "This project is released under the Apache 2.0 license.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "This software is available under the terms of the MIT license.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GPL v2 or later.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Content is available under CC BY-SA 4.0.",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "Content is available under CC BY-NC-SA 4.0.",
    ],
    "public-domain": [
        "This work is dedicated to the public domain under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
    ],
}
FAMILIES = [*NOTICES, "unknown"]
WORD = re.compile(r"[^\W_]+")
FEATURES = 1 << 15
#: Words classified at once; a longer paragraph is read in windows that overlap by half.
WINDOW = 40
#: Ordinary paragraphs used for training and calibration.
SAMPLE = 12_000


@lru_cache(200_000)
def _code(word: str) -> int:
    return zlib.crc32(word.encode()) % FEATURES


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and of each word with the one before it."""
    one = np.array([_code(word) for word in words], np.int64)
    return one, (one[:-1] * 31 + one[1:]) % FEATURES


def windows(text: str) -> list[list[str]]:
    words = WORD.findall(text.lower())
    return [words[at : at + WINDOW] for at in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2)]


def likeness(words: list[str], family: str) -> float:
    """The largest share of a notice's words and word pairs that ``words`` has, over the family's notices."""
    own = set(words) | set(zip(words, words[1:]))
    best = 0.0
    for notice in NOTICES[family]:
        of_notice = WORD.findall(notice.lower())
        wanted = set(of_notice) | set(zip(of_notice, of_notice[1:]))
        best = max(best, len(own & wanted) / len(wanted))
    return best


@dataclass
class LicenseClassifier:
    weights: np.ndarray  # feature, family
    least: float  # the probability that a notice must reach

    def chances(self, words: list[str]) -> np.ndarray:
        """The families' probabilities (window, family) in each of the words' ``windows``."""
        one, two = features(words)
        by_word = self.weights[one]
        by_word[1:] += self.weights[two]
        sums = np.concatenate((np.zeros((1, len(FAMILIES))), np.cumsum(by_word, 0)))
        starts = np.arange(0, max(1, len(words) - WINDOW // 2), WINDOW // 2)
        ends = np.minimum(starts + WINDOW, len(words))
        score = (sums[ends] - sums[starts]) / np.sqrt(np.maximum(1, 2 * (ends - starts) - 1))[:, None]
        chance = np.exp(score - score.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)

    def find(self, text: str | None) -> tuple[str | None, float, float]:
        """The likeliest family in a paragraph, its probability and likeness; no family for ordinary text."""
        words, best = WORD.findall((text or "").lower()), (None, 0.0, 0.0)
        if not words:
            return best
        chances = self.chances(words)[:, :-1]
        for window in np.flatnonzero(chances.max(1) >= self.least).tolist():
            family, chance = FAMILIES[int(chances[window].argmax())], float(chances[window].max())
            at = window * WINDOW // 2
            if chance > best[1] and (like := likeness(words[at : at + WINDOW], family)) >= 0.6:
                best = (family, chance, like)
        return best


def train(ordinary: list[str], seed: int = 0, rounds: int = 4) -> LicenseClassifier:
    """Fit to variations of the notices and two thirds of the ordinary paragraphs; the rest sets the limit."""
    rng = random.Random(seed)
    some = [w for text in ordinary if (w := windows(text)[0]) and max(likeness(w, f) for f in NOTICES) < 0.5]
    examples = [(np.concatenate(features(words)), len(FAMILIES) - 1) for i, words in enumerate(some) if i % 3]
    for label, notices in enumerate(NOTICES.values()):
        for notice in notices:
            for _ in range(120):
                words = [w for w in WORD.findall(notice.lower()) if rng.random() > 0.08]
                around = rng.choice(some) if some else []
                cut = rng.randint(0, min(len(around), 12))
                examples.append((np.concatenate(features(around[:cut] + words + around[cut : cut + rng.randint(0, 8)])), label))
    weights = np.zeros((FEATURES, len(FAMILIES)))
    model = LicenseClassifier(weights, 0.0)
    for turn in range(rounds):
        rng.shuffle(examples)
        for found, label in examples:
            score = weights[found].sum(0) / np.sqrt(max(1, len(found)))
            chance = np.exp(score - score.max())
            chance /= chance.sum()
            chance[label] -= 1
            np.subtract.at(weights, found, chance / (np.sqrt(max(1, len(found))) * (1 + turn)))
    held = [model.chances(words)[:, :-1].max() for i, words in enumerate(some) if i % 3 == 0]
    model.least = min(0.9, max(0.5, 1.1 * max(held, default=0.0)))
    return model


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence notices in ``docs`` (``doc_id, text``), one row for each paragraph that is one.

    Returns ``doc_id, paragraph, family, probability, likeness, notice``.
    Paragraphs are lines.  NULL and empty texts give no rows; repeated rows
    repeat theirs.  The classifier is trained on ``SAMPLE`` paragraphs of the
    corpus, chosen by hash.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "notice")).where("notice != ''")
    chosen = docs.select(F.substring_index("text", "\n", 1).alias("line")).where("line != ''").distinct().orderBy(F.xxhash64("line")).limit(SAMPLE)
    model = train([row["line"] for row in chosen.collect()])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.find(text) for text in batch["notice"].to_pylist()]
            family, chance, like = (pa.array(c, t) for c, t in zip(zip(*found) if found else ([],) * 3, (pa.string(), pa.float64(), pa.float64())))
            rows = pa.RecordBatch.from_arrays([*batch.columns, family, chance, like], names=[*batch.schema.names, "family", "probability", "likeness"])
            yield rows.filter(family.is_valid())

    found = lines.mapInArrow(classify, "doc_id long, paragraph int, notice string, family string, probability double, likeness double")
    return found.select("doc_id", "paragraph", "family", "probability", "likeness", "notice")
