"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
Both hold common words; the toxic one also holds the words that toxic documents
use far more often.  A text is cut into short overlapping windows, and each
window is compressed with either dictionary.  The bytes that the toxic
dictionary saves are turned into log odds by a table calibrated on labelled
documents that trained neither dictionary.  A document's score is a logistic
function of its windows' log odds.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW, STRIDE = 64, 48
#: Saved bytes are counted from -SPAN to SPAN.
SPAN = 24
COMMON_WORDS, TOXIC_WORDS = 1000, 400
#: A telling word is in this share of the toxic documents at least.
COMMON_SHARE = 0.01
#: How many words may pass for telling by chance, over all words tried.
CHANCE_WORDS = 0.1
#: Bytes of a word's start that are learned as telling, so that its inflections count together.
STEM = 7
#: What is left of the weight of a toxic text with each telling word found in it.
KEPT_WEIGHT = 0.9
#: Longer texts, in bytes, teach nothing, so that the learned sample fits the driver.
LONGEST_LEARNED = 100_000
PUNCTUATION = b".,;:!?|\"'()[]{}<>*#$%&-_"


def windows(text: bytes | None) -> Iterator[bytes]:
    """Overlapping windows over the whole text, in lower case with single spaces."""
    plain = b" %b " % b" ".join((text or b"").lower().split())
    return (plain[at : at + WINDOW] for at in range(0, max(1, len(plain) - (WINDOW - STRIDE)), STRIDE))


def _compressor(content: bytes) -> Callable[[bytes], bytes]:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, window_log=15, hash_log=15, chain_log=15, search_log=5, min_match=6, target_length=64,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress


@dataclass
class ToxicityModel:
    """Two dictionaries and what calibrates them; small enough to send to every task."""

    ordinary: bytes
    toxic: bytes
    log_odds: np.ndarray
    weights: tuple[float, float, float] = (0.0, 1.0, 0.0)

    def saved(self, texts: list[bytes | None]) -> Iterator[np.ndarray]:
        """How often each number of bytes was saved in a text's windows."""
        ordinary, toxic = _compressor(self.ordinary), _compressor(self.toxic)
        for text in texts:
            counts = [0] * (2 * SPAN + 1)
            for window in windows(text):
                counts[min(SPAN, max(-SPAN, len(ordinary(window)) - len(toxic(window)))) + SPAN] += 1
            yield np.array(counts)

    def evidence(self, counts: np.ndarray) -> np.ndarray:
        """A constant, the summed log odds, and their mean, damped to keep outliers small."""
        total = float(counts @ self.log_odds)
        return np.array([1.0, math.copysign(math.log1p(abs(total)), total), total / counts.sum()])

    def scores(self, texts: list[bytes | None]) -> list[float]:
        return [_logistic(float(self.evidence(counts) @ self.weights)) for counts in self.saved(texts)]


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-min(30.0, max(-30.0, x))))


def _plain(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(None, PUNCTUATION).split()


def telling_words(ordinary: list[tuple[bytes, ...]], toxic: list[tuple[bytes, ...]]) -> list[bytes]:
    """The words that mark toxic texts, the strongest first, from each text's distinct words.

    A word counts if chance would hardly split it so unevenly between the two kinds
    of text, given how many words were tried.  Each word taken lowers the weight of
    the texts that have it.  So words that only a group of near copies shares stop
    counting after one or two, while real marks go on turning up in other texts.
    """
    texts_of: dict[bytes, list[int]] = {}
    for i, words in enumerate(toxic):
        for word in words:
            texts_of.setdefault(word, []).append(i)
    others = Counter(word for words in ordinary for word in words if word in texts_of)
    share, least = len(toxic) / (len(toxic) + len(ordinary)), math.log(max(1, len(texts_of)) / CHANCE_WORDS)

    def surprise(n: float, other: int) -> float:
        """The log odds against ``n`` toxic and ``other`` ordinary texts by chance."""
        if n <= share * (n + other):
            return 0.0
        return n * math.log(n / (n + other) / share) + (other * math.log(other / (n + other) / (1 - share)) if other else 0.0)

    weights = np.ones(len(toxic))
    left = {word: np.array(texts) for word, texts in texts_of.items() if len(texts) >= COMMON_SHARE * len(toxic) and surprise(len(texts), others[word]) > least}
    taken: list[bytes] = []
    while left and len(taken) < TOXIC_WORDS:
        strength = {word: surprise(float(weights[texts].sum()), others[word]) for word, texts in left.items()}
        best = max(strength, key=lambda word: (strength[word], word))
        if strength[best] <= least:
            break
        taken.append(best)
        weights[left[best]] *= KEPT_WEIGHT
        left = {word: texts for word, texts in left.items() if word != best and strength[word] > least}
    return taken


def train(texts: list[bytes | None], toxic: list[bool]) -> ToxicityModel:
    """Fit a model: two thirds of the texts train the dictionaries, the rest calibrates.

    With no labelled text of either kind every text gets the score 0.
    """
    if not any(toxic) or all(toxic):
        return ToxicityModel(b" " * 8, b" " * 8, np.zeros(2 * SPAN + 1), (-30.0, 0.0, 0.0))
    known: dict[bytes, bytes] = {}  # one object for each word, however many texts have it

    def distinct(words: Iterable[bytes]) -> tuple[bytes, ...]:
        return tuple(known.setdefault(word, word) for word in set(words))

    used: tuple[list[tuple[bytes, ...]], list[tuple[bytes, ...]]] = ([], [])
    for i, (text, label) in enumerate(zip(texts, toxic)):
        if i % 3:
            used[label].append(distinct(w for w in _plain(text) if len(w) > 3))
    frequent = Counter(word for words in used[0] for word in words)
    common = [w for w, _ in sorted(frequent.items(), key=lambda x: (-x[1], x[0]))[:COMMON_WORDS]]
    telling = telling_words(*([distinct(word[:STEM] for word in words) for words in kind] for kind in used)) if all(used) else []
    shared = b" ".join(reversed(common))
    model = ToxicityModel(b" %b " % shared, b" %b %b " % (b" ".join(reversed(telling)), shared), np.zeros(2 * SPAN + 1))
    held = [i for i in range(len(texts)) if i % 3 == 0]
    # Empty texts are ordinary; some among the others keep very short ones from being rated by chance.
    empty = 1 + len(held) // 10
    counts = np.array(list(model.saved([texts[i] for i in held] + [b""] * empty))).reshape(-1, 2 * SPAN + 1)
    labels = np.array([toxic[i] for i in held] + [False] * empty, float)
    if not 0 < labels.sum() < len(labels):
        return model
    of_toxic, of_ordinary = counts[labels == 1].sum(0) + 0.5, counts[labels == 0].sum(0) + 0.5
    model.log_odds = np.log(of_toxic / of_toxic.sum()) - np.log(of_ordinary / of_ordinary.sum())
    evidence = np.array([model.evidence(c) for c in counts])
    weights = np.zeros(3)
    for _ in range(30):  # Newton's method, with a slight pull to zero
        p = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        slope = evidence.T @ (labels - p) - 0.1 * weights
        curve = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(3)
        weights = weights + np.linalg.solve(curve, slope)
    model.weights = tuple(weights.tolist())
    return model


def choose_documents(labels: DataFrame, per_class: int = 4000) -> DataFrame:
    """At most ``per_class`` documents of each label from ``labels`` (``doc_id, toxic``), by the hash of their id."""
    picked = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)]
    return picked[0].unionByName(picked[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> ToxicityModel:
    """Train on the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic`` 0 or 1) marks.

    At most ``per_class`` documents of each label are used.  They are chosen by their
    ids alone, so no other text is moved.  Rows without a label, and texts of more
    than ``LONGEST_LEARNED`` bytes, are ignored.
    """
    chosen = F.broadcast(choose_documents(labels, per_class))  # two classes of few ids
    short = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= LONGEST_LEARNED)
    some = short.join(chosen, "doc_id").select("doc_id", F.col("text").cast("binary").alias("text"), "toxic").dropDuplicates(["doc_id"])
    rows = sorted((r["doc_id"], bytes(r["text"] or b""), r["toxic"] == 1) for r in some.collect())
    # Every third text calibrates; ids may follow some order, their hashes don't.
    rows.sort(key=lambda row: hashlib.sha256(str(row[0]).encode()).digest())
    return train([text for _, text, _ in rows], [label for _, _, label in rows])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of a text column, from 0 to 1; NULL counts as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()), dtype="float64")

    return score(text.cast("binary"))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` of every row of ``docs``; ``predicted`` is 1 from 0.5 on."""
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows whose score is 0.5 or more."""
    return docs.where(toxicity(F.col("text"), model) < 0.5)
