"""Probabilities of words by logistic mixing of bit predictors.

A word is predicted bit by bit.  Each predictor looks at another context, the
last one to six bytes of the word, and keeps in a hashed table how often a 0 and a 1 followed.  Their log odds are mixed with weights that a
gate selects by how many of the contexts are known.  A last table refines the
mixed probability by what really happened at that probability.  The weights and
that table are learned from all counted words, each predicted from the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

#: Bytes that each predictor looks back on, within the word.
REACH = (1, 2, 3, 4, 6)
SLOT_BITS = 20
#: Steps of the refining table, over log odds from -LIMIT to LIMIT.
STEPS, LIMIT = 33, 8.0
MIX = np.uint64(0x9E3779B97F4A7C15)


def bits(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits of all bytes: the predictors' slots and the bits themselves.

    Every word ends with a space.
    """
    text = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    lengths = np.array([len(w) + 1 for w in words])
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = np.arange(len(text)) - starts
    before = {back: np.where(at >= back, np.concatenate([np.zeros(min(back, len(text)), np.uint64), text[:-back]]) + np.uint64(1), np.uint64(0)) for back in range(1, max(REACH) + 1)}
    contexts = np.empty((len(REACH), len(text)), np.uint64)
    for context, reach in zip(contexts, REACH):
        context[:] = reach
        for back in range(1, reach + 1):
            context += before[back]
            context *= MIX
            context ^= context >> np.uint64(31)
    for bit in range(8):
        known = (text >> np.uint64(8 - bit)) | np.uint64(1 << bit)
        slots = contexts ^ (known * np.uint64(0xBF58476D1CE4E5B9))
        slots *= MIX
        slots >>= np.uint64(64 - SLOT_BITS)
        yield slots.view(np.int64), ((text >> np.uint64(7 - bit)) & np.uint64(1)).view(np.int64)


def count_bits(words: list[bytes], table: np.ndarray) -> None:
    """Add the words' bits to ``table`` (predictor, bit, slot)."""
    for slots, ones in bits(words):
        for own, seen in zip(slots, table.reshape(len(REACH), -1)):
            np.add.at(seen, own + (ones << SLOT_BITS), 1)


def empty_table() -> np.ndarray:
    return np.zeros((len(REACH), 2, 1 << SLOT_BITS), np.int64)


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log odds of a 1 after such counts; NaN where nothing was seen."""
    odds = np.clip(np.log((np.maximum(ones, 0) + 0.05) / (np.maximum(zeros, 0) + 0.05)), -LIMIT, LIMIT)
    return np.where(zeros + ones > 0, odds, np.nan).astype(np.float32)


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _step(log_odds: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(log_odds, -LIMIT, LIMIT) + LIMIT) * ((STEPS - 1) / (2 * LIMIT))).astype(np.int64)


def _mixed(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gate of each bit and its mixed log odds; unknown ``inputs`` (NaN) become 0."""
    known = inputs == inputs
    gate = known.sum(0)
    inputs[~known] = 0
    return gate, sum(own.take(gate) * one for own, one in zip(weights.T.astype(np.float32), inputs))


def others(table: np.ndarray) -> np.ndarray:
    """The log odds that each bit of a counted word had from all other words, by predictor, bit and slot."""
    zeros, ones = table[:, 0], table[:, 1]
    return np.stack([_log_odds(zeros - 1, ones), _log_odds(zeros, ones - 1)], 1)


@dataclass
class Mixer:
    """Weights by gate and predictor, and what happened by gate and step: (zeros, ones)."""

    weights: np.ndarray = field(default_factory=lambda: np.full((len(REACH) + 1, len(REACH)), 0.3))
    happened: np.ndarray = field(default_factory=lambda: np.zeros((len(REACH) + 1, STEPS, 2)))

    def learn(self, words: list[bytes], odds: np.ndarray, rate: float = 0.02) -> None:
        """Learn from counted words, each predicted from the ``others``."""
        gates = len(self.weights)
        for slots, ones in bits(words):
            at = slots + (ones << SLOT_BITS)
            inputs = np.array([own.take(s) for own, s in zip(odds.reshape(len(REACH), -1), at)])
            gate, mixed = _mixed(self.weights, inputs)
            self.happened += np.bincount((gate * STEPS + _step(mixed)) * 2 + ones, minlength=self.happened.size).reshape(self.happened.shape)
            error = ones - _chance(mixed)
            share = np.maximum(np.bincount(gate, minlength=gates), 1)
            for i, own in enumerate(inputs):
                self.weights[:, i] += rate * np.bincount(gate, error * own, gates) / share


class WordModel:
    """A learned model, ready to score words; its size is fixed."""

    def __init__(self, table: np.ndarray, mixer: Mixer) -> None:
        self.inputs = _log_odds(table[:, 0], table[:, 1])
        self.weights = mixer.weights
        middle = _chance(np.linspace(-LIMIT, LIMIT, STEPS))
        prior = np.stack([1 - middle, middle], -1) * 20
        seen = mixer.happened + prior
        self.refined = seen[..., 1] / seen.sum(-1)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """The decimal logarithm of each word's probability; an empty word stands for the text's end."""
        total = 0.0
        for slots, ones in bits(words):
            gate, mixed = _mixed(self.weights, np.array([own.take(s) for own, s in zip(self.inputs, slots)]))
            chance = (_chance(np.clip(mixed, -12, 12)) + self.refined[gate, _step(mixed)]) / 2
            total = total + np.log10(np.where(ones == 1, chance, 1 - chance))
        ends = np.cumsum([len(w) + 1 for w in words])
        return np.diff(np.concatenate(([0.0], np.cumsum(total)[ends - 1])))
