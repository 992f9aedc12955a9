"""Repeated passages against a brute-force search, and suffix arrays against plain sorting."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import substrings
from tidemark.llm.suffixes import suffix_order

SCHEMA = "doc_id long, text string, doc string, starts int"


def brute_force(texts: list[str | None], length: int) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def odd_texts() -> list[str | None]:
    rng = random.Random(7)

    def prose(n: int) -> str:
        return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(n))

    shared, other = prose(60), prose(90)
    texts = [None, "", "x", prose(50), shared, shared[:-3], "é" + shared + prose(30), prose(40) + shared[20:] + prose(5)]
    texts += [prose(20) + other + prose(8) + other[7:] for _ in range(6)]
    texts += ["a" * 700, "ab" * 300, texts[6], texts[6], prose(2000), prose(3) + other[100:310], prose(3) + other[100:299]]
    return texts


@pytest.mark.parametrize("most_stretches", [2000, 2])
def test_report_matches_brute_force(spark, monkeypatch, most_stretches):
    monkeypatch.setattr(substrings, "BLOCK_STRETCHES", most_stretches)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: tuple(r)[1:] for r in substrings.repeat_report(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 200)


def test_crowded_passage_matches_brute_force(spark, monkeypatch):
    """One passage in many texts, cut at different places and followed by different words."""
    monkeypatch.setattr(substrings, "BLOCK_STRETCHES", 5)
    rng = random.Random(3)

    def word() -> str:
        return "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))

    passage = " ".join(word() for _ in range(120))
    texts = [f"{word()} {word()} {passage[rng.randint(0, 60):rng.randint(250, len(passage))]} {word()} {word()} {word()}" for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: tuple(r)[1:] for r in substrings.repeat_report(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 200)


def test_cut_keeps_rows_and_columns(spark):
    passage = "one two three four five six seven eight nine ten " * 6
    rows = [(1, f"start {passage}", "x", 1), (2, f"{passage} end", None, None), (None, None, "y", 2), (3, "short", "z", 3)]
    out = substrings.cut_repeats(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "doc", "starts"]
    texts = {r["doc_id"]: r["text"] for r in out.collect()}
    assert len(texts) == 4 and texts[3] == "short" and texts[None] is None
    assert texts[1].strip() == "start" and texts[2].strip() == "end"


def test_empty_table(spark):
    assert substrings.repeat_report(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_order(letters):
    text = np.random.default_rng(letters).integers(0, letters, 300).astype(np.uint8)
    raw = text.tobytes()
    assert suffix_order(text, 301).tolist() == sorted(range(300), key=lambda i: raw[i:])
