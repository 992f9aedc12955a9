"""Periodic runs against a search of every period, and what becomes of odd rows."""

from __future__ import annotations

import random
from itertools import groupby

from tidemark.llm import periods

SCHEMA = "doc_id long, text string, row long, summary string"


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by comparing all words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        for same, part in groupby(words[i] == words[i + period] for i in range(len(words) - period)):
            n = len(list(part))
            if same and n + period >= max(6, 4 * period):
                found.setdefault((at, n + period), period)
            at += n
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng: random.Random, least: int) -> list[str]:
    words: list[str] = []
    while len(words) < least:
        part = [str(rng.randint(0, rng.choice([0, 1, 3, 99]))) for _ in range(rng.randint(1, rng.choice([2, 5, 40])))]
        n = int(len(part) * rng.choice([1, 1, 2, 4, 5.5, 9]))
        words += [part[i % len(part)] for i in range(n)]
    return words


def test_runs_of_many_texts(spark):
    rng = random.Random(2)
    texts = [looping_words(rng, rng.choice([3, 30, 200, 900])) for _ in range(120)]
    texts.append(["same"] * 30_000)
    texts.append([str(i % 700) for i in range(9_000)])
    rows = [(i, "\n ".join(words), 7, "x") for i, words in enumerate(texts)]
    summary = periods.summarize_runs(spark.createDataFrame(rows, SCHEMA), lambda words, runs: (str(runs),), "runs string")
    got = {r["doc_id"]: r["runs"] for r in summary.collect()}
    want = [plain_runs(words) for words in texts[:-2]] + [[(0, 30_000, 1)], [(0, 9_000, 700)]]
    assert got == {i: str(runs) for i, runs in enumerate(want)}


def test_collapsed_texts_keep_one_period(spark):
    texts = [(1, "go " + "on and " * 9 + "stop"), (1, "go " + "on and " * 9 + "stop"), (2, None), (None, "é\tb"), (3, ""), (4, "a a a a a")]
    rows = periods.collapse_runs(spark.createDataFrame([(*t, 7, "x") for t in texts], SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in rows) == [(0, "é b"), (1, "go on and stop"), (1, "go on and stop"), (2, ""), (3, ""), (4, "a a a a a")]


def test_report_picks_the_most_repeated_run(spark):
    text = " ".join(["a"] * 6 + ["b"] + ["c", "d"] * 8)
    rows = periods.run_report(spark.createDataFrame([(1, text, 7, "x"), (2, "one two", 7, "x")], SCHEMA)).collect()
    got = {r["doc_id"]: tuple(r)[1:6] for r in rows}
    assert got == {1: (2, 7, 16, 2, 8000), 2: (0, None, None, None, None)}


def test_empty_table(spark):
    assert periods.run_report(spark.createDataFrame([], SCHEMA)).count() == 0
