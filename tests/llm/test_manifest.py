"""The manifest and its proofs against trees built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from tidemark.llm import manifest

SCHEMA = "id long, tree string, leaf string, presented string, at long, block string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def way_up(tree: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    steps = []
    for nodes in tree[:-1]:
        run = at // 8 * 8
        steps.append((nodes[run:at], nodes[at + 1 : run + 8]))
        at //= 8
    return steps


def plain_proofs(rows: list[tuple]) -> dict[tuple, tuple]:
    """What each row with an id should give, by (id, tree, leaf)."""
    groups: dict = defaultdict(dict)
    for id_, tree, leaf, *_ in rows:
        if id_ is not None:
            groups[tree][id_] = min(leaf, groups[tree].get(id_, leaf))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([leaf for _, leaf in sorted(groups[name].items())]) for name in names}
    over = levels([trees[name][-1][0] for name in names])
    want = {}
    for id_, tree, leaf, presented, *_ in rows:
        if id_ is None:
            continue
        steps = way_up(trees[tree], sorted(groups[tree]).index(id_)) + way_up(over, names.index(tree))
        folded = presented
        for left, right in steps:
            folded = digest(*left, folded, *right)
        root = over[-1][0]
        want[id_, leaf] = (trees[tree][-1][0], root, digest(*[x for step in steps for side in step for x in side]), folded, folded == root)
    return want


def check(spark, rows: list[tuple]) -> None:
    got = manifest.prove_rows(spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {(r["id"], r["leaf"]): tuple(r)[2:] for r in got if r["id"] is not None} == plain_proofs(rows)
    assert all(tuple(r)[2:] == (None, None, None, None, False) for r in got if r["id"] is None)


def leaf(name: object) -> str:
    return digest(str(name))


def test_sparse_and_negative_ids_in_several_trees(spark):
    ids = [i * i * i * 1_000_003 - 2**62 for i in range(1100)] + [2**63 - 1, -(2**63), -1, 0, 63, 64]
    rows = [(i, "one" if n % 3 else "two", leaf(i), leaf(i if n % 5 else -i)) for n, i in enumerate(ids)]
    check(spark, [*rows, (5, None, leaf("lone"), leaf("lone")), (5, "", leaf("empty name"), leaf("empty name"))])


@pytest.mark.parametrize("n", [1, 8, 9, 512, 513])
def test_trees_of_any_size(spark, n):
    check(spark, [(i, "x", leaf(i), leaf(i)) for i in range(n)])


def test_repeated_and_missing_ids(spark):
    rows = [(1, "x", leaf("a"), leaf("a"))] * 3 + [(1, "x", leaf("b"), leaf("b")), (2, "x", leaf("c"), leaf("c")), (None, "x", leaf("d"), leaf("d"))]
    check(spark, rows)


def test_empty_table(spark):
    assert manifest.prove_rows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_row_digest_keeps_values_apart(spark):
    rows = spark.createDataFrame([(1, "ab", None), (1, "a", "b"), (None, "é", "")], "n int, a string, b string")
    got = [r[0] for r in rows.select(manifest.row_digest([rows.n, rows.a, rows.b])).collect()]
    assert got == [leaf("1:12:ab-"), leaf("1:11:a1:b"), leaf("-2:é0:")]
