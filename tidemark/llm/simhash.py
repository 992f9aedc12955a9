"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint sums up a text's word shingles in 64 bits, and texts that share
most shingles differ in few bits.  Fingerprints within ``distance`` bits are
linked, and the groups are the connected components of the links.

Two fingerprints that differ in at most ``distance`` bits agree on all but
``distance`` of eight bytes.  A shard therefore holds the distinct fingerprints
that agree on a chosen set of bytes, and for every linked pair there is a shard
with both.  With ``distance = 2`` a shard has at most 65,536 members.  Each
shard's BK-tree is sent to the task that holds the shard's queries, so no tree
of the whole corpus exists anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored

SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text; 0 for a text without words.

    Words are runs of bytes other than ASCII white space, with A-Z lowered.  A
    bit is set when it is set in over half of the shingles' XXH64 values.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends))[: len(words) - size + 1]
    ends = ends[size - 1 :] - 1
    set_bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


class BKTree:
    """Integers by Hamming distance: a node's child at edge ``d`` differs from it in ``d`` bits."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        at, new = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while new:
            edge = (value ^ self.values[at]).bit_count()
            following = self.children[at].get(edge)
            if following is None:
                self.children[at][edge] = new
                return
            at = following

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of the stored values that differ from ``value`` in at most ``radius`` bits."""
        found, todo = [], [0] if self.values else []
        while todo:
            at = todo.pop()
            apart = (value ^ self.values[at]).bit_count()
            if apart <= radius:
                found.append(at)
            todo += [child for edge, child in self.children[at].items() if abs(edge - apart) <= radius]
        return found


def shard_links(members: list[tuple[int, int]], radius: int) -> list[tuple[int, int]]:
    """Links from each member of a shard to the smallest document id that it can reach there.

    ``members`` are (fingerprint, document id) pairs.  A group of m members
    gives m - 1 links, not one for each pair, and few passes are left to find the groups.
    """
    tree, parent = BKTree(), list(range(len(members)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, (value, _) in enumerate(members):
        for j in tree.within(value, radius):
            parent[root(j)] = root(i)
        tree.add(value)
    least: dict[int, int] = {}
    for i, (_, doc_id) in enumerate(members):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return [(doc_id, least[root(i)]) for i, (_, doc_id) in enumerate(members) if doc_id != least[root(i)]]


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a, b`` between the ids of distinct fingerprints (``fingerprint, id``)."""
    kept = [~sum(0xFF << 8 * i for i in left) & (1 << 64) - 1 for left in combinations(range(8), distance)]
    signed = [int(np.uint64(mask).view(np.int64)) for mask in kept]
    keys = F.array(
        *[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]
    )
    shards = (
        prints.select(F.explode(keys).alias("shard"), F.struct("fingerprint", "id").alias("member"))
        .groupBy("shard").agg(F.collect_list("member").alias("members"))
        .where(F.size("members") > 1).select("members")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for members in batch.column(0):
                inner = members.values
                values = inner.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64).tolist()
                links += shard_links(list(zip(values, inner.field("id").to_pylist())), distance)
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return shards.mapInArrow(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, fingerprint, component_id``: the fingerprint as a signed
    integer and the smallest ``doc_id`` that can be reached over links, the row
    itself included.  NULL and empty texts have the fingerprint 0 and are
    grouped like any other.  Repeated rows stay repeated.  A row without an id
    gets the group of its fingerprint, which is NULL if no row with an id has a
    linked one.
    """
    prints = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fingerprint")))
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = connected_components(fingerprint_links(distinct, distance))
    by_print = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(by_print, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with only the document of smallest id from each near-duplicate group.

    Of rows that repeat an id one stays.  Rows without an id stay, because no
    id can say which of them to keep.
    """
    groups = near_duplicate_groups(docs, shingle, distance)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)
