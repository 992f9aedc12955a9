"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors in half again and again, by their projection on a
random direction.  Vectors close to a split go to both sides, so near pairs are
rarely parted, and a pair is missed only if every tree parts it.  Vectors that
share a leaf are compared exactly.  A large leaf is compared in blocks, so the
work for one task stays bounded however many vectors gather in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored

#: Vectors a leaf should hold, and the most that are compared with one another at once.
LEAF, BLOCK = 800, 1600
#: Vectors that the splits are fitted on; every vector is indexed.
SAMPLE = 20_000


@dataclass(frozen=True)
class Forest:
    """Directions by tree and level, the splits' thresholds by tree and node, and the spill width."""

    directions: np.ndarray
    thresholds: np.ndarray
    spill: float

    @staticmethod
    def fit(sample: np.ndarray, total: int, threshold: float, trees: int, seed: int = 0) -> Forest:
        """Split at medians of the unit vectors in ``sample``, deep enough for ``total`` vectors."""
        wanted = np.log2(max(1, total) / LEAF)
        depth = int(np.clip(np.ceil(wanted), 0, np.log2(max(20, len(sample)) / 20)))
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(trees, depth, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        thresholds = np.zeros((trees, 2**depth))
        for tree in range(trees):
            node = np.ones(len(sample), np.int64)
            for level in range(depth):
                along = sample @ directions[tree, level]
                for n in range(2**level, 2 ** (level + 1)):
                    if (inside := node == n).any():
                        thresholds[tree, n] = np.median(along[inside])
                node = 2 * node + (along >= thresholds[tree, node])
        # Half of how far apart the projections of a pair at the threshold usually are.
        return Forest(directions, thresholds, float(np.sqrt((2 - 2 * threshold) / max(1, sample.shape[1])) / 2))

    def leaves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each vector the ascending ids of its leaves in all trees."""
        rows, ids = [], []
        trees, depth = self.directions.shape[:2]
        for tree in range(trees):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level in range(depth):
                above = (vectors @ self.directions[tree, level])[row] - self.thresholds[tree, node]
                low, high = above < self.spill, above >= -self.spill
                row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low], 2 * node[high] + 1])
            rows.append(row)
            ids.append(node + tree * 2 ** (depth + 1))
        row, leaf = np.concatenate(rows), np.concatenate(ids)
        order = np.lexsort((leaf, row))
        return np.split(leaf[order], np.searchsorted(row[order], np.arange(1, len(vectors))))


def unit_vectors(vectors: list[list[float]], dimension: int) -> np.ndarray:
    """The vectors in double precision and of length one; invalid ones are zero."""
    out = np.zeros((len(vectors), dimension))
    for i, vector in enumerate(vectors):
        if vector is not None and len(vector) == dimension and None not in vector:
            out[i] = vector
    largest = np.abs(out).max(1, initial=0.0, keepdims=True)
    valid = np.isfinite(largest) & (largest > 0)
    scaled = np.where(valid, out, 0) / np.where(valid, largest, 1)
    length = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(length > 0, length, 1)


def _components(linked: np.ndarray) -> np.ndarray:
    """The smallest position that each position reaches in a symmetric link matrix."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(1, initial=len(linked)))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def compare(vectors: np.ndarray, copies: np.ndarray, leaves: list[np.ndarray], leaf: int, block: np.ndarray, threshold: float):
    """Compare the vectors that meet in ``leaf``: in one block all, in two blocks across.

    Returns for each vector how many others it is newly linked to, copies
    counted, and the position of a vector that it can reach.  A pair that also
    meets in an earlier leaf is counted there.
    """
    linked = vectors @ vectors.T >= threshold
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    np.fill_diagonal(linked, False)
    earlier = [own[own < leaf] for own in leaves]
    known, at = np.unique(np.concatenate(earlier), return_inverse=True)
    member = np.zeros((len(vectors), len(known)), np.float32)
    member[np.repeat(np.arange(len(vectors)), [len(e) for e in earlier]), at] = 1
    new = linked & (member @ member.T == 0)
    return new @ copies, _components(linked)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, trees: int = 8) -> DataFrame:
    """Links and groups of every row of ``vectors`` (``vec_id, embedding``).

    Returns ``vec_id, n_links, component_id``: how many other vectors have a
    cosine of at least ``threshold`` with this one, and the smallest ``vec_id``
    it can reach over such links, itself included.  Equal vectors are compared
    once and counted as often as they occur.  A vector links with nothing if it
    is NULL, zero, of another dimension than the first valid one, or has a NULL
    or non-finite component.  Rows without an id are counted as links of others
    only if an equal vector has an id; they get no component of their own.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    first = vectors.where(valid).select(F.size("embedding").alias("n")).first()
    dimension = first["n"] if first else 0
    valid = valid & (F.size("embedding") == dimension)
    distinct = stored(
        vectors.where(valid).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).where("id is not null")
    )
    total = distinct.count()
    sample = [r["embedding"] for r in distinct.orderBy(F.xxhash64("id")).select("embedding").limit(SAMPLE).collect()]
    forest = Forest.fit(unit_vectors(sample, dimension), total, threshold, trees)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(unit_vectors(batch["embedding"].to_pylist(), dimension)) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x.tolist() for x in leaves], pa.list_(pa.int64()))], names=[*batch.schema.names, "leaves"])

    placed = distinct.mapInArrow(index, "embedding array<double>, id long, copies long, leaves array<long>")
    member = placed.select("*", F.explode("leaves").alias("leaf"))
    # There are at most trees * SAMPLE / 10 leaves.
    blocks = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    member = member.join(F.broadcast(blocks), "leaf").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meeting = member.select("*", other.alias("other")).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def links(key: tuple, rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        found, reached = compare(
            unit_vectors(rows["embedding"].to_pylist(), dimension), rows["copies"].to_numpy(), [np.array(x) for x in rows["leaves"].to_pylist()],
            key[0].as_py(), rows["block"].to_numpy(), threshold,
        )
        some = (found > 0) | (reached != np.arange(len(ids)))
        return pa.table({"a": ids[some], "b": ids[reached[some]], "n": found[some].astype(np.int64)})

    met = stored(
        meeting.select("leaf", "low", "high", "id", "embedding", "copies", "leaves", "block")
        .groupBy("leaf", "low", "high").applyInArrow(links, "a long, b long, n long")
    )
    groups = connected_components(met.select("a", "b"))
    counts = met.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    by_vector = (
        distinct.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return vectors.join(by_vector, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
