"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every group of rows (such as a language) has a tree.  Its leaves are the rows'
digests in the order of their ids; every eight neighbours are hashed into a node
of the next level, until one is left.  The groups' tops form one more tree, whose
top is the manifest's root.

No table is sorted to number the leaves:

1. The ids of a group become a bitmap, stored as words of 64 ids; words without
   an id aren't stored.  Tasks build their own bitmaps, which are merged by OR.
2. Directories hold how many ids come before each word, counted over ever larger
   spans of ids, so that no task sees more than one span's counts.
3. A leaf's number is its word's count plus the set bits below its own.

Leaves are then gathered in arrays of ``BLOCK`` slots, keyed by group and block.
Each array reduces ``LEVELS`` levels in one task, and the results are gathered in
the same way.  Proofs follow from the top down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

FANOUT, LEVELS = 8, 3
BLOCK = FANOUT**LEVELS
#: Ids in a bitmap word, and bits of a word's number that each directory covers.
WORD_BITS, SPAN_BITS, DIRECTORIES = 6, 15, 4

STEPS = "array<struct<left:string,right:string>>"
STEPS_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest(parts: Iterable[str]) -> str:
    """SHA-256 of the concatenated parts, in lower-case hex."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row's values, each as its UTF-8 length, a colon and the value, or ``-`` for NULL."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def number_leaves(rows: DataFrame) -> DataFrame:
    """``rows`` (``tree, id, ...``) with ``at``, the number of smaller ids in the row's tree."""
    place = F.col("id").bitwiseAND(63).cast("int")
    word, bit = F.shiftright("id", WORD_BITS), F.call_function("shiftleft", F.lit(1).cast("long"), place)
    words = stored(rows.groupBy("tree", word.alias("word")).agg(F.bit_or(bit).alias("bits")))
    ranked = words.withColumn("before", F.lit(0).cast("long"))
    for level in range(DIRECTORIES):
        span = F.shiftright("word", SPAN_BITS * level)
        counts = words.groupBy("tree", span.alias("span")).agg(F.sum(F.bit_count("bits")).alias("n"))
        wider = F.shiftright("span", SPAN_BITS) if level < DIRECTORIES - 1 else F.lit(0)
        skipped = F.sum("n").over(Window.partitionBy("tree", wider).orderBy("span")) - F.col("n")
        ranked = (
            ranked.withColumn("span", span).join(counts.select("tree", "span", skipped.alias("skipped")), ["tree", "span"])
            .select("tree", "word", "bits", (F.col("before") + F.col("skipped")).alias("before"))
        )
    lower = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), place))))
    return rows.withColumn("word", word).join(ranked, ["tree", "word"]).withColumn("at", F.col("before") + lower).drop("word", "bits", "before")


def block_levels(slots: list[str], alone: bool) -> list[list[str]]:
    """The levels of a block from its slots up; a tree's only block ends at its top."""
    levels = [slots]
    while len(levels) <= LEVELS and not (alone and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([digest(below[at : at + FANOUT]) for at in range(0, len(below), FANOUT)])
    return levels


def siblings(levels: list[list[str]], slot: int) -> list[dict[str, str]]:
    """What stands left and right of a slot's node in its run of eight, level by level."""
    steps = []
    for nodes in levels[:-1]:
        first = slot - slot % FANOUT
        steps.append({"left": "".join(nodes[first:slot]), "right": "".join(nodes[slot + 1 : first + FANOUT])})
        slot //= FANOUT
    return steps


def _reduce(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks over ``nodes`` (``tree, at, digest``), lowest first, and the trees' tops in the same columns."""

    @F.pandas_udf("string")
    def top(slots: pd.Series, alone: pd.Series) -> pd.Series:
        return pd.Series([block_levels(list(s), a)[-1][0] for s, a in zip(slots, alone)], dtype="object")

    heights = []
    while True:
        slots = nodes.groupBy("tree", F.expr(f"at div {BLOCK}").alias("block"), (F.col("at") % BLOCK).alias("slot")).agg(F.min("digest").alias("digest"))
        blocks = slots.groupBy("tree", "block").agg(F.sort_array(F.collect_list(F.struct("slot", "digest")))["digest"].alias("slots"))
        sizes = nodes.groupBy("tree").agg((F.max("at") < BLOCK).alias("alone"))
        heights.append(stored(blocks.join(sizes, "tree")))
        nodes = stored(heights[-1].select("tree", F.col("block").alias("at"), top("slots", "alone").alias("digest")))
        if heights[-1].where("not alone").isEmpty():
            return heights, nodes


def _steps_above(heights: list[DataFrame], above: DataFrame) -> DataFrame:
    """The proof steps of all nodes below ``heights``, given those above each tree's top, as ``tree, at, steps``."""

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("steps", STEPS_TYPE)])
        for batch in batches:
            for block in batch.to_pylist():
                levels, first = block_levels(block["slots"], block["alone"]), block["block"] * BLOCK
                rows = [{"tree": block["tree"], "at": first + i, "steps": siblings(levels, i) + block["steps"]} for i in range(len(levels[0]))]
                yield pa.RecordBatch.from_pylist(rows, schema)

    for blocks in reversed(heights):
        above = blocks.join(above.withColumnRenamed("at", "block"), ["tree", "block"]).mapInArrow(unfold, f"tree string, at long, steps {STEPS}")
    return above


PROOF = "id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proofs of the rows behind each block; a block's own row comes first."""
    schema = pa.schema([(name, pa.int64() if name == "id" else pa.string()) for name in ("id", "leaf", "subroot", "proof_sha256", "folded_root")])
    block, levels = {}, []
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["slots"] is not None:
                block, levels = row, block_levels(row["slots"], row["alone"])
                continue
            steps = siblings(levels, row["at"] % BLOCK) + block["steps"]
            folded = row["presented"]
            for step in steps:
                folded = digest((step["left"], folded, step["right"]))
            proof = digest(step["left"] + step["right"] for step in steps)
            rows.append({"id": row["id"], "leaf": row["leaf"], "subroot": block["subroot"], "proof_sha256": proof, "folded_root": folded})
        yield pa.RecordBatch.from_pylist(rows, schema)


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check each row against it.

    ``rows`` has ``id`` (an integer), ``tree`` (the name of its group, NULL
    allowed), ``leaf`` (the row's digest) and ``presented`` (the digest of the row
    as it is presented for the check).  Returns ``id, leaf, subroot, root,
    proof_sha256, folded_root, verified``: the tops of the row's tree and of the
    manifest, a digest of the siblings on its way up, the root that ``presented``
    leads to, and whether that is the manifest's.

    A row without an id has no place in a tree: all but its leaf is NULL, and it
    isn't verified.  Equal rows share a leaf and a proof.  Of different rows with
    one id and tree, the one with the smallest digest is in the manifest and the
    others aren't verified.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    rows = rows.select("id", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")).alias("tree"), "leaf", "presented")
    leaves = stored(number_leaves(rows.where("id is not null")))
    heights, tops = _reduce(leaves.select("tree", "at", F.col("leaf").alias("digest")))
    # Groups are few, but sorting them this way would hold for any number.
    ordered = tops.orderBy("tree").rdd.zipWithIndex().map(lambda x: (x[0]["tree"], x[0]["digest"], x[1]))
    groups = stored(spark.createDataFrame(ordered, "tree string, subroot string, at long"))
    over, root = _reduce(groups.select(F.lit("").alias("tree"), "at", F.col("subroot").alias("digest")))
    found = root.first()
    steps = _steps_above(over, spark.createDataFrame([("", 0, [])], f"tree string, at long, steps {STEPS}")).select("at", "steps")
    of_tree = stored(groups.join(steps, "at").select("tree", "subroot", "steps"))
    above = _steps_above(heights[1:], of_tree.select("tree", F.lit(0).cast("long").alias("at"), "steps")).withColumnRenamed("at", "block")
    blocks = heights[0].join(above, ["tree", "block"]).join(of_tree.select("tree", "subroot"), "tree")
    members = leaves.withColumn("block", F.expr(f"at div {BLOCK}"))
    proven = (
        blocks.unionByName(members, allowMissingColumns=True)
        .repartition("tree", "block").sortWithinPartitions("tree", "block", F.col("at").asc_nulls_first())
        .mapInArrow(_prove, PROOF)
    )
    proven = proven.unionByName(rows.where("id is null").select("id", "leaf"), allowMissingColumns=True)
    root = F.when(F.col("subroot").isNotNull(), F.lit(found["digest"] if found else None).cast("string"))
    return proven.select(
        "id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified")
    )


def prove_documents(docs: DataFrame) -> DataFrame:
    """Check documents against the manifest of what they were.

    ``docs`` has ``doc_id, source, lang, n_chars, text`` and ``presented``, the
    text as it is presented for the check.  Each language is a tree.  Returns
    what ``prove_rows`` does, with ``doc_id`` for ``id``.
    """
    of_text = lambda text: row_digest([F.col(name) for name in ("doc_id", "source", "lang", "n_chars", text)])
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("lang").alias("tree"), of_text("text").alias("leaf"), of_text("presented").alias("presented"))
    return prove_rows(rows).withColumnRenamed("id", "doc_id")
