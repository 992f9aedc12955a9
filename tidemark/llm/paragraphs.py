"""Near-duplicate paragraphs by MinHash banding.

Paragraphs are compared by their word shingles; in scripts without spaces each
character counts as a word.  A paragraph's MinHash values are
cut into bands, and paragraphs that agree on a band collide.  With nine bands of
three values, 99.8 % of the pairs with a Jaccard similarity of 0.8 collide
somewhere.  Every colliding pair is verified by its exact similarity, unless other
links join the two already.  First each paragraph is compared with one leader in
each band, which joins most crowds of near copies with few comparisons.  Then the
buckets that still hold several clusters are compared in full, large ones in
blocks.  Linked paragraphs form clusters of which the first stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored
from tidemark.sources.lake import materialize, run_folder

BANDS, ROWS = 9, 3
#: Paragraphs of a bucket in one block; a task compares two blocks at once.
BLOCK = 1000
_RNG = np.random.default_rng(17)
FACTORS = _RNG.integers(1, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _RNG.integers(0, 2**63, BANDS * ROWS, np.uint64)


#: A word, or a character of Thai, Lao, Burmese, Khmer, Japanese or Chinese.
UNSPACED = ("\u0e00-\u0eff", "\u1000-\u109f", "\u1780-\u17ff", "\u3040-\u30ff", "\u3400-\u4dbf", "\u4e00-\u9fff", "\uf900-\ufaff", "\U00020000-\U0003ffff")
_SINGLE = "".join(UNSPACED)
WORD = re.compile(f"[{_SINGLE}]|[^ {_SINGLE}]+")


def shingles(text: str, size: int) -> set[int]:
    """Hashes of the runs of ``size`` words in a paragraph of single-spaced words, or of all words if there are fewer."""
    words = text.split(" ") if text.isascii() else WORD.findall(text)
    return {xxhash.xxh3_64_intdigest(" ".join(words[i : i + size])) for i in range(max(1, len(words) - size + 1))}


def jaccard(one: str, two: str, size: int) -> float:
    a, b = shingles(one, size), shingles(two, size)
    return len(a & b) / len(a | b)


def band_keys(text: str, size: int) -> np.ndarray:
    """One signed key for each band."""
    hashes = np.fromiter(shingles(text, size), np.uint64)
    least = (hashes * FACTORS[:, None] + OFFSETS[:, None]).min(1).reshape(BANDS, ROWS)
    mixed = np.zeros(BANDS, np.uint64)
    for row in range(ROWS):
        mixed = (mixed ^ least[:, row]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def paragraph_rows(docs: DataFrame) -> DataFrame:
    """``paragraph, key, words`` of each line that has words, after the other columns of ``docs``; ``words`` is lower case and single-spaced."""
    others = [name for name in docs.columns if name != "text"]
    spaced = F.contains("text", F.lit("  "))
    for white in "\t\r\f\v":
        spaced = spaced | F.contains("text", F.lit(white))
    # Most texts are single-spaced already.  Whole texts are changed, as an expression on lines runs again wherever it is used.
    text: Column = F.lower(F.when(spaced, F.regexp_replace("text", r"[ \t\r\f\x0B]+", " ")).otherwise(F.col("text")))
    lines = docs.select(*others, F.posexplode(F.split(text, "\n")).alias("paragraph", "line")).select(*others, "paragraph", F.trim("line").alias("words"))
    return lines.where("words != ''").select(*others, "paragraph", F.xxhash64("words").alias("key"), "words")


def long_paragraphs(rows: DataFrame, least: int) -> DataFrame:
    """The paragraphs of at least ``least`` words."""
    spaced = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1
    # Each character that is a word has two more bytes than characters, and ends at most one other word.
    unspaced = (spaced + F.octet_length("words") - F.length("words") >= least) & (F.regexp_count("words", F.lit(WORD.pattern)) >= least)
    return rows.where((F.octet_length("words") >= least) & ((spaced >= least) | unspaced))


def links_across(members: pa.Table, size: int, threshold: float) -> pa.Table:
    """Links ``a, b`` that join the clusters of two blocks, or of one block if both are the same.

    ``members`` has ``key, cluster, block, one, two, words``, where ``one`` and
    ``two`` are the blocks to compare.  Pairs that are joined already are left out.
    """
    keys, (cluster, block) = members["key"].to_pylist(), (members[name].to_numpy().copy() for name in ("cluster", "block"))
    within = members["one"][0] == members["two"][0]
    own = [shingles(text, size) for text in members["words"].to_pylist()]
    sizes, links = np.array([len(hashes) for hashes in own]), []
    for i in range(1, len(own)):
        # Sets whose sizes differ too much can't be alike enough.
        alike = np.minimum(sizes[:i], sizes[i]) / np.maximum(sizes[:i], sizes[i]) >= threshold
        for j in np.flatnonzero(alike & (cluster[:i] != cluster[i]) & ((block[:i] == block[i]) == within)).tolist():
            both = len(own[i] & own[j])
            if cluster[i] != cluster[j] and both / (len(own[i]) + len(own[j]) - both) >= threshold:
                links.append((keys[i], keys[j]))
                cluster[cluster == cluster[j]] = cluster[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def remaining_links(led: DataFrame, clusters: DataFrame, distinct: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links ``a, b`` between colliding paragraphs that the comparison with their leaders left in different ``clusters``.

    ``led`` has ``band, bucket, key, n``: each paragraph but the leader in a bucket of ``n``.
    """
    bucket = ["band", "bucket"]
    members = stored(led.where("n > 2").join(clusters, "key", "left").select(*bucket, "key", F.coalesce("component", "key").alias("cluster")))
    several = members.groupBy(bucket).agg(F.min("cluster").alias("low"), F.max("cluster").alias("high"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (
        members.join(several.where("low != high"), bucket)
        .select(*bucket, "key", "cluster", F.pmod(F.xxhash64("key"), "blocks").cast("int").alias("block"), others.alias("other"))
        .select(*bucket, "key", "cluster", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    )
    return (
        blocks.join(distinct, "key").groupBy(*bucket, "one", "two")
        .applyInArrow(lambda members: links_across(members, size, threshold), "a long, b long")
    )


def paragraph_clusters(rows: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """``key, component`` of each of the ``rows`` (``key, words``) that is nearly like another; clusters share a ``component``."""
    store = run_folder(rows.sparkSession, "paragraphs")
    distinct = materialize(rows.groupBy("key").agg(F.first("words").alias("words")), f"{store}/distinct")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [band_keys(text, shingle) for text in batch["words"].to_pylist()]
            bands = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch["key"].to_numpy(), BANDS)), pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(keys))), pa.array(bands)],
                names=["key", "band", "bucket"],
            )

    sketches = materialize(distinct.mapInArrow(sketch, "key long, band int, bucket long"), f"{store}/sketches")
    # Flipping the same random bits in all keys of a band gives every band its own order.
    flip = F.xxhash64("band")
    least = sketches.groupBy("band", "bucket").agg(F.min(F.col("key").bitwiseXOR(flip)).alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    leaders = least.select("band", "bucket", "n", F.col("least").bitwiseXOR(flip).alias("leader"))
    # Most paragraphs collide with none, so both comparisons start from the few that do.
    led = materialize(sketches.join(leaders, ["band", "bucket"]).where("key != leader"), f"{store}/led")
    pairs = led.select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct()

    @F.pandas_udf("double")
    def similarity(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series([jaccard(x, y, shingle) for x, y in zip(one, two)], dtype="float64")

    links = (
        pairs.join(distinct.select(F.col("key").alias("a"), F.col("words").alias("one")), "a")
        .join(distinct.select(F.col("key").alias("b"), F.col("words").alias("two")), "b")
        .where(similarity("one", "two") >= threshold).select("a", "b")
    )
    near = stored(connected_components(links))
    more = remaining_links(led, near.select(F.col("node").alias("key"), "component"), distinct, shingle, threshold)
    joined = near.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(more)
    return connected_components(joined).select(F.col("node").alias("key"), "component")


def repeated_paragraphs(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Every paragraph of ``docs`` (``doc_id, text``) that occurs again, exactly or nearly.

    Returns ``doc_id, paragraph, first_doc_id, first_paragraph, kept``: the
    paragraph's number in its document, the first occurrence in its cluster, and
    whether this is it.  A line of fewer than ``shingle`` words repeats only in exact
    copies.  NULL and empty texts and blank lines give no rows.  In repeated rows of one id all copies but
    the first paragraph number count as repeats.
    """
    rows, store = paragraph_rows(docs.select("doc_id", "text")), run_folder(docs.sparkSession, "paragraphs")
    clusters = paragraph_clusters(rows, shingle, threshold)
    placed = rows.select("doc_id", "paragraph", "key").join(clusters, "key", "left").select("doc_id", "paragraph", F.coalesce("component", "key").alias("cluster"))
    placed = materialize(placed, f"{store}/placed")
    first = placed.groupBy("cluster").agg(F.min(F.struct("doc_id", "paragraph")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("paragraph") == F.col("first.paragraph"))
    return placed.join(first, "cluster").select(
        "doc_id", "paragraph", F.col("first.doc_id").alias("first_doc_id"), F.col("first.paragraph").alias("first_paragraph"), kept.alias("kept")
    )
