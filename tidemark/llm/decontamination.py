"""Find benchmark items inside training documents.

An item is in a document if the document has at least ``threshold`` of the
item's word shingles.  The search is MinHash for containment, partitioned by
size: an item keeps its smallest shingle hashes, and the longer the item, the
more it keeps.  An item of n shingles keeps floor((1 - threshold) n) + 1, so a
document that holds ``threshold`` of them can't miss all that were kept.  Long
documents need no sketch of their own: each shingle is looked up among the kept
hashes.  Candidates are then verified on the shingles' words.

Everything runs on built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import broadcast_within
from tidemark.sources.lake import materialize, run_folder

#: A sketch, or a list of candidates, of so many rows is sent to every executor: at 24
#: bytes a row, under 10 MB.  The documents' texts then stay where they are.
SKETCH_ROWS_SENT = 400_000


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits; an empty array for NULL."""
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(spaced, " "), lambda word: word != "")


def shingle_hashes(words: Column, size: int) -> Column:
    """A hash of each run of ``size`` words, or of all words if there are fewer."""
    runs = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, size)]))
    return F.slice(runs, 1, F.greatest(F.size(words) - (size - 1), F.lit(1)))


def shingle_texts(words: Column, size: int) -> Column:
    """The distinct runs of ``size`` words as text, or all words if there are fewer."""
    runs = F.transform(words, lambda word, i: F.concat_ws(" ", word, *[F.get(words, i + k) for k in range(1, size)]))
    return F.array_distinct(F.slice(runs, 1, F.greatest(F.size(words) - (size - 1), F.lit(1))))


def contained_items(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and an item that it contains.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``.  Returns
    ``doc_id, item_id, shingles, found, containment``, one row a pair, with the
    number of the item's distinct shingles and how many the document has.  Rows
    without an id, a text or any word match nothing.  Rows that repeat an id
    count as the one that holds most.  An item shorter than ``shingle`` words is
    one shingle and matches only documents made of the same words.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = (
        items.where("item_id is not null").select("item_id", plain_words(F.col("text")).alias("words"))
        .where(F.size("words") > 0).dropDuplicates()
    )
    hashed = items.select("item_id", F.array_sort(F.array_distinct(shingle_hashes(F.col("words"), shingle))).alias("hashes"))
    kept = F.slice("hashes", 1, (F.floor(F.size("hashes") * F.lit(round(1 - threshold, 9))) + 1).cast("int"))
    sketch = hashed.select("item_id", F.explode(kept).alias("hash")).distinct()
    candidates = (
        docs.select("doc_id", plain_words(F.col("text")).alias("words"))
        .select("doc_id", F.explode(shingle_hashes(F.col("words"), shingle)).alias("hash"))
        .join(broadcast_within(sketch, SKETCH_ROWS_SENT), "hash")
        .select("doc_id", "item_id").distinct()
    )
    candidates = materialize(candidates, run_folder(docs.sparkSession, "leak-candidates"))
    wanted = items.select("item_id", shingle_texts(F.col("words"), shingle).alias("of_item"))
    found = F.size(F.array_intersect("of_item", "of_doc"))
    return (
        docs.join(broadcast_within(candidates, SKETCH_ROWS_SENT), "doc_id")
        .join(wanted, "item_id")
        .select("doc_id", "item_id", "of_item", plain_words(F.col("text")).alias("words"))
        .select("doc_id", "item_id", "of_item", shingle_texts(F.col("words"), shingle).alias("of_doc"))
        .select("doc_id", "item_id", F.size("of_item").alias("shingles"), found.alias("found"))
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("found", "shingles")).alias("best"))
        .where(F.col("best.found") / F.col("best.shingles") >= threshold)
        .select("doc_id", "item_id", "best.shingles", "best.found", (F.col("best.found") / F.col("best.shingles")).alias("containment"))
    )


def without_benchmark_items(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain an item; rows without an id stay."""
    leaks = contained_items(docs, items, shingle, threshold).select("doc_id").distinct()
    leaks = materialize(leaks, run_folder(docs.sparkSession, "leaks"))
    return docs.join(broadcast_within(leaks, SKETCH_ROWS_SENT), "doc_id", "left_anti").select(docs.columns)
