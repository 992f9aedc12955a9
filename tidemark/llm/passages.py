"""Passages that stand in more than one document, wherever their lines begin and end.

A document is read as one sequence of words, so a passage is also found inside longer
lines and across line breaks.  Of the runs of ``RUN`` words in each ``words``
consecutive words, the one with the smallest hash is marked.  Equal texts have equal
marks, so passages of at least ``words`` words always share one, and texts that have
less than a run in common never do.  Paragraphs that are only nearly alike are found by
the MinHash clusters of :mod:`tidemark.llm.paragraphs`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.paragraphs import UNSPACED, long_paragraphs, paragraph_clusters, paragraph_rows
from tidemark.sources.lake import materialize, remove_folder, run_folder

#: Words of a marked run: a power of two, less than any ``words``.
RUN = 32
_LETTER, _PLACE, _RUN = (np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9))
#: First and last character of each range of scripts without spaces.
_UNSPACED_RANGES = [(ord(part[0]), ord(part[-1])) for part in UNSPACED]
MARKS = "row long, doc_id long, mark long, at int, paragraph int, last int, fresh int"


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of a text, and the number of the line it stands in."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    space = (points == 32) | ((points >= 9) & (points <= 13))
    begins = np.append(True, space)[:-1]
    if not text.isascii() and points.max() >= _UNSPACED_RANGES[0][0]:
        single = np.logical_or.reduce([(points >= low) & (points <= high) for low, high in _UNSPACED_RANGES])
        begins |= single
        begins[1:] |= single[:-1]
    starts = np.flatnonzero(begins & ~space)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lines = np.cumsum(points == 10)[starts]
    points, space, starts = points[starts[0] :], space[starts[0] :], starts - starts[0]
    place = np.arange(len(points)) - np.repeat(starts, np.diff(np.append(starts, len(points))))
    letters = (points + np.uint64(1)) * _LETTER
    letters = (letters ^ (letters >> np.uint64(29))) * (place.astype(np.uint64) * _PLACE | np.uint64(1))
    letters[space] = 0
    return np.add.reduceat(letters, starts), lines


def run_marks(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The marks of a text with these word hashes, and the number of each one's first word."""
    if len(hashes) < words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    span = 1
    while span < RUN:
        hashes = (hashes[:-span] ^ (hashes[:-span] >> np.uint64(29))) * (_RUN + np.uint64(2 * span)) + hashes[span:]
        span *= 2
    hashes = hashes ^ (hashes >> np.uint64(32))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, words - RUN + 1)
    at = np.unique(windows.argmin(1) + np.arange(len(windows)))
    return hashes[at].view(np.int64), at


def marked_runs(docs: DataFrame, words: int) -> DataFrame:
    """Every mark of ``docs`` (``row, doc_id, text``): its place, first and last line, and whether it is the row's first of its kind."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = [np.zeros((5, 0), np.int64)], []
            for text in batch.column(2).to_pylist():
                hashes, lines = word_hashes((text or "").lower())
                marks, at = run_marks(hashes, words)
                fresh = np.zeros(len(at), np.int64)
                fresh[np.unique(marks, return_index=True)[1]] = 1
                found.append(np.stack([marks, at, lines[at], lines[at + (RUN - 1)] if len(at) else at, fresh]))
                counts.append(len(at))
            rows = pa.array(np.repeat(np.arange(len(batch)), counts))
            marks, *others = np.concatenate(found, axis=1)
            columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(marks), *(pa.array(c.astype(np.int32)) for c in others)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in MARKS.split(", ")])

    return docs.select("row", "doc_id", "text").mapInArrow(find, MARKS)


def repeated_passages(docs: DataFrame, words: int = 50, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Every paragraph of ``docs`` (``doc_id, text``) with a passage of ``words`` words or more that another document has too.

    The passage may be part of the paragraph, or go on in the next ones, which are
    then listed as well.  Paragraphs of that length also count if they are nearly alike.
    Short lines that repeat by themselves don't; ``repeated_paragraphs`` lists those.

    Returns ``doc_id, paragraph, first_doc_id, first_paragraph, kept``: the
    paragraph's number in its document, where its passages occur first, and whether
    this is there.  Of equal rows, one is the first.
    """
    store = run_folder(docs.sparkSession, "passages")
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    marks = materialize(marked_runs(docs, words), f"{store}/marks")
    place = F.struct("doc_id", "row", "paragraph", "last")
    shared = marks.groupBy("mark").agg(F.min(place).alias("first"), F.sum("fresh").alias("n")).where("n > 1").drop("n")
    # Equal rows have their marks at the same places.
    runs = marks.join(shared, "mark").groupBy("row", "doc_id", "at", "paragraph", "last").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("copies"))
    runs = materialize(runs, f"{store}/runs")
    remove_folder(docs.sparkSession, f"{store}/marks")  # much larger than what is shared
    line = F.least(F.col("first.paragraph") + F.col("line") - F.col("paragraph"), F.col("first.last"))
    exact = runs.withColumn("line", F.explode(F.sequence("paragraph", "last"))).select(
        "row", "doc_id", F.col("line").alias("paragraph"), F.struct("first.doc_id", "first.row", line.alias("paragraph")).alias("first"), "copies"
    )

    lines = long_paragraphs(paragraph_rows(docs), words)
    alike = lines.drop("words").join(paragraph_clusters(lines, shingle, threshold), "key")
    alike = materialize(alike.select("row", "doc_id", "paragraph", "component"), f"{store}/alike")
    earliest = alike.groupBy("component").agg(F.min(F.struct("doc_id", "row", "paragraph")).alias("first"), F.min("row").alias("low"), F.max("row").alias("high"))
    near = alike.join(earliest.where("low != high"), "component").select("row", "doc_id", "paragraph", "first", F.lit(1).cast("long").alias("copies"))

    found = exact.unionAll(near).groupBy("row", "doc_id", "paragraph").agg(F.min("first").alias("first"), F.max("copies").alias("copies"))
    here = F.col("first").eqNullSafe(F.struct("doc_id", "row", "paragraph"))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "doc_id", "paragraph", F.col("first.doc_id").alias("first_doc_id"), F.col("first.paragraph").alias("first_paragraph"), (here & (F.col("copy") == 1)).alias("kept")
    )
