"""Find stretches of a text that repeat with a fixed period, such as looping output.

A run is a stretch of words in which words ``period`` apart are equal, at least
``LEAST_REPEATS`` periods and ``LEAST_WORDS`` words long, as long as it can be, and
not periodic with a shorter period.  Long and short periods are searched apart:

1. For each power of two, ``step``, a document is cut into overlapping tiles to find
   periods from ``step`` to ``2 * step - 1``.  A run with such a period holds several
   of the tile's middle words (every ``step``-th word) with their next repeat.  Only
   tiles with such middle words are kept, so ordinary text gives hardly any.
2. Tiles are dealt out to all tasks, also those of one long document.  Z-functions
   to both sides of a middle word tell how far each period holds.
3. The pieces of one document and period are joined where they overlap.

Texts are read once.  Only tiles, and the texts of documents that have some, go
through a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.sources.lake import materialize, run_folder

LEAST_REPEATS, LEAST_WORDS = 4, 6
#: The least middle words of a tile, and the least words between its first and last.
TILE_STEPS, TILE_WORDS = 16, 256

#: Start, length and period of a run, in words.
Run = tuple[int, int, int]


def number_words(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words."""
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(word, len(seen)) for word in words), np.int64, len(words))


@dataclass
class Tile:
    """Words from ``start`` on, to be searched from each of ``middles`` for periods of ``step`` to ``2 * step - 1``."""

    step: int
    start: int
    middles: np.ndarray
    words: np.ndarray


def least_match(step: int) -> int:
    """How many words, from the first middle word in any run on, occur again one period later at least."""
    return max(4, 2 * step)


def tiles(words: np.ndarray) -> Iterator[Tile]:
    """The tiles of a document that may touch a run."""
    n, most = len(words), len(words) // LEAST_REPEATS
    if n < LEAST_WORDS:
        return
    widest = 1 << (most.bit_length() - 1 if most else 0)
    hashes = np.zeros(-(-n // widest) * widest, np.uint64)  # of as many words from each one on as must match
    hashes[:n] = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    step, of = 1, 1
    while step <= widest:
        while of < least_match(step):
            hashes[:-of] = (hashes[:-of] ^ (hashes[:-of] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * of) + hashes[of:]
            of *= 2
        rows = hashes.reshape(-1, step)  # the row after a middle word's holds the words 'step' to '2 * step - 1' further on
        again = (rows[1:] == rows[:-1, :1])[: max(0, -(-(n - of + 1) // step))]
        if again.any():
            yield from _cut(words, again, step)
        step *= 2


def _cut(words: np.ndarray, again: np.ndarray, step: int) -> Iterator[Tile]:
    """Tiles for ``again``: whether the words from each middle one (row) on match at each distance (column).

    A middle word is searched from if a match begins there, and each tile's first one always.
    """
    per_tile = max(TILE_STEPS, TILE_WORDS // step)
    begins = again.copy()
    begins[1:] &= ~again[:-1]
    begins[::per_tile] = again[::per_tile]
    middles, hits = np.flatnonzero(begins.any(1)), np.flatnonzero(again.any(1))
    for of_tile in np.split(middles, np.flatnonzero(np.diff(middles // per_tile)) + 1):
        last = hits[np.searchsorted(hits, (of_tile[0] // per_tile + 1) * per_tile) - 1]
        start = max(0, int(of_tile[0] - 1) * step)
        yield Tile(step, start, of_tile * step, words[start : (last + 3) * step + least_match(step)])


def common_prefixes(words: list[int]) -> list[int]:
    """The Z-function: how many words from each position on equal the first ones."""
    n, left, right = len(words), 0, 0
    z = [n] + [0] * (n - 1)
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def pieces(tile: Tile) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of the periodic stretches around a tile's middle words."""
    step, words = tile.step, tile.words.tolist()
    for middle in tile.middles.tolist():
        at = middle - tile.start
        after = common_prefixes(words[at:])
        widest = min(2 * step, len(after))
        shorter = next((p for p in range(1, min(step, widest)) if p + after[p] >= widest), None)
        before, first, reach = None, max(0, at - step), min(len(words), at + 2 * step - 1)
        for period in range(step, widest):
            if after[period] < least_match(step) or (shorter and period % shorter == 0):
                continue  # a multiple of a shorter period is never a run's own
            if before is None:
                before = common_prefixes([*words[first:at][::-1], -1, *words[first:reach][::-1]])
            yield middle - before[1 + reach - first - period], middle + period + after[period], period


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row, step, start, middles, words in zip(*batch.columns):
            tile = Tile(step.as_py(), start.as_py(), middles.values.to_numpy(), words.values.to_numpy())
            found += [(row.as_py(), *piece) for piece in pieces(tile)]
        columns = list(zip(*found)) if found else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row", "start", "end", "period"])


def join_pieces(found: DataFrame) -> DataFrame:
    """The runs (``row, start, length, period``) that pieces (``row, start, end, period``) make up.

    Pieces of one run overlap by a period at least, and different runs of the same
    period by less.
    """
    by_period = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    parted = found.distinct().withColumn("first", F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("int"))
    whole = (
        parted.withColumn("run", F.sum("first").over(by_period.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_REPEATS * F.col("period")))
    )
    return whole.groupBy("row", "start", "length").agg(F.min("period").alias("period"))


def summarize_runs(docs: DataFrame, summarize: Callable[[list[bytes], list[Run]], tuple], schema: str) -> DataFrame:
    """``doc_id`` and what ``summarize`` makes of each document's words and runs.

    ``docs`` has ``doc_id`` and ``text``; words are what ASCII white space parts.
    ``summarize`` gets them as UTF-8, and the runs in order of start and period,
    and returns the values of ``schema``.  Every row counts by itself, so repeated
    rows and rows without an id give a result each; a NULL text has no words.  A
    very long text is held in one task, but its tiles are solved in many.
    """
    spark = docs.sparkSession
    columns = StructType.fromDDL(schema)
    arrow = to_arrow_schema(columns)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document, with its text if it has tiles and else its summary, and one for each tile."""
        found = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("text", pa.binary()), ("summary", pa.struct(list(arrow))), ("step", pa.int32()), ("start", pa.int64()), ("middles", pa.list_(pa.int64())), ("words", pa.list_(pa.int64()))])
        for batch in batches:
            rows, size = [], 0
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                words, tiled = text.split(), False
                for tile in tiles(number_words(words)):
                    rows.append({"row": row} | vars(tile))
                    tiled, size = True, size + len(tile.words)
                    if size > 1 << 20:
                        yield pa.RecordBatch.from_pylist(rows, found)
                        rows, size = [], 0
                rows.append({"row": row, "doc_id": doc_id} | ({"text": text} if tiled else {"summary": dict(zip(arrow.names, summarize(words, [])))}))
            yield pa.RecordBatch.from_pylist(rows, found)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = pa.schema([("doc_id", pa.int64()), *arrow])
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                ordered = sorted(((r["start"], r["length"], r["period"]) for r in runs or ()), key=lambda r: (r[0], r[2]))
                rows.append({"doc_id": doc_id} | dict(zip(arrow.names, summarize(text.split(), ordered))))
            yield pa.RecordBatch.from_pylist(rows, out)

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kinds = f"row long, doc_id long, text binary, summary struct<{schema}>, step int, start long, middles array<long>, words array<long>"
    found = materialize(texts.mapInArrow(scan, kinds), run_folder(spark, "periods"))
    solved = found.where("step is not null").select("row", "step", "start", "middles", "words").repartition("row", "step", "start").mapInArrow(_solve, "row long, start long, end long, period long")
    runs = join_pieces(solved).groupBy("row").agg(F.collect_list(F.struct("start", "length", "period")).alias("runs"))
    tiled = found.where("text is not null").select("row", "doc_id", "text").join(runs, "row", "left").select("doc_id", "text", "runs")
    settled = found.where("summary is not null").select("doc_id", "summary.*")
    return settled.unionByName(tiled.mapInArrow(finish, f"doc_id long, {schema}"))


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by single spaces, with each run cut to its first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with each run cut to its first period; see ``summarize_runs``."""
    return summarize_runs(docs, lambda words, runs: (collapsed(words, runs).decode(),), "text string")


REPORT = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repeated one, and digests of all runs and of the collapsed text.

    Of runs that repeat equally often, the first counts, then the one with the
    shortest period.  Documents without a run have NULL there.  See ``summarize_runs``.
    """

    def report(words: list[bytes], runs: list[Run]) -> tuple:
        start, length, period = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        exponent = 1000 * length // period if runs else None
        return len(runs), start, length, period, exponent, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(collapsed(words, runs)).hexdigest()

    return summarize_runs(docs, report, REPORT)
