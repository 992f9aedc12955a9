"""Best-fit packing of token sequences by exact complements.

Documents are cut into pieces of at most ``capacity`` tokens, and the pieces are
packed into sequences.  Only a piece's length matters for that, so the plan is
made from the number of pieces of each length, at most ``capacity`` numbers for
any corpus.  For each length, longest first, the planner looks up the gap in
the sums of one, two and three available lengths and uses every combination that
fills it exactly as often as the counts allow.  What is left is packed best-fit.

The pieces then find their places by rank: the n-th piece of a length takes the
n-th place planned for that length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.storage import stored

#: A sequence layout: how many sequences have it, and (length, repeats) of its pieces in order.
Layout = tuple[int, list[tuple[int, int]]]
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
#: Words whose ids a process remembers, and texts whose new words are encoded together.
WORDS_KEPT, TEXTS_AT_ONCE = 1_000_000, 500


class WordTokenizer:
    """Token ids of whole texts, each distinct word being encoded once.

    This needs a lower-case vocabulary whose pre-tokenizer drops white space and parts
    letters from punctuation, so that no token spans two words, or a word and the full
    stop or comma after it.  About ``WORDS_KEPT`` words are remembered.
    """

    def __init__(self, path: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.end = np.array([end_id], "<u4").tobytes()
        self.known: dict[bytes, bytes] = {}

    def ids(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """Each text's ids and the end id as little-endian 32-bit integers."""
        # The vocabulary is lower case, but special tokens are recognized as they are written.
        split = [(text if b"<|" in text else text.lower()).split() for text in (t or b"" for t in texts)]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > WORDS_KEPT:
            self.known = {}
            new = set().union(*split)
        self._learn(new)
        for words in split:
            yield b"".join(map(self.known.__getitem__, words)) + self.end

    def _learn(self, new: set[bytes]) -> None:
        """Remember the ids of ``new`` words; a word before a full stop or comma is encoded without it."""
        marked = [word for word in new if word[-1] in b".," and word[-2:-1].isalpha()]
        stems = {word[:-1] for word in marked}.difference(self.known)
        words = list(new.difference(marked).union(stems, (b".", b",")))
        coded = self.tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
        self.known.update((word, np.array(c.ids, "<u4").tobytes()) for word, c in zip(words, coded))
        self.known.update((word, self.known[word[:-1]] + self.known[word[-1:]]) for word in marked)


_TOKENIZERS: dict[tuple[str, int], WordTokenizer] = {}


def _tokenizer(path: str, end_id: int) -> WordTokenizer:
    """This process's tokenizer for ``path``."""
    if (path, end_id) not in _TOKENIZERS:
        _TOKENIZERS[path, end_id] = WordTokenizer(path, end_id)
    return _TOKENIZERS[path, end_id]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every row of ``docs``.

    ``task`` and ``nth`` number the pieces of equal length within each task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = _tokenizer(vocabulary, end_id), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64).tolist()
        for batch in batches:
            rows = []
            parts = (batch.slice(at, TEXTS_AT_ONCE) for at in range(0, len(batch), TEXTS_AT_ONCE))
            coded = (ids for part in parts for ids in tokenizer.ids(part.column(1).to_pylist()))
            for doc_id, ids in zip(batch.column(0).to_pylist(), coded):
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            columns = zip(*rows) if rows else [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in PIECES.split(", ")])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(cut, PIECES)


def _pair_sums(left: np.ndarray) -> np.ndarray:
    """For each number whether it is the sum of two available lengths."""
    have = np.flatnonzero(left)
    sums = np.zeros(len(left), bool)
    for one in have.tolist():
        sums[one + have[: np.searchsorted(have, len(left) - one)]] = True
    return sums


def _complements(left: np.ndarray, sums: np.ndarray, gap: int) -> Iterator[list[int]]:
    """Sets of one, two and three available lengths whose sum is ``gap``.

    ``sums`` are the pair sums of these lengths and perhaps of some used up since.
    """
    have = np.flatnonzero(left)

    def pairs(total: int) -> Iterator[list[int]]:
        low = have[: np.searchsorted(have, total // 2, "right")]
        for i in np.flatnonzero(left[total - low]):
            yield [int(low[i]), int(total - low[i])]

    if left[gap]:
        yield [gap]
    yield from pairs(gap)
    thirds = have[: np.searchsorted(have, gap)][::-1]
    for third in thirds[sums[gap - thirds]].tolist():
        for pair in pairs(gap - third):
            yield [*pair, third]


def plan_layouts(counts: dict[int, int], capacity: int) -> list[Layout]:
    """Sequence layouts that take ``counts[length]`` pieces of each length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    layouts: list[Layout] = [(int(left[capacity]), [(capacity, 1)])] if left[capacity] else []
    left[capacity] = 0
    for length in range(capacity - 1, 0, -1):
        if length % 32 == 0 or length == capacity - 1:
            sums = _pair_sums(left)
        while left[length]:
            for parts in _complements(left, sums, capacity - length):
                uses = {part: [length, *parts].count(part) for part in {length, *parts}}
                copies = min(int(left[part]) // n for part, n in uses.items())
                if copies:
                    break
            else:
                break
            for part, n in uses.items():
                left[part] -= copies * n
            layouts.append((copies, sorted(uses.items(), reverse=True)))
    return layouts + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[Layout]:
    """Pack what is left, longest first, each piece into the fullest sequence with room for it."""
    gaps: list[int] = []
    open_layouts: dict[int, list[Layout]] = {}

    def put(gap: int, layout: Layout) -> None:
        if gap not in open_layouts:
            insort(gaps, gap)
        open_layouts.setdefault(gap, []).append(layout)

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = min(n, capacity // length)
                put(capacity - each * length, (n // each, [(length, each)]))
                n -= n // each * each
                continue
            gap = gaps[at]
            copies, parts = open_layouts[gap].pop()
            if not open_layouts[gap]:
                del open_layouts[gap], gaps[at]
            each = min(n, gap // length)
            filled = min(copies, n // each)
            if copies > filled:
                put(gap, (copies - filled, parts))
            put(gap - each * length, (filled, [*parts, (length, each)]))
            n -= filled * each
    return [layout for same in open_layouts.values() for layout in same]


@dataclass(frozen=True)
class Places:
    """The planned places, sorted by length and rank."""

    key: np.ndarray  # length << 40 | first rank
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray

    @staticmethod
    def of(layouts: list[Layout]) -> Places:
        rows, taken, sequence = [], {}, 0
        for copies, parts in layouts:
            offset = 0
            for length, each in parts:
                rank = taken.get(length, 0)
                rows.append((length << 40 | rank, sequence, each, offset))
                taken[length] = rank + copies * each
                offset += length * each
            sequence += copies
        return Places(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the piece of this rank among those of its length."""
        at = np.searchsorted(self.key, length << 40 | rank, "right") - 1
        nth = rank - (self.key[at] & (1 << 40) - 1)
        return self.sequence[at] + nth // self.each[at], self.offset[at] + nth % self.each[at] * length


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id, text``) into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the path of a tokenizer file that executors can read.  A
    document is its token ids and ``end_id``; a NULL or empty text is ``end_id``
    alone.  Only longer documents are cut.  Returns for each piece its
    document, number, ``start`` and ``length`` in the document's ids, their
    CRC-32, and its ``sequence_id`` and ``offset`` there.  Repeated rows and
    rows without an id are packed like any other.
    """
    pieces = stored(token_pieces(docs, vocabulary, capacity, end_id))
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places.of(plan_layouts(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:5], "sequence_id", "offset"]
            )

    ranked = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")
    )
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
