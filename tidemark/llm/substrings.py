"""Find and cut passages that occur more than once anywhere in a corpus.

A byte is repeated if it lies in a string of ``length`` bytes that also starts
elsewhere, in the same document or another.  Suffix arrays find these strings,
but only a little text needs one:

1. Every string of ``length`` bytes has an anchor, the run of ``GRAM`` bytes in
   it with the smallest hash.  Equal strings have equal anchors.  Neighbouring
   strings mostly share one, so a document has about one anchor per 85 bytes.
2. The strings of one anchor form a stretch of text.  An anchor that occurs once
   has no repeated string, and a stretch that occurs twice is repeated whole.
3. Where an anchor stands in different stretches, as at the ends of a copied
   passage, each different stretch is fetched once.  A suffix array over the
   stretches then shows which strings they share.

An anchor with very many different stretches isn't gathered in one task.  Its
stretches are cut into pieces of neighbouring strings, each at a fixed distance
from the anchor, and regrouped by the core that all strings of a piece contain.
Equal strings lie in pieces with equal cores, so no match is lost.  Most pieces
then stand alone or have only copies; the others go to suffix arrays in small
groups, or are cut again where a group is still too large.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import broadcast_within
from tidemark.llm.suffixes import repeated_starts
from tidemark.sources.lake import materialize, remove_folder, run_folder

#: Bytes of an anchor: a power of two, less than any ``length``.
GRAM = 32
#: Text gathered for one suffix array, and the most stretches of one anchor in it.
BLOCK_BYTES, BLOCK_STRETCHES = 1 << 18, 2000
#: Strings in a piece of a crowded anchor's stretch, from cut to cut.  Pieces of one
#: string are equal to their core, so the last cut leaves no group undecided.
PIECE_STRINGS = (32, 6, 1)


def document_key(doc_id: Column, text: Column) -> Column:
    """A 64-bit key of a row by its content; equal rows share a key and a result."""
    return F.xxhash64(doc_id, text)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position on."""
    hashes = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    span = 1
    while span < GRAM:
        hashes = (hashes[:-span] ^ (hashes[:-span] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * span) + hashes[span:]
        span *= 2
    return hashes ^ (hashes >> np.uint64(32))


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text's strings: hash, start of its first string, number of strings."""
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = gram_hashes(np.frombuffer(text, np.uint8))
    low = np.uint64(0xFFFFFFFF)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # ties go to the first
    span, width = 1, length - GRAM + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    at = (least & low).astype(np.int64)
    starts = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1))
    return hashes[at[starts]].view(np.int64), starts, np.diff(np.append(starts, len(at)))


def _anchor_table(docs: DataFrame, length: int) -> DataFrame:
    """``doc, anchor, stretch, start, strings`` of every anchor; ``stretch`` is a hash of its text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            found = [[], [], [], [], []]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                hashes, starts, strings = anchors(text, length)
                ends = starts + strings + (length - 1)
                stretches = np.array([digest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
                for column, values in zip(found, (np.full(len(starts), doc), hashes, stretches.view(np.int64), starts, strings)):
                    column.append(values)
            kinds = (np.int64, np.int64, np.int64, np.int32, np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, kind), *column]).astype(kind)) for kind, column in zip(kinds, found)],
                names=["doc", "anchor", "stretch", "start", "strings"],
            )

    return docs.mapInArrow(find, "doc long, anchor long, stretch long, start int, strings int")


def _runs(mask: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return [{"from": a, "strings": b - a} for a, b in edges.reshape(-1, 2).tolist()]


SHARED = "anchor long, stretch long, shared array<struct<from:int,strings:int>>"
SHARED_TYPE = pa.list_(pa.struct([("from", pa.int32()), ("strings", pa.int32())]))


def _shared_by_suffix_array(pieces: DataFrame, length: int) -> DataFrame:
    """Which strings of each piece (``block, anchor, stretch, from, text``) another piece of its block has too."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple[int, int, int, int, bytes]] = []

        def solve() -> pa.RecordBatch:
            text = np.frombuffer(b"".join(row[-1] for row in block), np.uint8)
            ends = np.cumsum([len(row[-1]) for row in block])
            candidates = np.ones(len(text), bool)
            for end in ends.tolist():
                candidates[end - length + 1 : end] = False
            repeated = repeated_starts(text, candidates, length)
            runs = [_runs(part) for part in np.split(repeated, ends[:-1])]
            rows = [(a, s, [{**run, "from": run["from"] + at} for run in r]) for (_, a, s, at, _), r in zip(block, runs) if r]
            block.clear()
            anchor, stretch, shared = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), pa.array(stretch, pa.int64()), pa.array(shared, SHARED_TYPE)], names=["anchor", "stretch", "shared"]
            )

        size = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > BLOCK_BYTES and row[0] != block[-1][0]:
                    yield solve()
                    size = 0
                block.append(row)
                size += len(row[-1])
        if block:
            yield solve()

    return pieces.repartition("block").sortWithinPartitions("block").mapInArrow(search, SHARED)


def pieces_of(anchor: int, text: bytes, strings: int, length: int) -> Iterator[tuple[int, int, int]]:
    """Cut a stretch, or a piece of one, into pieces of up to ``strings`` strings.

    Gives the first string, the end of the last one, and a hash of the core.
    Cuts are counted from the anchor, so equal strings of two stretches lie in
    pieces with equal cores even where the stretches begin at different places.
    """
    at = int(np.argmax(gram_hashes(np.frombuffer(text, np.uint8)).view(np.int64) == anchor))
    last = len(text) - length
    for k in range((at - last) // strings, at // strings + 1):
        core = at - k * strings  # where the piece's last string starts, unless the stretch ends before
        first = core - strings + 1
        yield max(first, 0), min(core, last) + length, xxhash.xxh3_64_intdigest(text[core : first + length], seed=k)


def _cut(pieces: DataFrame, strings: int, length: int) -> DataFrame:
    """``pieces`` (``anchor, stretch, from, text``) cut smaller, each with its ``block`` and a hash of its ``content``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (anchor, stretch, start + a, block, xxhash.xxh3_64_intdigest(text[a:b]), text[a:b])
                for anchor, stretch, start, text in zip(*(column.to_pylist() for column in batch.columns))
                for a, b, block in pieces_of(anchor, text, strings, length)
            ]
            anchor, stretch, start, block, content, text = zip(*rows) if rows else ((),) * 6
            hashes = [pa.array(np.array(column, np.uint64).view(np.int64)) for column in (block, content)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), pa.array(stretch, pa.int64()), pa.array(start, pa.int32()), *hashes, pa.array(text, pa.binary())],
                names=["anchor", "stretch", "from", "block", "content", "text"],
            )

    return pieces.select("anchor", "stretch", "from", "text").mapInArrow(cut, "anchor long, stretch long, from int, block long, content long, text binary")


def _shared_strings(texts: DataFrame, length: int, store: str) -> DataFrame:
    """Which strings of each stretch (``anchor, stretch, hot, text``) another stretch has too."""
    columns = ["block", "anchor", "stretch", "from", "text"]
    texts = texts.select(F.col("anchor").alias("block"), "anchor", "stretch", F.lit(0).alias("from"), "text", "hot")
    small, crowded, whole = texts.where("not hot").select(columns), texts.where("hot"), []
    for strings in PIECE_STRINGS:
        pieces = materialize(_cut(crowded, strings, length), f"{store}/cut-{strings}")
        blocks = pieces.groupBy("block").agg(F.count(F.lit(1)).alias("n"), (F.min("content") == F.max("content")).alias("alike")).where("n > 1")
        met = materialize(pieces.join(blocks, "block").select(*columns, "n", "alike"), f"{store}/met-{strings}")
        run = F.struct("from", (F.length("text") - (length - 1)).alias("strings"))
        whole.append(met.where("alike").select("anchor", "stretch", F.array(run).alias("shared")))
        small = small.unionByName(met.where(~F.col("alike") & (F.col("n") <= BLOCK_STRETCHES)).select(columns))
        crowded = met.where(~F.col("alike") & (F.col("n") > BLOCK_STRETCHES))
    return reduce(DataFrame.unionByName, whole, _shared_by_suffix_array(small, length))


def _fetch(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text of the ``wanted`` stretches (``anchor, stretch, hot, at``)."""
    by_doc = wanted.groupBy("at.doc").agg(F.collect_list(F.struct("anchor", "stretch", "hot", "at.start", "at.strings")).alias("wanted"))
    return (
        docs.dropDuplicates(["doc"]).join(by_doc, "doc")
        .select("text", F.explode("wanted").alias("w"))
        .select("w.anchor", "w.stretch", "w.hot", F.substring(F.col("text"), F.col("w.start") + 1, F.col("w.strings") + length - 1).alias("text"))
    )


def repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Starts of repeated strings in each document, as ``doc, starts``.

    ``docs`` has ``doc_id, text``; ``doc`` is the row's ``document_key``.  Each of
    the ``starts`` (``from``, ``strings``) is a run of positions from which
    ``length`` bytes are repeated.  Documents without one are left out.
    """
    spark = docs.sparkSession
    store, result = run_folder(spark, "passages"), run_folder(spark, "repeated-starts")
    docs = docs.select(document_key(F.col("doc_id"), F.col("text")).alias("doc"), F.col("text").cast("binary").alias("text"))
    found = materialize(_anchor_table(docs, length), f"{store}/anchors")
    repeated = (
        found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("stretch") == F.max("stretch")).alias("alike"))
        .where("n > 1").select("anchor", "alike")
    )
    rows = materialize(found.join(repeated, "anchor"), f"{store}/repeated")
    remove_folder(spark, f"{store}/anchors")
    mixed = rows.where("not alike")
    stretches = mixed.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "start", "strings")).alias("at"))
    stretches = materialize(stretches, f"{store}/stretches")
    crowded = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("of")).where(F.col("of") > BLOCK_STRETCHES)
    crowded = crowded.select("anchor", F.lit(True).alias("hot"))
    wanted = stretches.join(broadcast_within(crowded, 100_000), "anchor", "left").select("anchor", "stretch", "at", F.coalesce("hot", F.lit(False)).alias("hot"))
    text = materialize(_fetch(docs, wanted, length), f"{store}/texts")
    shared = _shared_strings(text, length, store)
    whole = F.array(F.struct(F.lit(0).alias("from"), F.col("at.strings").alias("strings")))
    twice = stretches.where("n > 1").select("anchor", "stretch", whole.alias("shared"))
    part = mixed.join(shared.unionByName(twice), ["anchor", "stretch"]).select("doc", "start", F.explode("shared").alias("s"))
    runs = rows.where("alike").select("doc", F.struct(F.col("start").alias("from"), "strings").alias("run")).unionByName(
        part.select("doc", F.struct((F.col("start") + F.col("s.from")).alias("from"), F.col("s.strings").alias("strings")).alias("run"))
    )
    starts = materialize(runs.groupBy("doc").agg(F.collect_set("run").alias("starts")), result)
    remove_folder(spark, store)
    return starts


def with_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` as a struct ``row`` with the ``starts`` of its repeated strings, NULL if it has none."""
    starts = repeated_passages(docs, length)
    keyed = docs.select(F.struct("*").alias("row"), document_key(F.col("doc_id"), F.col("text")).alias("doc"))
    return keyed.join(starts, "doc", "left").select("row", "starts")


def repeated_spans(starts: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal spans of bytes (from, to) that the runs of repeated strings cover."""
    spans: list[tuple[int, int]] = []
    for begin, end in sorted((s["from"], s["from"] + s["strings"] - 1 + length) for s in (starts if starts is not None else ())):
        if spans and begin <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((begin, end))
    return spans


def kept_bytes(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the ``spans``."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def cut_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` (``doc_id, text``) with every repeated byte cut from the texts.

    No row is dropped: a text that is repeated whole becomes empty, and NULL
    stays NULL.  All copies of a passage are cut, the first included.  If a cut
    splits a character, its remaining bytes go too.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([kept_bytes(t, repeated_spans(s, length)).decode("utf-8", "ignore") for t, s in zip(texts, starts)], dtype="object")

    found = with_repeats(docs, length)
    text = F.when(F.col("starts").isNull(), F.col("row.text")).otherwise(cut(F.coalesce(F.col("row.text"), F.lit("")).cast("binary"), "starts"))
    return found.select(*[(text if name == "text" else F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def repeat_report(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every row of ``docs``; NULL counts as empty."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def report(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, runs in zip(texts, starts):
            spans = repeated_spans(runs, length)
            rows.append((len(text), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept_bytes(text, spans)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    text = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    return with_repeats(docs.select("doc_id", "text"), length).select(F.col("row.doc_id"), report(text, "starts").alias("r")).select("doc_id", "r.*")
