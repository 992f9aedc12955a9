"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Fixed patterns and checks find the plain cases.  They miss numbers that stand side
by side, since one pattern swallows both and then fails its check, and unusual
spellings.  For these, generous generators propose spans, many of them overlapping.
Boosted trees score each span by its format and context.  They learn from spans of
the same corpus that the patterns settle: those found, and those that can't be
personal data.  A span is accepted from the score on at which, for its kind,
``PRECISION`` of the held-out spans are right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.lake import materialize, run_folder

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
#: Share of right spans among held-out ones that score as high as an accepted span.
PRECISION = 0.99
#: What all spans of one kind and label weigh at most when the trees learn; a single span weighs up to 1.
MOST_WEIGHT = 4000
#: Held-out spans that a kind needs for a threshold; a rarer kind gets no more than its patterns find.
LEAST_HELD_OUT = 20

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PATTERNS = {
    IP: re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    CARD: re.compile(r"[0-9](?:[ -]?[0-9])+"),
    PHONE: re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
GROUP, BETWEEN = re.compile(r"[0-9]+"), re.compile(r"[ ().-]{1,3}")
SPELLED = re.compile(r"([^\s@()\[\]]+) ?[(\[]at[)\]] ?([\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]+)+)")
#: Words that announce each kind, in English, French, German and Spanish.
CUES = {
    EMAIL: re.compile(r"mail|correo|contact|kontakt", re.I),
    IP: re.compile(r"\bip\b|host|server|serv(?:eur|idor)", re.I),
    CARD: re.compile(r"card|visa|karte|carte|tarjeta", re.I),
    PHONE: re.compile(r"phone|t[eé]l|call|mobil|fax|fon|appel|llam", re.I),
}

#: Kind (a place in KINDS), start and end in code points.
Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def is_valid(kind: int, text: str) -> bool:
    """Whether a matched text passes its kind's check."""
    if kind == IP:
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))
    digits = "".join(GROUP.findall(text))
    return 14 <= len(digits) <= 19 and passes_luhn(digits) if kind == CARD else kind == EMAIL or 10 <= len(digits) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Addresses around each ``@``; the steps back are linear in the text however long its words are."""
    taken, sign = 0, text.find("@")
    while sign >= 0:
        before = text[taken:sign]
        start = taken + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            yield EMAIL, start, domain.end()
        taken = domain.end() if domain else sign + 1
        sign = text.find("@", taken)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind; matches of one kind don't overlap."""
    spans = list(_emails(text))
    for kind, pattern in PATTERNS.items():
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def _number_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Groups of digits that stand close together."""
    run: list[tuple[int, int]] = []
    for match in GROUP.finditer(text):
        if run and not BETWEEN.fullmatch(text, run[-1][1], match.start()):
            yield run
            run = []
        run.append(match.span())
    if run:
        yield run


def proposed_spans(text: str) -> Iterator[Span]:
    """Every span that might be personal data: each sequence of groups of digits of a fitting length, and spelled addresses."""
    yield from _emails(text)
    if "at)" in text or "at]" in text:
        yield from ((EMAIL, *m.span()) for m in SPELLED.finditer(text))
    for run in _number_runs(text):
        for first, (start, _) in enumerate(run):
            digits = 0
            for last in range(first, len(run)):
                digits += run[last][1] - run[last][0]
                if digits > 19:
                    break
                end, gaps = run[last][1], {text[a[1] : b[0]] for a, b in pairwise(run[first : last + 1])}
                if digits >= 13 and gaps <= {" ", "-", "."}:
                    yield CARD, start, end
                if last == first + 3 and gaps == {"."}:
                    yield IP, start, end
                if 10 <= digits <= 15:
                    opened = start - 1 if start and text[start - 1] in "+(" else start
                    yield PHONE, opened - (opened and text[opened - 1 : start] == "+("), end


def describe(kind: int, text: str, start: int, end: int) -> list[float]:
    """A span's format and context in numbers."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    groups = [len(g) for g in GROUP.findall(span)] or [0]
    digits = "".join(GROUP.findall(span))
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        sum(groups), len(groups), groups[0], groups[-1], max(groups), end - start,
        passes_luhn(digits), span.startswith("+"), "(" in span, "." in span, "-" in span, len(set(digits)),
        before[-1:].isalnum(), text[end : end + 1].isalnum(), before[-1:] in "\"'=:/#", bool(CUES[kind].search(before)),
    ]


def judge(span: Span, text: str, found: list[Span]) -> tuple[float | None, bool]:
    """A proposed span's label where the patterns settle it, and whether it is open, touching nothing they found."""
    kind, start, end = span
    touching = [f for f in found if f[1] < end and start < f[2]]
    if touching:
        same = [f for f in touching if f[0] == kind]
        if span in same or kind == PHONE and any(f[2] == end and text[start] == "(" for f in same):  # as dialled within the country
            return 1.0, False
        return (None if same else 0.0), False
    joined = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    if joined or not is_valid(kind, text[start:end]):
        return 0.0, False
    return None, True


SPAN = "struct<kind:int,start:long,end:long>"
SPAN_TYPE = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
PROPOSED = "array<struct<kind:int,start:long,end:long,label:double,features:array<double>>>"
FOUND = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("base", pa.list_(SPAN_TYPE)),
    ("proposed", pa.list_(pa.struct([*SPAN_TYPE, ("label", pa.float64()), ("features", pa.list_(pa.float64()))]))),
])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            base = pattern_spans(text)
            proposed = []
            for span in dict.fromkeys(proposed_spans(text)):
                label, is_open = judge(span, text, base)
                if is_open or label is not None:
                    proposed.append(dict(zip(("kind", "start", "end", "label", "features"), (*span, label, describe(span[0], text, *span[1:])))))
            rows.append({"row": row, "doc_id": doc_id, "base": [dict(zip(("kind", "start", "end"), s)) for s in base], "proposed": proposed})
        yield pa.RecordBatch.from_pylist(rows, FOUND)


def fit_trees(spans: DataFrame) -> tuple[GBTClassificationModel, dict[int, float]] | None:
    """Trees and each kind's threshold, from labelled ``row, kind, start, label, features``; None if a label is missing.

    Every span counts, a fifth of them held out for the thresholds.  Spans that look
    alike are one row with their number, and no kind and label weighs more than
    ``MOST_WEIGHT``, so that common ones don't drown the others.
    """
    held = F.pmod(F.xxhash64("row", "kind", "start"), F.lit(5)) == 0
    alike = materialize(spans.groupBy("kind", "label", "features", held.alias("held")).agg(F.count(F.lit(1)).alias("n")), run_folder(spans.sparkSession, "personal"))
    totals = alike.groupBy("kind", "label").agg(F.least(F.lit(1.0), MOST_WEIGHT / F.sum("n")).alias("share"))
    some = alike.join(F.broadcast(totals), ["kind", "label"]).withColumn("weight", F.col("n") * F.col("share"))
    learned, held_out = some.where("NOT held"), some.where("held")
    if learned.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(labelCol="label", featuresCol="vector", weightCol="weight", maxIter=12, maxDepth=4, seed=7)
    model = trees.fit(learned.select("label", "weight", array_to_vector("features").alias("vector")))
    right = F.col("weight") * F.col("label")
    scores = scored(held_out, model).groupBy("kind", "score").agg(F.sum("weight").alias("all"), F.sum(right).alias("right"), F.sum(F.col("n") * F.col("label")).alias("found"))
    down = Window.partitionBy("kind").orderBy(F.desc("score"))
    precision = F.sum("right").over(down) / F.sum("all").over(down)
    least = scores.withColumn("precision", precision).groupBy("kind").agg(F.min(F.when(F.col("precision") >= PRECISION, F.col("score"))).alias("least"), F.sum("found").alias("found"))
    return model, {row["kind"]: max(0.5, row["least"]) for row in least.collect() if row["least"] is not None and row["found"] >= LEAST_HELD_OUT}


def scored(spans: DataFrame, model: GBTClassificationModel) -> DataFrame:
    """``spans`` with the ``score`` of their ``features``, from 0 to 1."""
    return model.transform(spans.withColumn("vector", array_to_vector("features"))).withColumn("score", vector_to_array("probability")[1])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every document (``doc_id, text``).

    Both are arrays of ``kind`` (a place in ``KINDS``), ``start`` and ``end`` in code
    points, by start and kind.  ``base`` holds what the patterns find, ``spans`` that
    and what the trees add, none of which overlaps another span.  Every row counts by
    itself, so repeated rows and rows without an id give a result each.  NULL and
    empty texts have no spans.  Texts are read once and whole; only spans are shuffled.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = materialize(texts.mapInArrow(_scan, f"row long, doc_id long, base array<{SPAN}>, proposed {PROPOSED}"), run_folder(docs.sparkSession, "personal"))
    spans = found.select("row", F.explode("proposed").alias("s")).select("row", "s.*")
    fitted = fit_trees(spans.where("label is not null"))
    if not fitted or not fitted[1]:
        return found.select("doc_id", "base", F.col("base").alias("spans"))
    model, thresholds = fitted
    least = F.create_map(*(F.lit(x) for pair in thresholds.items() for x in pair))
    accepted = scored(spans.where("label is null"), model).where(F.col("score") >= F.try_element_at(least, F.col("kind")))

    @F.pandas_udf(f"array<{SPAN}>")
    def settle(base: pd.Series, more: pd.Series) -> pd.Series:
        """The patterns' spans and, longest first, accepted ones that touch no other."""
        results = []
        for certain, added in zip(base, more):
            kept: list[Span] = []
            for span in sorted(((s["kind"], s["start"], s["end"]) for s in added), key=lambda s: (s[1] - s[2], s[1], s[0])):
                if all(span[2] <= k[1] or k[2] <= span[1] for k in kept):
                    kept.append(span)
            kept += [(s["kind"], s["start"], s["end"]) for s in certain]
            results.append([dict(zip(("kind", "start", "end"), s)) for s in sorted(kept, key=lambda s: (s[1], s[0]))])
        return pd.Series(results, dtype="object")

    more = accepted.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    joined = found.select("row", "doc_id", "base").join(more, "row", "left")
    return joined.select("doc_id", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(settle("base", F.coalesce("more", F.array()))).alias("spans"))


def count_kind(spans: Column, kind: str) -> Column:
    """How many of ``spans`` are of ``kind``, one of ``KINDS``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, parted by commas."""
    name = F.array(*(F.lit(kind) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans share the first one's."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        results = []
        for text, spans in zip(texts, found):
            parts, at = [], 0
            for span in spans if text is not None and spans is not None else ():
                if span["start"] >= at:
                    parts += [text[at : span["start"]], f"[{KINDS[span['kind']]}]"]
                at = max(at, span["end"])
            results.append(text if text is None else "".join(parts) + text[at:])
        return pd.Series(results, dtype="object")

    return replace(text, spans)
