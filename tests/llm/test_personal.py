"""Personal data in made-up texts: patterns against plain regular expressions, and spans that only the trees find."""

from __future__ import annotations

import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.llm import personal

SCHEMA = "doc_id long, text string, base string, row long"


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match[0])

    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(kind, m.start(), m.end()) for kind, (pattern, check) in enumerate(checks) for m in re.finditer(pattern, text) if check(m)]
    return sorted(found, key=lambda s: (s[1], s[0]))


def test_patterns_match_plain_expressions():
    rng = random.Random(4)
    parts = ["a", "é", "@", ".", "..", "@b.c", "x-y@z", "+1", "(", ") ", "12", "255", "256", "4539578763621486", " ", "-", "1.2.3.4", "+", "_", "555-0100"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))
        assert personal.pattern_spans(text) == plain_spans(text), text


def made_up_card(rng: random.Random) -> str:
    start = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(start + d for d in "0123456789" if personal.passes_luhn(start + d))


def test_numbers_side_by_side_are_found(spark):
    rng = random.Random(5)

    def phone() -> str:
        return f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"

    texts = [f"note {rng.choice([phone, lambda: made_up_card(rng)])()} for {rng.randint(10**15, 10**16)}x and v{rng.randint(1, 9)}.0" for _ in range(1500)]
    number, card = phone(), made_up_card(rng)
    texts += [f"call {number} {card} now", None, "", "no numbers here", "y" * 300_000 + "@"]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)] + [(None, f"call {number}", "x", 7)] * 2
    found = personal.find_personal_data(spark.createDataFrame(rows, SCHEMA))
    listed = found.select("doc_id", personal.listed(F.col("base")).alias("base"), personal.listed(F.col("spans")).alias("spans")).collect()
    got = {r["doc_id"]: (r["base"], r["spans"]) for r in listed}
    assert len(listed) == len(rows)
    assert got[1500] == ("", f"phone:5:{5 + len(number)},card:{6 + len(number)}:{22 + len(number)}")
    assert got[None][1] == f"phone:5:{5 + len(number)}"
    assert all(got[i] == ("", "") for i in range(1501, 1505))


def test_trees_learn_from_every_span(spark):
    """Right spans that differ from wrong ones only after the first 4000 by hash."""
    spans = spark.range(12_000).select(F.col("id").alias("row"), F.lit(0).alias("kind"), F.col("id").alias("start"), (F.col("id") % 2).cast("double").alias("label"))
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("row", "kind", "start")))
    differs = F.when((F.col("label") == 1) & (place > 4000), 1.0).otherwise(0.0)
    fitted = personal.fit_trees(spans.withColumn("features", F.array(differs)))
    assert fitted and list(fitted[1]) == [0]


def test_redacted_text(spark):
    docs = spark.createDataFrame([(1, "écris à a.b@c.de, merci", "x", 7), (2, None, "x", 7)], SCHEMA)
    found = personal.find_personal_data(docs).drop("base")
    texts = docs.join(found, "doc_id").select("doc_id", personal.redact(F.col("text"), F.col("spans")).alias("text")).collect()
    assert {r["doc_id"]: r["text"] for r in texts} == {1: "écris à [email], merci", 2: None}


def test_empty_table(spark):
    assert personal.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
