"""SimHash groups, packing, decontamination and toxicity on small made-up documents."""

import os
import random

import numpy as np
import pytest
import xxhash

from tidemark.llm import decontamination, packing, simhash, toxicity

SCHEMA = "doc_id long, text string, shard string, hash long"


def frame(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition():
    for text in (None, "", "One", "Éa B c", prose(1, 300), "x x x x x"):
        assert simhash.fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_shard_links_reach_what_all_pairs_reach():
    rng = random.Random(3)
    values = [0]
    while len(values) < 120:
        values.append(rng.choice(values) ^ 1 << rng.randrange(16) ^ 1 << rng.randrange(16))
    members = [(v, i) for i, v in enumerate(dict.fromkeys(values))]
    apart = np.array([[(a ^ b).bit_count() <= 2 for a, _ in members] for b, _ in members])
    want = np.arange(len(members))
    for _ in members:
        want = np.where(apart, want[None, :], len(members)).min(1)
    got = dict(simhash.shard_links(members, 2))
    assert [got.get(i, i) for i in range(len(members))] == want.tolist()


def test_near_duplicates_keep_one_of_each_group(spark):
    base = prose(5, 4000)
    texts = [base, base + " end", base, None, "", prose(6, 50), "  ", prose(7, 50)]
    rows = simhash.near_duplicate_groups(frame(spark, texts)).collect()
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    prints = [plain_fingerprint(t) for t in texts]
    want = {i: min(j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for i, p in enumerate(prints)}
    assert groups == want
    kept = simhash.keep_one_per_group(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "shard", "hash"]
    assert {r["doc_id"] for r in kept.collect()} == set(want.values())


def test_layouts_use_every_piece_and_fit():
    rng = random.Random(1)
    for capacity, n in ((64, 500), (50, 7), (4096, 3000)):
        counts: dict[int, int] = {}
        for _ in range(n):
            length = min(capacity, int(rng.expovariate(6 / capacity)) + 1)
            counts[length] = counts.get(length, 0) + 1
        used: dict[int, int] = {}
        layouts = packing.plan_layouts(counts, capacity)
        for copies, parts in layouts:
            assert copies > 0 and sum(length * each for length, each in parts) <= capacity
            for length, each in parts:
                used[length] = used.get(length, 0) + copies * each
        assert used == counts
        total = sum(length * each for length, each in counts.items())
        assert sum(copies for copies, _ in layouts) <= total / capacity * 1.02 + 2


def test_packing_places_tokens_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Hello, World!", prose(8, 400), prose(9, 90), prose(8, 400), "a b's <|endoftext|> É"]
    rows = packing.pack_documents(frame(spark, texts), path, capacity=128).collect()
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    plain = packing.Tokenizer.from_file(path)
    lengths = {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    assert {i: sum(r["length"] for r in rows if r["doc_id"] == i) for i in lengths} == lengths


def test_items_are_found_inside_long_documents(spark):
    item, other = prose(20, 30), prose(21, 12)
    words = item.split()
    texts = [prose(22, 3000) + " " + item.upper() + ", " + prose(23, 500), " ".join(words[:20]), prose(24, 40), None, "", other, " ".join(words[:28])]
    items = spark.createDataFrame([(1, item, "x"), (2, other, "x"), (3, None, "x"), (None, item, "x"), (4, "", "x")], "item_id long, text string, doc_id string")
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in decontamination.contained_items(frame(spark, texts), items).collect()}
    assert found == {(0, 1): 1.0, (5, 2): 1.0, (6, 1): 24 / 26}
    left = decontamination.without_benchmark_items(frame(spark, texts), items)
    assert {r["doc_id"] for r in left.collect()} == {1, 2, 3, 4}


def test_toxicity_of_held_out_texts(spark):
    # Made-up insults in made-up prose.
    insults = ["zorgface", "blunderhead", "wretchling", "snotgoblin"]

    def text(seed: int, toxic: bool) -> bytes:
        words, rng = prose(seed, 80).split(), random.Random(seed)
        if toxic:
            for _ in range(5):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        return " ".join(words).encode()

    model = toxicity.train([text(i, i % 2 == 0) for i in range(400)], [i % 2 == 0 for i in range(400)])
    scores = np.array(model.scores([text(i, i % 2 == 0) for i in range(1000, 1200)]))
    assert ((scores >= 0.5) == (np.arange(200) % 2 == 0)).mean() >= 0.95
    rows = toxicity.score_documents(frame(spark, [None, "", "plain"]), model).collect()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == 0 for r in rows)


@pytest.mark.parametrize("operator", [simhash.near_duplicate_groups, simhash.keep_one_per_group])
def test_empty_tables(spark, operator):
    assert operator(frame(spark, [])).count() == 0


def test_a_word_before_a_full_stop_or_comma_is_encoded_once(monkeypatch):
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    plain, encoded = tokenizer.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, words, **options):
            encoded.extend(words)
            return plain.encode_batch_fast(words, **options)

    monkeypatch.setattr(tokenizer, "tokenizer", Recorder())
    texts = ["Tree. tree, tree it's. x1. 1, ... ., \u00e9. e\u0301, <|endoftext|>.", "tree. Other,"]
    for text, ids in zip(texts, tokenizer.ids([text.encode() for text in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1]
    assert [word for word in encoded if "tree" in word] == ["tree"] and "other," not in encoded
