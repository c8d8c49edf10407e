"""SimHash components against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from spendloom.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints: list[int], ids: list[int | None]) -> list[int | None]:
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {x: min((d for d, y in zip(ids, label) if x == y and d is not None), default=None) for x in label}
    return [smallest[x] for x in label]


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    base = [[word() for _ in range(rng.choice((40, 150, 400)))] for _ in range(40)]
    texts = [None, "", " \t\r\n", "One", "ONE", "İ x y\x0bz", "a b c d", "a\x0cB c  d", "word " * 50_000]
    for words in base:
        for _ in range(6):
            copy = list(words)
            copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    ids = [*range(3, len(texts) + 1), 7, None]
    rows = list(zip(ids, texts, ["x"] * len(texts)))
    got = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = [plain_fingerprint(t) for t in texts]
    want = zip(ids, (f"{p:016x}" for p in prints), plain_components(prints, ids))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert len({r.component_id for r in got}) < len(set(prints))  # some different fingerprints link


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 100)  # several blocks for each number of ones
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = random.Random(6)
    prints = {0, 2**64 - 1, 1}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(8):  # chains of small steps
            prints.add(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.near_prints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4).collect()
    held = simhash.Held(np.array(prints, np.uint64))
    place = {p: i for i, p in enumerate(signed)}
    held.connect(np.array([place[a] for a, b in links]), np.array([place[b] for a, b in links]))
    assert held.label.tolist() == plain_components(prints, list(range(len(prints))))
    assert len(links) < 12 * len(prints)


def test_no_documents(spark):
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("text", ["x", "x y z", "Ärger über A B c", "a " * 9])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)
