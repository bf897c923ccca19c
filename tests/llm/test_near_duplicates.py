"""SimHash groups against direct comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tradeshare.llm import simhash
from tradeshare.llm.components import connected_components
from tradeshare.llm.simhash import near_duplicates, near_groups

SCHEMA = "doc_id long, text string, fp string"


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    words = [w for w in words.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(values, near):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if near(values[i], values[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def made_up_docs():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=5)) for _ in range(300)]
    docs = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([4, 60, 300]))
        for _ in range(rng.choice([1, 1, 6])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append(" ".join(copy))
    return docs + [None, "", " \n", "One", "one", "ONE  two", "x " * 50_000, "É é a"]


def test_groups_equal_direct_comparison(spark):
    texts = made_up_docs()
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fp, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    fps = [plain_fingerprint(t) for t in texts]
    root = components(fps, lambda a, b: (a ^ b).bit_count() <= 3)
    assert len(got) == len(texts)
    for i, fp in enumerate(fps):
        assert got[i][0] % 2**64 == fp
        assert got[i][1] == root[i]


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d", None), (7, "a b c d", None), (7, "a b c d", None), (7, None, None)]
    got = sorted((r.doc_id or -1, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(-1, 7), (7, 7), (7, 7), (7, 7)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_bit_sliced_groups_equal_popcounts(radius):
    rng = np.random.default_rng(radius)
    seeds = rng.integers(0, 2**64, 12, dtype=np.uint64)
    fps = np.array([int(rng.choice(seeds)) ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 4))) for _ in range(150)], np.uint64)
    bucket = np.sort(rng.integers(0, 5, len(fps)))
    near = lambda a, b: a[1] == b[1] and (a[0] ^ b[0]).bit_count() <= radius
    assert near_groups(fps, bucket, radius).tolist() == components([(int(f), int(b)) for f, b in zip(fps, bucket, strict=True)], near)


def test_large_buckets_are_compared_in_slabs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLAB", 8)
    rng = random.Random(1)
    fps = sorted({sum(1 << b for b in rng.sample(range(40), rng.choice([0, 2, 5, 6]))) for _ in range(120)})
    links = simhash.near_links(spark.createDataFrame([(f,) for f in fps], "fp long"), 3)
    found = {r.node: r.root for r in connected_components(links).collect()}
    root = components(fps, lambda a, b: (a ^ b).bit_count() <= 3)
    assert [found.get(f, f) for f in fps] == [fps[r] for r in root]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 400)] + [(5, k) for k in range(500, 900)] + [(3, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {i: 100 for i in range(100, 401)} | {k: 5 for k in [5, *range(500, 900)]}
