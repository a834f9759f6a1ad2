"""SimHash fingerprints against a plain computation, components against all pairs."""

import random

import numpy as np
import pytest
import xxhash

from cadenza.llm import simhash as module
from cadenza.llm.simhash import Forest, simhash, simhash_components


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    runs = [words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    root = dict.fromkeys(prints)
    for start in sorted(prints):
        todo = [start] if root[start] is None else []
        while todo:
            here = todo.pop()
            if root[here] is None:
                root[here] = start
                todo += [x for x in prints if root[x] is None and (prints[x] ^ prints[here]).bit_count() <= 4]
    return root


def test_fingerprints_of_odd_texts(monkeypatch):
    texts = ["", " \n", "One", "one two THREE", "one two three four", "É é x y a b\x1cc\vd\fe  f", "x " * 500, "a b c d e f g " * 30]
    for size in (4_000_000, 7):  # whole, and cut into many parts
        monkeypatch.setattr(module, "PIECE_BYTES", size)
        assert [simhash(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_trees_find_all_within_the_radius():
    draw = np.random.default_rng(3)
    centre = draw.integers(0, 1 << 63, 4, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (5, 1200)).astype(np.uint64))
    prints = np.unique(centre[draw.integers(0, 4, 1200)] ^ flips)
    tree = np.sort(draw.integers(0, 3, len(prints)))
    got = {(int(q), int(n)) for a, b in Forest(prints, tree).search(prints, tree) for q, n in zip(a, b)}
    near = (np.bitwise_count(prints[:, None] ^ prints) <= 4) & (tree[:, None] == tree)
    assert got == set(zip(*map(np.ndarray.tolist, np.nonzero(near))))


@pytest.mark.parametrize("tree", [2_000, 8])  # the second deals groups to many trees
def test_components_equal_all_pairs(spark, monkeypatch, tree):
    monkeypatch.setattr(module, "TREE", tree)
    draw = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([5, 60, 300]))
        for _ in range(25):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " ", "one", "ONE", texts[0]]
    draw.shuffle(texts)
    rows = [(i, t, i % 3) for i, t in enumerate(texts)]
    got = simhash_components(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, component_id int")).collect()
    assert len(got) == len(rows) + 1
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert all(r.fingerprint == f"{prints[r.doc_id]:016x}" for r in got)
    assert {r.doc_id: r.component_id for r in got} == plain_components(prints)


def test_rows_without_an_id_and_empty_tables(spark):
    rows = [(None, "same text"), (7, "same text"), (None, "alone here")]
    got = simhash_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("7", "7"), ("None", "7"), ("None", "None")]
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
