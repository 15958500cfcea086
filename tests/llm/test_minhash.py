"""MinHash near-duplicates against a comparison of all pairs, and the promises of the sketches."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from gavel.llm import minhash

SCHEMA = "doc_id long, text string, component string, band long, label string"


def made_texts(seed: int) -> list[str | None]:
    """Invented texts: families of copies with few and many changed words, blanks, short and repeated ones."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "two words", "same " * 40, "same " * 41, "é " * 9]
    for _ in range(15):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([6, 60, 150, 300]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


def plain(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    low = {i: i for i, _ in rows}
    for _ in rows:
        for (a, _), x in zip(rows, sets):
            for (b, _), y in zip(rows, sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    low[a] = low[b] = min(low[a], low[b])
    return {i: (len(x), low[i]) for (i, _), x in zip(rows, sets)}


@pytest.mark.parametrize("seed, tile", [(1, minhash.TILE), (2, 60)])
def test_groups_match_all_pairs(spark, seed, tile):
    rows = list(enumerate(made_texts(seed)))
    docs = spark.createDataFrame([(*r, "clash", 0, "clash") for r in [*rows, rows[5]]] + [(None, rows[9][1], "", 0, "")], SCHEMA)
    found = minhash.near_duplicates(docs.repartition(3), tile=tile).collect()
    want = plain(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == want
    assert len(found) == len(rows) + 2 and len({c for _, c in want.values()}) < len(rows) - 5
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table_has_no_rows(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketches_fill_and_estimate_the_similarity():
    rng = np.random.default_rng(4)
    for size in (1, 3, 50, 2000):
        pool = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        a, b = np.unique(pool[:size]), np.unique(pool[size // 4:size + size // 4])
        rows = minhash.sketches(np.concatenate([a, b, a]), np.cumsum([0, len(a), len(b), len(a)]), 216)
        assert (rows != minhash.EMPTY).all() and (rows[0] == rows[2]).all()
        real = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs((rows[0] == rows[1]).mean() - real) < 0.15


def test_tiles_join_groups_only_through_links():
    sets = [np.arange(x, x + 100) for x in (0, 5, 10, 15, 60, 300)]
    values, first = np.concatenate(sets).astype(np.uint64), np.arange(0, 601, 100)
    links = minhash.tile_links(values, first, np.arange(6), 85)
    joined = [{0}, {1}, {2}, {3}]
    for a, b in links:
        assert abs(a - b) == 1 and max(a, b) < 4  # neighbours share 95 of 105
    assert len(links) == len(joined) - 1
    assert minhash.tile_links(values, first, np.zeros(6, int), 85) == []
