"""Runs against a search of every start and period.  All texts are made up."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from hashcatalog.llm import periodic_runs


def brute_force(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def texts(seed: int) -> list[list[int]]:
    chance = random.Random(seed)
    out = [[], [1], [1] * 11, [1] * 12, [1] * 300, [1, 2] * 6 + [1], list(range(40)) * 3, list(range(6)) * 2, list(range(5)) * 2]
    for _ in range(60):
        few = [chance.randrange(chance.choice([1, 2, 3, 30])) for _ in range(chance.randrange(1, 30))]
        text = [chance.randrange(50) for _ in range(chance.randrange(20))] + few * chance.randrange(1, 8)
        text += few[: chance.randrange(len(few) + 1)] + [chance.randrange(3) for _ in range(chance.randrange(80))]
        out.append(text)
    return out


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_a_full_search(seed):
    rows = texts(seed)
    got = periodic_runs.runs_of([np.array(x, dtype=np.uint64) + np.uint64(9) for x in rows])
    assert got == [brute_force(x) for x in rows]


def test_digests_of_documents(spark):
    line = "never touch this running line "
    rows = [
        (1, line * 4), (2, None), (3, " \t\n"), (1, line * 4), (None, "a b " * 9 + "c"), (4, "é " * 200_000),
        (5, "one two three"), (6, "start " + line * 3 + "never touch that " + "x " * 20),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = []
    for doc, text in rows:
        words = (text or "").split()
        runs = brute_force(words) if len(words) < 1000 else [(0, len(words), 1)]
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        best = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        shown = (best[0], best[1], best[2], 1000 * best[1] // best[2]) if best else (None,) * 4
        want.append((doc, len(runs), *shown, sha256(listed.encode()).hexdigest(), sha256(" ".join(kept).encode()).hexdigest(), len(words)))
    got = [tuple(x) for x in periodic_runs.run_digests(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert periodic_runs.run_digests(docs.limit(0)).collect() == []
