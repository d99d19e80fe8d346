"""Distributed helpers against brute-force Python versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hashcatalog.functions.digests import digest_from_key
from hashcatalog.functions.ordering import numbered


def test_numbered_matches_row_number_under_skew(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else f"g{rng.randrange(40)}"
        rows.append((i, group, rng.randrange(500)))
    df = spark.createDataFrame(rows, "id long, grp string, added long")
    got = {r.id: r.row_no for r in numbered(df, order=["added", "id"], group=["grp"], num_partitions=16).collect()}
    expected = {}
    by_group: dict[str, list] = {}
    for i, g, a in rows:
        by_group.setdefault(g, []).append((a, i))
    for g, members in by_group.items():
        for n, (_, i) in enumerate(sorted(members), start=1):
            expected[i] = n
    assert got == expected


def test_numbered_without_groups_is_a_dense_global_rank(spark):
    rng = random.Random(5)
    keys = rng.sample(range(10**6), 2000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.rank for r in numbered(df, order=["k"], out="rank", num_partitions=7).collect()}
    assert got == {k: n for n, k in enumerate(sorted(keys), start=1)}


WHITE = " \t\n\r\x0b\x0c"


def _keys_around_digests(n: int, seed: int = 9) -> list[tuple[str, str | None]]:
    """Keys built around a known digest, each with the digest it should give."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        digest = "".join(rng.choices("0123456789abcdef", k=64))
        folder = rng.choice(["", "abc/def/012/", "legacy/", "a/b/"])
        shown = rng.choice([digest, digest.upper()]) + rng.choice(["", *WHITE])
        broken = rng.choice([digest[:-1], digest + "0", digest + ".meta", digest + "/", "g" + digest[1:]])
        good = rng.random() < 0.6
        out.append((folder + (shown if good else broken), digest if good else None))
    return out


def test_digest_from_key_finds_the_digest_a_key_was_built_from(spark):
    pairs = _keys_around_digests(600)
    df = spark.createDataFrame([(k,) for k, _ in pairs], "key string")
    assert [r.d for r in df.select(digest_from_key(F.col("key")).alias("d")).collect()] == [d for _, d in pairs]


def test_retention_cutoffs():
    import datetime as dt

    from hashcatalog.functions.calendar import retention_cutoffs

    c = retention_cutoffs(1782907200)
    assert c == {"raw": 1780315200, "ip": 1775131200, "user_day": dt.date(2025, 7, 1)}
