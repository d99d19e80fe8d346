"""Repairs, hash sets, hash lookups and byte patterns.  All objects are made up."""

from __future__ import annotations

import hashlib
import os

import pytest

from compare import assert_same, duck
from hashcatalog.operators import feeds
from hashcatalog.plans import jobs, reports
from hashcatalog.sources import lookup, textfiles
from hashcatalog.sources.tables import read_table
from tables import make_folder, sample_row, sha, shard


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_repairs_follow_the_tables(spark, request, scratch, tables):
    folder = request.getfixturevalue(tables)
    blobs, samples, submissions, responses = (read_table(spark, folder, x).collect() for x in ("blobs", "samples", "submissions", "responses"))
    received = {sha(bytes(r.content)): len(r.content) for r in [*submissions, *responses] if r.content}
    held = {r.sha256: bytes(r.content) for r in blobs}
    ids, pending = {}, set()
    for r in samples:
        ids[r.sha256] = min(ids.get(r.sha256, r.id), r.id)
        if r.pending == 1:
            pending.add(r.sha256)
    want = {}
    for h in set(held) | pending:
        sound = h in held and held[h] and sha(held[h]) == h
        before = "missing" if h not in held else "sound" if sound else "damaged"
        if before != "sound" or h not in ids:
            after = "sound" if sound or h in received else before
            want[h] = [before, after, received[h] if before != "sound" and h in received else len(held[h]) if h in held else None, ids.get(h)]
    stray = sorted(h for h, x in want.items() if x[1] == "sound" and x[3] is None)
    for i, h in enumerate(stray, 1):
        want[h][3] = max(r.id for r in samples) + i
    run = f"{scratch}/run"
    got = jobs.repair_store(spark, folder, out=run).collect()
    assert {r.sha256: list(r)[1:] for r in got} == want and len(got) == len(want)
    again = jobs.repair_store(spark, folder, after=[run]).collect()
    assert {r.sha256 for r in again} == {h for h, x in want.items() if x[1] != "sound"}


def test_restored_and_adopted_objects(spark, scratch):
    lost, stray = b"lost and found", b"%PDF-1.4 nobody knows me"
    folder = make_folder(
        spark, samples=[sample_row(4, lost, pending=1)], blobs=[(sha(lost), shard(sha(lost)), b"lost a"), (sha(stray), shard(sha(stray)), stray)],
        responses=[(1, 404, lost, None)],
    )
    jobs.repair_store(spark, folder, out=scratch)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/blobs.parquet").collect()] == [(sha(lost), shard(sha(lost)), lost)]
    row = spark.read.parquet(f"{scratch}/samples.parquet").collect()
    assert [(r.id, r.sha256, r.md5, r.pending) for r in row] == [(5, sha(stray), hashlib.md5(stray).hexdigest(), 1)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_full_hash_sets(spark, request, scratch, tables):
    folder = request.getfixturevalue(tables)
    sets = jobs.export_full_hash_sets(spark, folder, feed_root=scratch)
    assert_same(sets, duck(folder), feeds.EXPORT_FULL_HASH_SETS_SQL)
    rows = {r.kind: r for r in sets.collect()}
    with open(os.path.join(scratch, "catalog.full.hashes.txt")) as f:
        assert f.read() == "".join(f"{rows[k].checksum}  {rows[k].file_name}\n" for k in ("all", "md5", "sha1", "sha256"))
    for r in rows.values():
        with open(os.path.join(scratch, r.file_name), "rb") as f:
            data = f.read()
        assert (sha(data), len(data)) == (r.checksum, r.n_bytes)


def test_full_hash_sets_of_an_empty_catalog(spark, scratch):
    sets = jobs.export_full_hash_sets(spark, make_folder(spark), feed_root=scratch).collect()
    assert sorted((r.n_rows, r.n_bytes, r.checksum) for r in sets) == [(0, 0, sha(b""))] * 4
    assert os.path.getsize(os.path.join(scratch, "catalog.full.sha1.txt")) == 0


def test_a_lookup_copy_serves_lists_without_a_shuffle(spark, scratch):
    rows = [sample_row(3, b"a", added=9), sample_row(1, b"a", added=5), sample_row(2, b"b")]
    folder = make_folder(spark, samples=rows, sample_sources=[(1, "u", 1), (3, "u", 2), (3, "v", 1)])
    a, b = (hashlib.md5(x).hexdigest() for x in (b"a", b"b"))
    lines = spark.createDataFrame([(f" {a.upper()}\t",), (a,), (sha(b"b"),), ("f" * 40,), ("short",)], "line string")
    want = {(a, "md5", 2, 1, 1, 5, 2), (sha(b"b"), "sha256", 1, 1, 2, rows[2][4], 0), ("f" * 40, "sha1", 1, 0, None, None, 0), ("short", None, 1, 0, None, None, 0)}
    path = f"{scratch}/lookup"
    for _ in range(2):  # the second list opens what the first one wrote
        assert {tuple(r) for r in jobs.match_hash_lists(spark, folder, lines, path).collect()} == want

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        copy = lookup.open_lookup(spark, path)
        listed = spark.createDataFrame([(a,), (b,)], "hash string")
        plan = copy.join(listed, "hash")._jdf.queryExecution().sparkPlan().toString(), copy.join(listed, "hash")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan[1].count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan[1]


def test_patterns_equal_a_search_of_every_offset(spark, sf001):
    patterns = {"echo": "61??61", "any": "????", "tag": "3c2f????", "dot": "2e0a"}
    want = set()
    for r in read_table(spark, sf001, "blobs").limit(60).collect():
        for name, text in patterns.items():
            parts = [None if text[i : i + 2] == "??" else int(text[i : i + 2], 16) for i in range(0, len(text), 2)]
            data = bytes(r.content)
            at = [i for i in range(len(data) - len(parts) + 1) if all(p is None or data[i + k] == p for k, p in enumerate(parts))]
            if at:
                want.add((name, r.sha256, len(at), at[0]))
    got = {tuple(r)[:4] for r in reports.hunt_byte_patterns(spark, sf001, patterns).collect()}
    digests = {x[1] for x in want}
    assert {x for x in got if x[1] in digests} == want


def test_a_list_of_digests_reaches_its_writer_at_half_its_size(spark, monkeypatch):
    seen, written = [], textfiles._written
    monkeypatch.setattr(textfiles, "_written", lambda segments, *rest: seen.append(segments) or written(segments, *rest))
    lines = spark.range(20_000).selectExpr("'all' AS kind", "sha2(string(id), 256) AS line")
    found = textfiles.ordered_checksums(lines, ["kind"], ["line"], "line").collect()
    want = "".join(sorted(f"{hashlib.sha256(str(i).encode()).hexdigest()}\n" for i in range(20_000))).encode()
    assert [tuple(r) for r in found] == [("all", sha(want), 20_000, len(want))]
    assert sum(len(r["data"]) for r in seen[0].collect()) < 0.6 * len(want)
