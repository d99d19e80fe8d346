"""Clusters, similar samples, merged rows and busy hours against plain versions.  All rows are made up."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from compare import assert_same, duck
from hashcatalog.functions.graphs import connected_components
from hashcatalog.operators import load, relations
from hashcatalog.plans import jobs, reports
from hashcatalog.sources.tables import read_table
from tables import make_folder, sample_row


def groups(links, ids):
    """The smallest id that links reach, by merging sets one link at a time."""
    root = {x: x for x in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in ids}


def test_components_of_random_graphs_and_a_chain(spark):
    chance = random.Random(3)
    links = [(chance.randrange(400), chance.randrange(400)) for _ in range(180)]
    chain = list(range(1000, 2000))
    chance.shuffle(chain)
    links += list(zip(chain, chain[1:]))
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    ends = {x for a, b in links if a != b for x in (a, b)}
    assert {r.id: r.component for r in found} == groups(links, ends) and len(found) == len(ends)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_source_clusters_equal_merged_sets(spark, request, tables):
    folder = request.getfixturevalue(tables)
    samples = read_table(spark, folder, "samples").select("id", "sha256").collect()
    ids = {r.id for r in samples}
    first, links = {}, []
    rows = [(r.id, ("url", r.source)) for r in read_table(spark, folder, "sample_sources").collect() if r.id in ids and r.source]
    for i, key in rows + [(r.id, r.sha256) for r in samples]:
        links.append((first.setdefault(key, i), i))
    want = groups(links, ids)
    sizes = {}
    for x in want.values():
        sizes[x] = sizes.get(x, 0) + 1
    got = reports.shared_source_clusters(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted((i, c, sizes[c]) for i, c in want.items())


def signatures(ssdeep: str):
    block, one, two = ssdeep.split(":", 2)
    cut = []
    for text in (one, two):
        kept = ""
        for c in text:
            kept += "" if kept.endswith(3 * c) else c
        cut.append(kept)
    return [(int(block), cut[0]), (2 * int(block), cut[1])]


def stretch(a: str, b: str) -> int:
    return max((n for n in range(len(a) + 1) for i in range(len(a) - n + 1) if a[i : i + n] in b), default=0)


@pytest.mark.parametrize("crowd", [4096, 5])
def test_similar_samples_equal_all_pairs(spark, crowd):
    chance = random.Random(5)
    pieces = ["".join(chance.choices("abAB/+", k=8)) for _ in range(12)]
    rows = []
    for i in range(90):
        one = "SHARED+" * (i % 3 == 0) + "".join(chance.choices(pieces, k=3)) + "y" * chance.randrange(12)
        rows.append((i, f"{3 * 2 ** (i % 3)}:{one}:{''.join(chance.choices(pieces, k=2))}"))
    want = []
    for (a, x), (b, y) in combinations(rows, 2):
        most = max((stretch(s, t) for p, s in signatures(x) for q, t in signatures(y) if p == q), default=0)
        if most >= 7:
            want.append((a, b, most))
    samples = spark.createDataFrame([*rows, (900, None), (901, "3::"), (902, "broken")], "id long, ssdeep string")
    assert sorted(map(tuple, relations.similar_samples(samples, crowd).collect())) == want


def test_similar_samples_broadcast_no_index(spark):
    samples = spark.createDataFrame([(i, "3:sharedpiece:short") for i in range(3)], "id long, ssdeep string")
    pairs = relations.similar_samples(samples)
    assert len(pairs.collect()) == 3
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_merged_catalog_equals_sql_and_a_rerun_merges_nothing(spark, request, scratch, tables):
    folder = request.getfixturevalue(tables)
    run = f"{scratch}/run"
    assert_same(jobs.merge_duplicate_samples(spark, folder, out=run), duck(folder), relations.MERGE_DUPLICATE_SAMPLES_SQL)
    again = jobs.merge_duplicate_samples(spark, folder, after=[run])
    assert again.where("n_merged > 1").isEmpty()


def test_sources_move_to_the_kept_sample(spark):
    rows = [sample_row(5, b"same", pending=1), sample_row(9, b"same", ftype="PE32"), sample_row(7, b"other")]
    sources = [(9, "u", 30), (5, "u", 40), (9, "v", 1), (7, "u", 2), (99, "gone", 3), (99, "gone", 4)]
    folder = make_folder(spark, samples=rows, sample_sources=sources)
    result = relations.merge_duplicate_samples(read_table(spark, folder, "samples"), read_table(spark, folder, "sample_sources"))
    assert sorted(map(tuple, result.sources.collect())) == [(5, "u", 30), (5, "v", 1), (7, "u", 2), (99, "gone", 3)]
    assert {r.id: (r.ftype, r.pending) for r in result.samples.collect()} == {5: ("PE32", 0), 7: ("data", 0)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_busiest_hours(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(reports.peak_api_load(spark, folder), duck(folder), load.PEAK_API_LOAD_SQL)
