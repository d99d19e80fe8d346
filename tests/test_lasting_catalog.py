"""The stored catalog after a run equals the three jobs one after another, and other files are left alone."""

from __future__ import annotations

import os

from hashcatalog.plans import jobs, lasting
from hashcatalog.sources.tables import read_table
from tables import make_folder, sample_row, sha


def files(root: str) -> dict[str, int]:
    return {os.path.join(at, x): os.stat(os.path.join(at, x)).st_mtime_ns for at, _, names in os.walk(root) for x in names if x.startswith("part-")}


def test_catalog_equals_the_jobs_in_turn(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    root = f"{scratch}/catalog"
    changed = lasting.update_lasting_catalog(spark, folder, out=f"{scratch}/one", root=root, width=50).collect()
    runs = [f"{scratch}/{x}" for x in ("ingest", "enrich", "sizes")]
    jobs.ingest_submissions(spark, folder, out=runs[0])
    jobs.enrich_pending(spark, folder, out=runs[1], after=runs[:1])
    jobs.backfill_sizes(spark, folder, out=runs[2], after=runs[:2])
    want = {r.id: r for r in read_table(spark, runs[2], "samples").collect()}
    got = {r.id: r for r in lasting.read_lasting(spark, root, "samples").collect()}
    assert got == want

    given = {r.id: r for r in read_table(spark, folder, "samples").collect()}
    changes = {}
    for i, r in want.items():
        if i not in given:
            changes[i] = "new"
        elif r != given[i]:
            changes[i] = "enriched" if r.pending != given[i].pending else "sized"
    assert {r.id: r.change for r in changed} == changes and len(changed) == len(changes)
    assert all((r.sha256, r.pending, r.size) == (want[r.id].sha256, want[r.id].pending, want[r.id].size) for r in changed)

    before = files(root)
    assert lasting.update_lasting_catalog(spark, folder, out=f"{scratch}/two", root=root, width=50).collect() == []
    assert files(root) == before


def test_only_changed_ranges_are_rewritten_and_a_run_can_be_repeated(spark, scratch):
    samples = [sample_row(i) for i in range(30)] + [sample_row(35, b"later", size=None)]
    listing = [(f"a/{sha(b'later')}", 5)]
    folder = make_folder(spark, samples=samples, object_listing=listing, submissions=[(1, b"brand new", "u", 9)])
    root = f"{scratch}/catalog"
    lasting.create_catalog(spark, folder, root, width=10)
    before = files(f"{root}/samples.parquet")
    for _ in range(2):
        rows = lasting.update_lasting_catalog(spark, folder, out=f"{scratch}/run", root=root, width=10).collect()
        assert sorted((r.id, r.change, r.pending, r.size) for r in rows) == [(35, "sized", 0, 5), (36, "new", 0, 9)]
        after = files(f"{root}/samples.parquet")
        assert {x for x in before if after.get(x) == before[x]} == {x for x in before if "id_range=3" not in x}
        assert lasting.read_lasting(spark, root, "samples").count() == 32
        assert [tuple(r) for r in lasting.read_lasting(spark, root, "sample_sources").collect()] == [(36, "u", 9)]
        assert [bytes(r.content) for r in lasting.read_lasting(spark, root, "blobs").collect()] == [b"brand new"]
