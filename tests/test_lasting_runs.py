"""Sequences of runs that share one catalog or one feed, and can stop between any two.  All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hashcatalog.plans import jobs
from hashcatalog.sources.tables import read_table
from tables import DAY, make_folder, sample_row, sha

RUNS = jobs.DAILY_RUNS
FIRST = RUNS[0] - 4 * DAY - 7200


@pytest.fixture(scope="module")
def folder(spark):
    samples = [sample_row(i, added=FIRST + i * 9000) for i in range(60)]
    late = sample_row(99, added=FIRST + 10)
    day = RUNS[0] // DAY
    handed_in = [
        (i, c, url, (day + d) * DAY + i) for i, (c, url, d) in enumerate([
            (b"one", "u", 1), (b"", "u", 0), (b"two", None, 0), (b"one", "u", 0), (b"invented sample 3", "v", 1), (b"two", "w", 2), (b"three", "", 0),
        ])
    ]
    return make_folder(spark, samples=[*samples, late], submissions=handed_in)


def files(root: str) -> dict[str, tuple[bytes, int]]:
    found = {}
    for at, _, names in os.walk(root):
        for name in names:
            path = os.path.join(at, name)
            if not name.startswith("."):
                with open(path, "rb") as f:
                    found[os.path.relpath(path, root)] = f.read(), os.stat(path).st_mtime_ns
    return found


def test_three_exports_equal_one_late_export(spark, folder, scratch):
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    first = jobs.resume_feed_runs(spark, folder, out=out, runs=RUNS[:1], feed_root=feed).collect()
    before = files(feed)
    lists = jobs.resume_feed_runs(spark, folder, out=out, runs=RUNS, feed_root=feed)
    after = files(feed)
    done = [r.file_name for r in first if r.complete]
    assert done and all(after[x] == before[x] for x in before if os.path.basename(x) in done)

    single = jobs.resume_feed_runs(spark, folder, runs=RUNS[-1:], feed_root=f"{scratch}/single")
    columns = ["day", "kind", "file_name", "checksum", "n_rows", "complete"]
    assert sorted(map(tuple, lists.select(columns).collect())) == sorted(map(tuple, single.select(columns).collect()))
    assert {k: v[0] for k, v in after.items()} == {k: v[0] for k, v in files(f"{scratch}/single").items()}
    assert {r.written_at for r in lists.collect()} == set(RUNS)
    for row in lists.collect():
        assert sha(after[f"{row.day}/{row.file_name}"][0]) == row.checksum


def test_current_copies_are_the_lists_as_written(spark, folder, scratch):
    """A sample that arrives late changes the catalog, but not the lists of a finished day."""
    feed, now = f"{scratch}/feed", RUNS[-1] + 10 * DAY
    run = f"{scratch}/run"
    jobs.export_daily(spark, folder, out=run, now=now, feed_root=feed)
    wanted = files(feed)
    late = read_table(spark, folder, "samples").agg(F.max("added")).first()[0]
    rows = read_table(spark, folder, "samples").collect()
    grown = make_folder(spark, samples=[*map(tuple, rows), sample_row(500, added=late)], export_manifest=[
        tuple(r) for r in spark.read.parquet(f"{run}/export_manifest.parquet").collect()
    ])
    lines = jobs.publish_current(spark, grown, now=now, feed_root=feed).where("kind = 'md5'").orderBy("line_no").collect()
    found = files(feed)
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in wanted.items()}
    assert "".join(f"{r.line}\n" for r in lines).encode() == found["catalog.current.txt"][0]
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))


def test_dated_ingest_runs(spark, folder, scratch):
    rows = jobs.resume_ingest_runs(spark, folder, out=scratch).orderBy("day").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (4, 1, 0, 3, 0, 1, 100, 102, 64),
        (2, 0, 2, 0, 0, 1, None, None, 64),
        (1, 0, 1, 0, 0, 1, None, None, 64),
    ]
    again = jobs.resume_ingest_runs(spark, folder, out=scratch).orderBy("day").collect()
    assert again == rows
    runs = [f"{scratch}/{r.day.toordinal() - 719163}" for r in rows]
    repeated = jobs.ingest_submissions(spark, folder, after=runs)
    assert {r.outcome for r in repeated.collect()} == {"empty", "known"} and repeated.where("new_source").isEmpty()


def test_no_submissions(spark):
    empty = make_folder(spark)
    assert jobs.resume_ingest_runs(spark, empty).collect() == []
    assert jobs.resume_feed_runs(spark, empty).collect() == []
