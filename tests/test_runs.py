"""Jobs that go on from earlier runs, publish once, and keep object bytes where they are.  All content is invented."""

from __future__ import annotations

import glob
import os
import tracemalloc

import pytest
from tables import DAY, NOW, make_folder, sample_row, sha, shard

from hashcatalog.functions.fuzzy import fuzzy_digest
from hashcatalog.functions.joins import filtered_joins
from hashcatalog.operators import enrichment
from hashcatalog.plans import jobs
from hashcatalog.sources.tables import read_table
from hashcatalog.sources.textfiles import arrow_uri, with_scheme


def test_a_second_ingest_goes_on_from_the_first(spark, scratch):
    first = make_folder(spark, samples=[sample_row(7)], submissions=[(1, b"one", "https://a.example/", NOW)])
    second = make_folder(spark, samples=[sample_row(7)], submissions=[(2, b"two", None, NOW), (3, b"one", "https://a.example/", NOW)])
    run = f"{scratch}/first"
    assert [r.sample_id for r in jobs.ingest_submissions(spark, first, out=run).collect()] == [8]
    found = {r.submission_id: r for r in jobs.ingest_submissions(spark, second, out=f"{scratch}/second", after=[run]).collect()}
    # The run publishes no submissions, so the second batch is the folder's own.
    assert (found[2].sample_id, found[2].outcome) == (9, "new")
    assert (found[3].sample_id, found[3].outcome, found[3].new_source) == (8, "known", False)


def test_accepted_bodies_go_on_to_the_catalog(spark, scratch, sf001):
    done = jobs.process_url_tasks(spark, sf001, out=f"{scratch}/tasks")
    placed = jobs.ingest_submissions(spark, sf001, out=f"{scratch}/ingest", after=[f"{scratch}/tasks"])
    assert placed.count() == done.where("outcome = 'ok'").count() > 0


def test_two_exports_fill_one_feed(spark, scratch):
    start = NOW - NOW % DAY - 10 * DAY
    folder = make_folder(spark, samples=[sample_row(i, added=start + i * DAY) for i in range(3)])
    feed = f"{scratch}/feed"
    current = f"{feed}/catalog.current.sha256.txt"
    shown = []
    for k, after in ((1, []), (2, [f"{scratch}/run1"])):
        days = jobs.export_daily(spark, folder, out=f"{scratch}/run{k}", now=start + k * DAY, after=after, feed_root=feed)
        assert days.select("day").distinct().count() == 1
        shown.append(open(current).read())
    assert shown == [sample_row(0)[3] + "\n", sample_row(1)[3] + "\n"]
    assert len(glob.glob(f"{feed}/*/hashes.txt")) == 2


def test_a_job_that_stops_half_way_publishes_nothing(spark, scratch, monkeypatch):
    folder = make_folder(spark, samples=[sample_row(1)], submissions=[(1, b"one", None, NOW)])

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "run_enrichment", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.upload_to_enriched_catalog(spark, folder, out=f"{scratch}/out")
    assert os.path.isdir(f"{scratch}/out/ingest") and not glob.glob(f"{scratch}/out/**/_PUBLISHED", recursive=True)


def test_objects_without_a_pending_sample_are_dropped_in_the_scan(spark):
    data = b"invented"
    folder = make_folder(spark, samples=[sample_row(1, data, pending=1)], blobs=[(sha(data), shard(sha(data)), data)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with filtered_joins(spark):
            found = enrichment.enrich_pending(read_table(spark, folder, "samples"), read_table(spark, folder, "blobs"))
            plan = found._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "might_contain" in plan


def test_paths_are_on_the_filesystem_that_spark_uses(spark):
    assert with_scheme(spark, "/data/x") == "file:/data/x"
    assert arrow_uri("s3a://bucket/key") == "s3://bucket/key"


def test_fuzzy_digest_of_a_large_object_needs_little_memory():
    data = os.urandom(1 << 16) * 256
    tracemalloc.start()
    try:
        fuzzy_digest(data)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()
