"""Streams equal their batch jobs, across a restart and a replayed micro-batch.

Input tables are split into several files so that each micro-batch takes
one; the stream first sees some files, is restarted after more arrive, and
finally a batch is replayed by removing its commit from the stream's own
checkpoint (as if the driver died after the sink wrote but before the
commit).
"""

from __future__ import annotations

import glob
import os
import shutil
from hashlib import sha256

from pyspark.sql import functions as F

from hashcatalog.operators import enrichment, ingest, tasks
from hashcatalog.sources.tables import read_table
from hashcatalog.streaming import streams


def _split(spark, source_folder, name, target_folder, parts):
    """Write table ``name`` as ``parts`` files under a staging folder; returns their paths."""
    staging = os.path.join(target_folder, "_staging", name)
    df = read_table(spark, source_folder, name)
    key = df.columns[0]
    df.repartitionByRange(parts, key).write.parquet(staging)
    return sorted(glob.glob(os.path.join(staging, "part-*.parquet")))


def _arrive(files, folder, name):
    dest = os.path.join(folder, f"{name}.parquet")
    os.makedirs(dest, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(dest, os.path.basename(f)))


def _copy_tables(source, target, names):
    for n in names:
        shutil.copy(os.path.join(source, f"{n}.parquet"), os.path.join(target, f"{n}.parquet"))


def _drop_last_commit(out):
    commits = sorted(glob.glob(os.path.join(out, "checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_daily_call_counts_stream_restart_and_replay(spark, sf001, scratch):
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    files = _split(spark, sf001, "api_calls", scratch, 3)
    out = os.path.join(scratch, "out")
    run = {"out": out, "max_files_per_trigger": 1}
    _arrive(files[:2], folder, "api_calls")
    streams.stream_daily_call_counts(spark, folder, **run)
    _arrive(files[2:], folder, "api_calls")
    streams.stream_daily_call_counts(spark, folder, **run)
    _drop_last_commit(out)
    result = streams.stream_daily_call_counts(spark, folder, **run)

    calls = read_table(spark, sf001, "api_calls")
    expected = (
        calls.filter(F.col("ts").isNotNull())
        .groupBy(F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")).alias("day"), "endpoint", "user_id")
        .agg(F.count(F.lit(1)).alias("call_count"))
    )
    assert sorted(result.collect(), key=str) == sorted(expected.collect(), key=str)


def test_ingest_stream_matches_batch_with_relaxations(spark, sf001, scratch):
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    _copy_tables(sf001, folder, ["samples", "sample_sources"])
    files = _split(spark, sf001, "submissions", scratch, 3)
    out = os.path.join(scratch, "out")
    _arrive(files[:1], folder, "submissions")
    streams.stream_ingest_submissions(spark, folder, out=out, max_files_per_trigger=1)
    _arrive(files[1:], folder, "submissions")
    streams.stream_ingest_submissions(spark, folder, out=out, max_files_per_trigger=1)
    _drop_last_commit(out)
    got = {r.submission_id: r for r in streams.stream_ingest_submissions(spark, folder, out=out, max_files_per_trigger=1).collect()}

    batch = ingest.ingest(
        read_table(spark, sf001, "submissions"), read_table(spark, sf001, "samples"), read_table(spark, sf001, "sample_sources")
    )
    want = {r.submission_id: r for r in batch.outcomes.collect()}
    assert set(got) == set(want)
    max_id = read_table(spark, sf001, "samples").agg(F.max("id")).first()[0]
    ids_of = {}
    for sid, w in want.items():
        g = got[sid]
        assert g.sha256 == w.sha256
        if w.outcome in ("empty", "known"):
            assert (g.outcome, g.sample_id) == (w.outcome, w.sample_id)
        else:
            assert g.outcome in ("new", "repeat") and g.sample_id > max_id
            ids_of.setdefault(w.sha256, set()).add(g.sample_id)
    assert all(len(ids) == 1 for ids in ids_of.values())
    assert len({next(iter(v)) for v in ids_of.values()}) == len(ids_of)
    news = [g for g in got.values() if g.outcome == "new"]
    assert len(news) == len(ids_of)
    assert sum(g.new_source for g in got.values()) == sum(w.new_source for w in want.values())


def test_enrichment_stream_matches_batch(spark, sf001, scratch):
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    _copy_tables(sf001, folder, ["blobs"])
    files = _split(spark, sf001, "samples", scratch, 2)
    out = os.path.join(scratch, "out")
    _arrive(files[:1], folder, "samples")
    streams.stream_enrichment(spark, folder, out=out, max_files_per_trigger=1)
    _arrive(files[1:], folder, "samples")
    streams.stream_enrichment(spark, folder, out=out, max_files_per_trigger=1)
    _drop_last_commit(out)
    got = streams.stream_enrichment(spark, folder, out=out, max_files_per_trigger=1)

    want = enrichment.enrich_pending(read_table(spark, sf001, "samples"), read_table(spark, sf001, "blobs"))
    cols = ["id", "outcome", "size", "pending_after"]
    assert sorted(got.select(cols).collect(), key=str) == sorted(want.select(cols).collect(), key=str)
    assert got.filter((F.col("outcome") == "ok") & F.col("ssdeep").isNull()).count() == 0


def test_url_stream_matches_batch_outcomes(spark, sf001, scratch):
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    _copy_tables(sf001, folder, ["url_tasks", "samples", "sample_sources"])
    files = _split(spark, sf001, "responses", scratch, 2)
    out = os.path.join(scratch, "out")
    _arrive(files[:1], folder, "responses")
    streams.stream_url_ingest(spark, folder, out=out, now=1782907200, max_files_per_trigger=1)
    _arrive(files[1:], folder, "responses")
    streams.stream_url_ingest(spark, folder, out=out, now=1782907200, max_files_per_trigger=1)
    _drop_last_commit(out)
    got = {r.task_id: r for r in streams.stream_url_ingest(spark, folder, out=out, now=1782907200, max_files_per_trigger=1).collect()}

    url_tasks, responses = read_table(spark, sf001, "url_tasks"), read_table(spark, sf001, "responses")
    want = {r.task_id: r.outcome for r in tasks.process_url_tasks(url_tasks, responses).collect()}
    assert {k: v.outcome for k, v in got.items()} == want
    assert all((v.ingest is None) == (v.outcome != "ok") for v in got.values())
    assert all(v.sample_id is not None for v in got.values() if v.outcome == "ok")
    max_id = read_table(spark, sf001, "samples").agg(F.max("id")).first()[0]
    assert all(v.sample_id > max_id for v in got.values() if v.ingest == "new")
    assert all(v.sample_id <= max_id for v in got.values() if v.ingest == "known")


def test_enriched_catalog_and_stamped_tasks_equal_the_jobs(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    samples, blobs, url_tasks, responses = (read_table(spark, folder, x) for x in ("samples", "blobs", "url_tasks", "responses"))
    streams.stream_enrichment(spark, folder, out=f"{scratch}/enrichment")
    want = enrichment.apply_enrichment(samples, enrichment.enrich_pending(samples, blobs))
    assert sorted(streams.enriched_catalog(spark, f"{scratch}/enrichment").collect()) == sorted(want.select(samples.columns).collect())

    streams.stream_url_ingest(spark, folder, out=f"{scratch}/urls", now=1782907200)
    outcomes = tasks.task_outcomes(url_tasks, responses)
    want = tasks.stamp_tasks(url_tasks, outcomes, 1782907200)
    assert sorted(streams.current_url_tasks(spark, url_tasks, f"{scratch}/urls").collect(), key=str) == sorted(want.collect(), key=str)


def test_intake_runs_at_an_interval_and_goes_on_after_a_stop(spark, data_dir, scratch):
    source, folder, out = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    os.makedirs(folder)
    _copy_tables(source, folder, ["samples", "sample_sources", "blobs", "url_tasks"])
    uploads, bodies = (_split(spark, source, name, scratch, 2) for name in ("submissions", "responses"))
    _arrive(uploads[:1], folder, "submissions")
    _arrive(bodies[1:], folder, "responses")
    state = [read_table(spark, folder, x) for x in ("url_tasks", "samples", "sample_sources")]
    inputs = [streams.stream_table(spark, folder, x, 1) for x in ("submissions", "responses")]
    query = streams.run_intake_stream(
        spark, *inputs, *state, lambda: read_table(spark, folder, "blobs"), out, now=1782907200, every="1 second"
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    _arrive(uploads[1:], folder, "submissions")
    _arrive(bodies[:1], folder, "responses")
    streams.stream_intake_to_catalog(spark, folder, out=out, now=1782907200, max_files_per_trigger=1)
    _drop_last_commit(out)
    got = streams.stream_intake_to_catalog(spark, folder, out=out, now=1782907200, max_files_per_trigger=1).collect()

    ids, entered = {}, {}
    for r in state[1].collect():
        ids[r.sha256] = min(ids.get(r.sha256, r), r, key=lambda x: x.id)
    bytes_of = {r.task_id: r.content for r in read_table(spark, source, "responses").collect()}
    done = tasks.process_url_tasks(state[0], read_table(spark, source, "responses")).where("outcome = 'ok'").collect()
    contents = [(0, r.content) for r in read_table(spark, source, "submissions").collect()] + [(1, bytes_of[r.task_id]) for r in done]
    for kind, content in contents:
        if content:
            entered.setdefault(sha256(content).hexdigest(), [0, 0])[kind] += 1
    enriched = {r.id: r.pending_after for r in enrichment.enrich_pending(state[1], read_table(spark, folder, "blobs")).collect()}
    assert {r.sha256: (r.n_submissions, r.n_tasks, r.known) for r in got} == {h: (*n, h in ids) for h, n in entered.items()}
    most = max(r.id for r in ids.values())
    new = [r for r in got if not r.known]
    assert all(r.sample_id > most and r.pending_after == 0 for r in new) and len({r.sample_id for r in new}) == len(new)
    assert all((r.sample_id, r.pending_after) == (ids[r.sha256].id, enriched.get(r.sample_id, ids[r.sha256].pending)) for r in got if r.known)
