"""Hand-made edge cases and laws of the jobs, on small invented tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

from pyspark.sql import functions as F

from hashcatalog.operators import backfill, catalog, ingest, retention
from hashcatalog.plans import jobs, reports
from hashcatalog.sources.tables import read_table
from tables import DAY, NOW, make_folder, sample_row, sha, shard

SENTINEL = dt.datetime(1970, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc)


def _by(df, key):
    return {getattr(r, key): r for r in df.collect()}


# Ingest.

def test_ingest_dedupes_within_and_across_batches(spark):
    known = b"invented known content"
    new = b"invented new content"
    odd = b"\xff\xfe not utf-8 \x00"
    folder = make_folder(
        spark,
        samples=[sample_row(5, known), sample_row(9, b"other")],
        sample_sources=[(5, "https://a.example/x", NOW - DAY)],
        submissions=[
            (10, new, "https://b.example/1", NOW + 10),
            (11, new, "https://b.example/1", NOW + 11),
            (12, known, "https://a.example/x", NOW + 12),
            (13, known, "https://a.example/y ", NOW + 13),
            (14, b"", "https://c.example/", NOW + 14),
            (15, odd, None, NOW + 15),
            (16, new, "", NOW + 16),
        ],
    )
    out = _by(jobs.ingest_submissions(spark, folder), "submission_id")
    assert (out[10].outcome, out[10].sample_id, out[10].new_source) == ("new", 10, True)
    assert (out[11].outcome, out[11].sample_id, out[11].new_source) == ("repeat", 10, False)
    assert (out[12].outcome, out[12].sample_id, out[12].new_source) == ("known", 5, False)
    assert (out[13].outcome, out[13].new_source) == ("known", True)
    assert (out[14].outcome, out[14].sha256, out[14].sample_id) == ("empty", None, None)
    assert (out[15].outcome, out[15].sample_id, out[15].new_source) == ("new", 11, False)
    assert out[16].outcome == "repeat" and out[16].new_source is False


def test_ingest_in_ordered_batches_equals_one_batch(spark):
    contents = [b"invented a", b"invented b", b"invented a", b"invented c", b"invented b"]
    subs = [(100 + i, c, f"https://s.example/{i % 2}", NOW + i) for i, c in enumerate(contents)]
    folder = make_folder(spark, samples=[sample_row(1, b"seed")], submissions=subs)
    whole = {r.submission_id: (r.sample_id, r.outcome, r.new_source) for r in jobs.ingest_submissions(spark, folder).collect()}

    samples = read_table(spark, folder, "samples")
    sources = read_table(spark, folder, "sample_sources")
    all_subs = read_table(spark, folder, "submissions")
    split = {}
    for lo, hi in [(100, 102), (102, 105)]:
        batch = all_subs.filter((F.col("submission_id") >= lo) & (F.col("submission_id") < hi))
        result = ingest.ingest(batch, samples, sources, baseline=read_table(spark, folder, "samples"))
        for r in result.outcomes.collect():
            split[r.submission_id] = (r.sample_id, r.outcome, r.new_source)
        samples = samples.unionByName(spark.createDataFrame(result.new_samples.collect(), samples.schema))
        sources = sources.unionByName(spark.createDataFrame(result.new_sources.collect(), sources.schema))
    assert split == whole


def test_ingest_rerun_on_own_output_is_known(spark):
    folder = make_folder(
        spark,
        samples=[sample_row(1, b"seed")],
        submissions=[(1, b"invented x", "https://u.example/", NOW), (2, b"", None, NOW)],
    )
    samples = read_table(spark, folder, "samples")
    sources = read_table(spark, folder, "sample_sources")
    subs = read_table(spark, folder, "submissions")
    first = ingest.ingest(subs, samples, sources)
    grown = samples.unionByName(spark.createDataFrame(first.new_samples.collect(), samples.schema))
    more = sources.unionByName(spark.createDataFrame(first.new_sources.collect(), sources.schema))
    again = ingest.ingest(subs, grown, more).outcomes.collect()
    assert {r.outcome for r in again} == {"known", "empty"}
    assert not any(r.new_source for r in again)


def test_new_sample_rows_and_blobs(spark):
    data = b"%PDF-1.4\ninvented document"
    folder = make_folder(spark, samples=[sample_row(3, b"seed")], submissions=[(7, data, "https://p.example/", NOW + 5)])
    row = reports.insert_new_samples(spark, folder).first()
    assert (row.id, row.md5, row.sha256, row.added, row.pending, row.counter) == (
        4, hashlib.md5(data).hexdigest(), sha(data), NOW + 5, 1, 0
    )
    assert row.ftype == "PDF" and row.ssdeep is None and row.size is None
    blob = jobs.write_blobs(spark, folder).first()
    assert blob.key == shard(sha(data)) and bytes(blob.content) == data and blob.n_bytes == len(data)


def test_resolve_by_md5_takes_smallest_id(spark):
    data = b"invented shared"
    twin = sample_row(2, data)
    clash = list(sample_row(1, b"different"))
    clash[1] = hashlib.md5(data).hexdigest()
    folder = make_folder(spark, samples=[twin, tuple(clash)], submissions=[(1, data, None, NOW)])
    assert reports.resolve_by_md5(spark, folder).first().sample_id == 1


# URL tasks.

def test_task_outcomes_cover_every_case(spark):
    def queued(i, url):
        return (i, url, SENTINEL, SENTINEL, SENTINEL, 0)

    folder = make_folder(
        spark,
        url_tasks=[
            queued(1, "https://h.example/path/selfhost/x"),
            queued(2, "https://h.example/SelfHost"),
            queued(3, None),
            queued(4, "https://h.example/304"),
            queued(5, "https://h.example/400"),
            queued(6, "https://h.example/exact"),
            queued(7, "https://h.example/over"),
            queued(8, "https://h.example/none"),
            queued(9, "https://h.example/timeout"),
            queued(10, "https://h.example/empty"),
            (11, "https://h.example/done", SENTINEL, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), None, 0),
        ],
        responses=[
            (2, 200, b"x" * 10, None),
            (4, 304, b"y", None),
            (5, 400, b"z", None),
            (6, 200, b"a" * 40, None),
            (6, 200, b"a" * 40, None),
            (7, 200, b"b" * 41, None),
            (9, None, None, "timeout"),
            (10, 200, b"", None),
            (99, 200, b"unknown task", None),
        ],
    )
    out = _by(jobs.process_url_tasks(spark, folder, max_bytes=40), "task_id")
    assert {k: v.outcome for k, v in out.items()} == {
        1: "self", 2: "ok", 3: "error", 4: "ok", 5: "http", 6: "ok", 7: "large", 8: "queued", 9: "error", 10: "empty"
    }
    assert out[6].n_bytes == 40 and out[5].n_bytes is None
    assert out[8].started_at == SENTINEL.replace(tzinfo=None)
    assert out[1].started_at == dt.datetime(2026, 7, 1, 12, 0, 0)


# Retention.

def _calls_folder(spark):
    cutoff = NOW - 30 * DAY
    calls = [
        (cutoff, "search", 7),
        (cutoff - 1, "search", 7),
        (cutoff - 1, "search", 7),
        (cutoff - 400 * DAY, "Search", None),
        (cutoff - 400 * DAY, "download ", 42),
        (None, "search", 7),
        (cutoff - 5, None, 3),
        (NOW + 3600, "search", 1),
    ]
    daily = [
        (dt.date(2026, 1, 1), "search", 7, 5),
        (dt.date(2024, 1, 1), "search", 7, 4),
        (dt.date(2024, 1, 1), "search", None, 2),
        (dt.date(2024, 1, 1), "search", None, 3),
    ]
    return make_folder(spark, api_calls=calls, api_calls_daily=daily, users=[(1, NOW - 100 * DAY, "192.0.2.1")])


def test_compaction_conserves_calls_and_is_idempotent(spark, scratch):
    folder = _calls_folder(spark)
    before = reports.api_calls_all_time(spark, folder).first().calls
    out = os.path.join(scratch, "run1")
    written = jobs.run_compaction(
        spark, read_table(spark, folder, "api_calls"), read_table(spark, folder, "api_calls_daily"), out, NOW, 30, 365
    )
    calls, daily = written["api_calls"], written["api_calls_daily"]
    assert calls.count() + daily.agg(F.sum("call_count")).first()[0] == before
    assert calls.filter(F.col("ts").isNull()).count() == 1
    assert calls.filter(F.col("ts") == NOW - 30 * DAY).count() == 1
    old_user_rows = daily.filter(F.col("user_id").isNotNull() & (F.col("day") < dt.date(2025, 7, 1))).count()
    assert old_user_rows == 0
    null_totals = daily.filter((F.col("day") == dt.date(2024, 1, 1)) & F.col("user_id").isNull() & (F.col("endpoint") == "search"))
    assert [r.call_count for r in null_totals.collect()] == [9]
    again = retention.compact_api_calls(calls, daily, NOW)
    assert sorted(again.daily.collect(), key=str) == sorted(daily.collect(), key=str)
    assert again.calls.count() == calls.count()


def test_daily_endpoint_totals_unchanged_by_compaction(spark, scratch):
    folder = _calls_folder(spark)
    before = sorted(reports.daily_endpoint_totals(spark, folder).collect(), key=str)
    result = retention.compact_api_calls(read_table(spark, folder, "api_calls"), read_table(spark, folder, "api_calls_daily"), NOW)
    after = sorted(retention.daily_endpoint_totals(result.calls, result.daily).collect(), key=str)
    assert before == after


def test_scrub_boundaries_and_rerun(spark):
    cutoff = NOW - 90 * DAY
    users = [
        (1, cutoff, "192.0.2.1"),
        (2, cutoff - 1, "192.0.2.2"),
        (3, None, "192.0.2.3"),
        (4, cutoff - 1, None),
        (5, cutoff - 1, ""),
        (6, cutoff - 1, "2001:db8::1"),
    ]
    folder = make_folder(spark, users=users)
    assert sorted(r.id for r in reports.scrub_inactive_users(spark, folder).collect()) == [2, 6]
    nxt = {r.id: r.last_login_ip_address for r in jobs.cleanup_users(spark, folder).collect()}
    assert nxt == {1: "192.0.2.1", 2: "", 3: "192.0.2.3", 4: None, 5: "", 6: ""}
    users_df = spark.createDataFrame([(k, dict((u[0], u[1]) for u in users)[k], v) for k, v in nxt.items()], read_table(spark, folder, "users").schema)
    assert retention.scrub_inactive_users(users_df, NOW).count() == 0


# Statistics.

def test_stats_on_empty_tables(spark):
    folder = make_folder(spark)
    values = {r.name: r.value for r in reports.encode_stats(spark, folder).collect()}
    assert values["total_samples"] == "0" and values["earliest_upload"] == "0" and values["total_bytes"] == "0"
    assert json.loads(values["uploads_by_year"]) == {}
    assert json.loads(values["file_type_breakdown"]) == {"Other": 0}
    assert values["api_calls_all_time"] == "0"


def test_breakdown_with_null_tie_and_other(spark):
    types = ["PE32"] * 5 + ["Other"] * 4 + [None] * 3 + ["", ""] + ["ELF", "Zip", "gzip", "RAR", "PDF", "7-zip"]
    rows = [sample_row(i + 1, f"s{i}".encode(), ftype=t, size=None) for i, t in enumerate(types)]
    folder = make_folder(spark, samples=rows)
    top = [(r.ftype, r.n, r.rank) for r in reports.top_file_types(spark, folder).orderBy("rank").collect()]
    assert top[:4] == [("PE32", 5, 1), ("Other", 4, 2), (None, 3, 3), ("", 2, 4)]
    assert [t for t, _, _ in top[4:]] == ["7-zip", "ELF", "PDF", "RAR"]
    breakdown = {r.ftype: r.n for r in reports.file_type_breakdown(spark, folder).collect()}
    assert sum(breakdown.values()) == len(types)
    assert breakdown["Other"] == 4 + 2 + 2
    values = {r.name: r.value for r in reports.encode_stats(spark, folder).collect()}
    assert list(json.loads(values["file_type_breakdown"]).keys()) == ["PE32", "null", "7-zip", "ELF", "PDF", "RAR", "Other"]
    assert values["total_bytes"] == "0"


def test_refresh_keeps_unrelated_entries(spark):
    folder = make_folder(
        spark,
        samples=[sample_row(1, b"x")],
        stats_cache=[("total_samples", "0", 1), ("Total_Samples", "12", 2), ("notice", "x", 3)],
    )
    cache = _by(jobs.refresh_stats(spark, folder), "name")
    assert cache["total_samples"].value == "1" and cache["total_samples"].updated_at == NOW
    assert cache["Total_Samples"].value == "12" and cache["notice"].updated_at == 3
    assert len(cache) == 9


# Backfill.

def test_backfill_key_forms(spark):
    h = [sha(f"invented {i}".encode()) for i in range(9)]
    listing = [
        (shard(h[0]).upper(), 10),
        (shard(h[1]) + "\t", 11),
        ("abc/" + h[2][:63], 12),
        ("abc/" + h[3] + "0", 13),
        (shard(h[4]) + "/", 14),
        (h[5], 0),
        ("legacy/" + h[6], 99),
        (shard(h[6]), 16),
        (shard(h[7]), 17),
        ("logs/x.meta", 1),
    ]
    samples = [sample_row(i + 1, f"invented {i}".encode(), size=None) for i in range(8)]
    samples[7] = sample_row(8, b"invented 7", size=5)
    folder = make_folder(spark, samples=samples, object_listing=listing)
    sizes = {r.id: r.size for r in jobs.backfill_sizes(spark, folder).collect()}
    first_of_h6 = 99 if "legacy/" + h[6] < shard(h[6]) else 16
    assert sizes == {1: 10, 2: 11, 3: None, 4: None, 5: None, 6: 0, 7: first_of_h6, 8: 5}
    report = reports.backfill_report(spark, folder).first()
    assert (report.objects_seen, report.rows_updated, report.rows_still_null) == (10, 4, 3)


def test_parse_inverts_shard_keys(spark):
    rows = [sample_row(i, f"k{i}".encode()) for i in range(1, 30)]
    folder = make_folder(spark, samples=rows)
    keys = catalog.shard_keys(read_table(spark, folder, "samples")).select(F.col("key"), F.lit(0).cast("long").alias("size"))
    parsed = backfill.parse_object_keys(keys).select("sha256").collect()
    assert sorted(r.sha256 for r in parsed) == sorted(r[3] for r in rows)


# Export.

def test_export_windows_files_and_rerun(spark, scratch):
    anchor = 1700000000 - 1700000000 % DAY + 14 * 3600
    samples = [
        sample_row(1, b"a", added=anchor),
        sample_row(2, b"b", added=anchor + DAY - 1),
        sample_row(3, b"c", added=anchor + DAY),
        sample_row(4, b"d", added=anchor + 3 * DAY + 5, sha1=None),
        sample_row(5, b"e", added=anchor + 3 * DAY + 5),
    ]
    now = anchor + 4 * DAY
    folder = make_folder(spark, samples=samples)
    out = os.path.join(scratch, "export")
    manifest = jobs.export_daily(spark, folder, out=out, now=now)
    rows = {(r.day, r.kind): r for r in manifest.collect()}
    days = sorted({d for d, _ in rows})
    start = dt.datetime.fromtimestamp(anchor, dt.timezone.utc).date()
    assert days == [start, start + dt.timedelta(days=1), start + dt.timedelta(days=3)]
    assert rows[(start, "all")].n_rows == 2
    feed = os.path.join(out, "feed")
    for (day, kind), r in rows.items():
        path = os.path.join(feed, day.isoformat(), r.file_name)
        data = open(path, "rb").read()
        assert hashlib.sha256(data).hexdigest() == r.checksum and data.count(b"\n") == r.n_rows
    hashes = open(os.path.join(feed, start.isoformat(), "hashes.txt")).read().splitlines()
    assert [line.split("  ")[1] for line in hashes] == [
        f"catalog_fileList.{start}.all.txt",
        f"catalog_fileList.{start}.txt",
        f"catalog_fileList.{start}.sha1.txt",
        f"catalog_fileList.{start}.sha256.txt",
    ]
    last = start + dt.timedelta(days=3)
    listed = open(os.path.join(feed, last.isoformat(), f"catalog_fileList.{last}.all.txt")).read().splitlines()
    assert listed[0].split("\t")[1] == "None"
    assert open(os.path.join(feed, "catalog.current.sha256.txt")).read().splitlines() == [
        sample_row(4, b"d")[3], sample_row(5, b"e")[3]
    ]
    assert all(r.complete for r in rows.values())

    next_manifest = spark.read.parquet(os.path.join(out, "export_manifest.parquet"))
    folder2 = make_folder(spark, samples=samples, export_manifest=[tuple(r) for r in next_manifest.collect()])
    assert reports.windows_to_export(spark, folder2, now=now).count() == 0
    assert reports.latest_export_window(spark, folder2, now=now).first().day == last


def test_export_on_empty_catalog_writes_nothing(spark, scratch):
    folder = make_folder(spark)
    assert jobs.export_daily(spark, folder, out=os.path.join(scratch, "e")).count() == 0
    assert reports.latest_export_window(spark, folder).first().day is None


# Enrichment.

def test_enrichment_outcomes_and_rerun(spark, scratch):
    pe = b"MZ" + b"\x00" * 200
    text = b"invented readable text\n" * 20
    samples = [
        sample_row(1, pe, pending=1, size=None, ftype="-"),
        sample_row(2, text, pending=1, size=None, ftype="-"),
        sample_row(3, b"invented missing", pending=1, size=None, ftype="-"),
        sample_row(4, b"invented empty", pending=1, size=None, ftype="-"),
        sample_row(5, text, pending=1, size=None, ftype="-"),
        sample_row(6, b"invented done", pending=0, size=13, ftype="ASCII", ssdeep="3:x:y"),
    ]
    blobs = [
        (sha(pe), shard(sha(pe)), pe),
        (sha(text), shard(sha(text)), text),
        (sample_row(4, b"invented empty")[3], shard(sample_row(4, b"invented empty")[3]), b""),
        (sha(b"orphan"), shard(sha(b"orphan")), b"orphan"),
    ]
    folder = make_folder(spark, samples=samples, blobs=blobs)
    out = os.path.join(scratch, "enrich")
    results = _by(jobs.enrich_pending(spark, folder, out=out), "id")
    assert {k: v.outcome for k, v in results.items()} == {1: "ok", 2: "ok", 3: "missing", 4: "empty", 5: "ok"}
    assert (results[1].size, results[1].ftype, results[1].pending_after) == (len(pe), "MS-DOS", 0)
    assert results[2].ftype == "ASCII" and results[2].ssdeep == results[5].ssdeep is not None
    assert (results[3].pending_after, results[3].size, results[3].ftype) == (1, None, "-")
    catalog_next = spark.read.parquet(os.path.join(out, "samples.parquet"))
    after = _by(catalog_next, "id")
    assert after[6].ssdeep == "3:x:y" and after[6].size == 13
    assert [after[i].pending for i in range(1, 7)] == [0, 0, 1, 1, 0, 0]
    folder2 = make_folder(spark, samples=[tuple(r) for r in catalog_next.collect()], blobs=blobs)
    again = _by(jobs.enrich_pending(spark, folder2), "id")
    assert {k: v.outcome for k, v in again.items()} == {3: "missing", 4: "empty"}


def test_backfill_rerun_changes_nothing(spark, scratch):
    h = [sha(f"invented {i}".encode()) for i in range(3)]
    samples = [sample_row(i + 1, f"invented {i}".encode(), size=None) for i in range(3)]
    folder = make_folder(spark, samples=samples, object_listing=[(shard(h[0]), 7), (shard(h[1]), 0)])
    out = os.path.join(scratch, "backfill")
    jobs.backfill_sizes(spark, folder, out=out)
    filled = spark.read.parquet(os.path.join(out, "samples.parquet"))
    folder2 = make_folder(spark, samples=[tuple(r) for r in filled.collect()], object_listing=[(shard(h[0]), 7), (shard(h[1]), 0)])
    assert reports.fill_missing_sizes(spark, folder2).count() == 0
    assert sorted(jobs.backfill_sizes(spark, folder2).collect()) == sorted(filled.select("id", "size").collect())


def test_enrichment_from_store_equals_table(spark, sf001, scratch):
    from hashcatalog.operators.blobs import write_blob_files

    store = os.path.join(scratch, "store")
    write_blob_files(read_table(spark, sf001, "blobs"), store)
    from_store = jobs.enrich_pending_from_store(spark, sf001, store, out=os.path.join(scratch, "a"))
    from_table = jobs.enrich_pending(spark, sf001, out=os.path.join(scratch, "b"))
    assert sorted(from_store.collect(), key=str) == sorted(from_table.collect(), key=str)


def test_window_range_matches_windowing_on_boundaries(spark):
    from hashcatalog.operators import feeds

    anchor = 1700000000 - 1700000000 % DAY + 9 * 3600 + 7
    offsets = [0, 1, DAY - 1, DAY, DAY + 1, 2 * DAY - 1, 3 * DAY, 3 * DAY + 5, 5 * DAY - 1]
    samples = [sample_row(i + 1, f"w{i}".encode(), added=anchor + o) for i, o in enumerate(offsets)]
    folder = make_folder(spark, samples=samples)
    table = read_table(spark, folder, "samples")
    by_window = feeds.windowed(table, None).select("id", "day")
    for day in {r.day for r in by_window.collect()}:
        expected = sorted(r.id for r in by_window.filter(F.col("day") == day).collect())
        got = sorted(r.id for r in feeds.window_samples(table, anchor, day).select("id").collect())
        assert got == expected, day
