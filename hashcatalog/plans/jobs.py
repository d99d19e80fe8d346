"""Jobs that write: each publishes all of its outputs together.

Every job writes into a new run folder under the session's shared
checkpoint folder (or ``out`` when given), one Parquet table per output,
and finally a ``_PUBLISHED`` marker.  Tables are the next snapshots, or for
append-only tables (catalog rows, sources, objects) the rows to append.  A
job returns its result read back from what it wrote, so acting on the
result does not run the job again, and lineage is cut.

A job goes on from earlier runs if it gets their folders as ``after``: it
reads each table as they left it.  A job of several steps has one marker,
written last.  ``feed_root`` names a lasting folder for the daily feed.

Intermediate results that several outputs share (digests of a batch, new
ids, enrichment results) are checkpointed to the shared folder, so an
expensive step runs once, and a lost executor recomputes from the
checkpoint rather than from the start.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from hashcatalog.functions.calendar import DAY_SECONDS
from hashcatalog.functions.joins import filtered_joins
from hashcatalog.operators import backfill, blobs as blob_ops, catalog, enrichment, feeds, ingest, relations, repair, retention, stats, tasks
from hashcatalog.sources import lookup
from hashcatalog.sources.schemas import TABLES
from hashcatalog.sources.tables import conform, read_table, table_path
from hashcatalog.sources.textfiles import all_exist, copy_files
from hashcatalog.sources.workspace import (
    is_published, mark_published, new_run_folder, publish, published_tables, read_published, shared_root, write_tables,
)

NOW = 1782907200
INGEST_REPORT = StructType(
    [StructField("day", DateType())]
    + [StructField(x, LongType()) for x in (
        "n_submissions", "n_empty", "n_known", "n_new", "n_repeat", "n_sources", "first_id", "last_id", "catalog_rows"
    )]
)
#: What an ingest publishes as rows to add; other tables are whole.
ADDED_TO = ("samples", "sample_sources", "blobs")
#: 01:00 UTC on three consecutive days.
DAILY_RUNS = (1782694800, 1782781200, 1782867600)


def _t(spark: SparkSession, folder: str, name: str, after: Sequence[str] = ()) -> DataFrame:
    """A table of the folder as the published runs ``after``, oldest first, have left it."""
    table = read_table(spark, folder, name)
    for run in after:
        path, appended = published_tables(spark, run).get(name, (None, False))
        if path is None:
            continue
        written = conform(spark.read.parquet(path), TABLES[name])
        if not appended:
            table = written
        elif name == "blobs":
            table = _with_stored(table, written)
        else:
            table = table.unionByName(written)
    return table


def _written(spark: SparkSession, out: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the outputs of one step and read them back; the job's marker follows when all steps are done."""
    return {name: spark.read.parquet(path) for name, path in write_tables(out, tables).items()}


def _paths(folder: str, *names: str) -> dict[str, str]:
    return {name: table_path(folder, name) for name in names}


def _folder(spark: SparkSession, job: str, out: str | None) -> str:
    """The run folder; also makes sure checkpoints have a shared folder."""
    shared_root(spark)
    return out or new_run_folder(spark, job)


# Ingest, tasks and enrichment.

def run_ingest(
    spark: SparkSession, submissions: DataFrame, samples: DataFrame, sources: DataFrame, out: str
) -> dict[str, DataFrame]:
    """Ingest a batch and write outcomes, new catalog rows, sources and objects."""
    hashed = ingest.hashed_submissions(submissions).checkpoint()
    result = ingest.ingest(submissions, samples, sources, hashed=hashed)
    return _written(
        spark,
        out,
        {
            "outcomes": result.outcomes,
            "samples": result.new_samples,
            "sample_sources": result.new_sources,
            "blobs": result.new_blobs.select("sha256", "key", "content"),
        },
    )


def ingest_submissions(
    spark: SparkSession, folder: str, out: str | None = None,
    after: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate the submissions into the catalog; returns one outcome per submission."""
    out = _folder(spark, "ingest_submissions", out)
    submissions, samples, sources = (_t(spark, folder, x, after) for x in ("submissions", "samples", "sample_sources"))
    written = run_ingest(spark, submissions, samples, sources, out)
    mark_published(spark, out, _paths(out, *written), ADDED_TO)
    return written["outcomes"]


def resume_ingest_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest the submissions of each UTC date in a run of its own; returns what every run added.

    Each run publishes catalog rows, sources and objects together and starts
    from what all runs before it published.  With the ``out`` of a sequence
    that was stopped, finished dates are kept and the others go on from them.
    """
    out = _folder(spark, "resume_ingest_runs", out)
    submissions, samples, sources = (_t(spark, folder, x) for x in ("submissions", "samples", "sample_sources"))
    day = F.floor(F.col("submitted_at") / DAY_SECONDS)
    runs: dict[int, dict[str, str]] = {}

    def grown(table: DataFrame, name: str) -> DataFrame:
        paths = [run[name] for run in runs.values()]
        return table.unionByName(spark.read.schema(TABLES[name]).parquet(*paths)) if paths else table

    for number in sorted(r[0] for r in submissions.select(day).distinct().collect()):
        run = f"{out}/{number}"
        if not is_published(spark, run):
            start = number * DAY_SECONDS
            batch = submissions.where((F.col("submitted_at") >= start) & (F.col("submitted_at") < start + DAY_SECONDS))
            attempt = f"{run}/{uuid.uuid4().hex}"
            written = run_ingest(spark, batch, grown(samples, "samples"), grown(sources, "sample_sources"), attempt)
            mark_published(spark, run, _paths(attempt, *written), ADDED_TO)
        runs[number] = {name: path for name, (path, _) in published_tables(spark, run).items()}
    if not runs:
        return spark.createDataFrame([], INGEST_REPORT)

    def counted(name: str, *columns: Column) -> DataFrame:
        parts = [spark.read.parquet(run[name]).agg(*columns).withColumn("number", F.lit(number)) for number, run in runs.items()]
        return reduce(DataFrame.unionByName, parts)

    by_outcome = [F.count_if(F.col("outcome") == x).alias(f"n_{x}") for x in ("empty", "known", "new", "repeat")]
    outcomes = counted("outcomes", F.count(F.lit(1)).alias("n_submissions"), *by_outcome)
    added = counted("sample_sources", F.count(F.lit(1)).alias("n_sources"))
    ids = counted("samples", F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    # One row per date, so one task can add them up.
    so_far = F.sum("n_new").over(Window.orderBy("number")) + F.lit(samples.count())
    report = outcomes.join(added, "number").join(ids, "number").withColumn("catalog_rows", so_far)
    return report.withColumn("day", F.date_from_unix_date(F.col("number").cast("int"))).select(INGEST_REPORT.fieldNames())


def write_blobs(spark: SparkSession, folder: str, out: str | None = None, store_root: str | None = None) -> DataFrame:
    """Store the bytes of each new sample once under its shard key in ``store_root``, or in a store of the run."""
    out = _folder(spark, "write_blobs", out)
    submissions, samples = _t(spark, folder, "submissions"), _t(spark, folder, "samples")
    empty_sources = spark.createDataFrame([], "id long, source string, added long")
    hashed = ingest.hashed_submissions(submissions).checkpoint()
    new = ingest.ingest(submissions, samples, empty_sources, hashed=hashed).new_blobs
    publish(spark, out, {"blobs": new})
    stored = read_published(spark, out, "blobs")
    blob_ops.write_blob_files(stored, store_root or f"{out}/store")
    return stored


def run_url_tasks(
    spark: SparkSession,
    url_tasks: DataFrame,
    responses: DataFrame,
    out: str,
    now: int = NOW,
    self_token: str = tasks.SELF_TOKEN,
    max_bytes: int = tasks.MAX_BYTES,
) -> dict[str, DataFrame]:
    outcomes = tasks.task_outcomes(url_tasks, responses, now, self_token, max_bytes).checkpoint()
    return _written(
        spark,
        out,
        {
            "outcomes": outcomes,
            "url_tasks": tasks.stamp_tasks(url_tasks, outcomes, now),
            "submissions": tasks.accepted_submissions(outcomes, responses, now),
        },
    )


def process_url_tasks(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    now: int = NOW,
    self_token: str = tasks.SELF_TOKEN,
    max_bytes: int = tasks.MAX_BYTES,
    after: Sequence[str] = (),
) -> DataFrame:
    """Finish queued tasks; publishes the next task table and the accepted bodies as submissions."""
    out = _folder(spark, "process_url_tasks", out)
    written = run_url_tasks(
        spark, _t(spark, folder, "url_tasks", after), _t(spark, folder, "responses", after), out, now, self_token, max_bytes
    )
    mark_published(spark, out, _paths(out, *written))
    return written["outcomes"].select("task_id", "outcome", "started_at", "finished_at", "n_bytes")


def run_enrichment(
    spark: SparkSession, samples: DataFrame, blobs: DataFrame, out: str, added: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Enrich a catalog and what an ingest ``added`` to it.

    The added samples are new to the catalog, so their objects are looked up
    among the added ones alone.  The store never has to be joined with these.
    """
    with filtered_joins(spark):
        results = enrichment.enrich_pending(samples, blobs)
        if added is not None:
            results = results.unionByName(enrichment.enrich_pending(added["samples"], added["blobs"]))
            samples = samples.unionByName(added["samples"])
        results = results.checkpoint()
    return _written(spark, out, {"outcomes": results, "samples": enrichment.apply_enrichment(samples, results)})


def enrich_pending(spark: SparkSession, folder: str, out: str | None = None, after: Sequence[str] = ()) -> DataFrame:
    """Enrich pending samples from their objects; publishes the next catalog."""
    out = _folder(spark, "enrich_pending", out)
    written = run_enrichment(spark, _t(spark, folder, "samples", after), _t(spark, folder, "blobs", after), out)
    mark_published(spark, out, _paths(out, *written))
    return written["outcomes"]


def enrich_pending_from_store(spark: SparkSession, folder: str, store_root: str, out: str | None = None) -> DataFrame:
    """Enrich pending samples with their objects read by key from ``store_root``."""
    out = _folder(spark, "enrich_pending_from_store", out)
    samples = _t(spark, folder, "samples")
    results = enrichment.enrich_pending_from_store(samples, store_root).checkpoint()
    publish(spark, out, {"outcomes": results, "samples": enrichment.apply_enrichment(samples, results)})
    return read_published(spark, out, "outcomes")


def _with_stored(blobs: DataFrame, stored: DataFrame) -> DataFrame:
    """The blob store after ``stored`` was written: a stored key replaces an existing object."""
    kept = blobs.join(stored.select("sha256"), "sha256", "left_anti")
    return kept.unionByName(stored.select("sha256", "key", "content"))


def upload_to_enriched_catalog(
    spark: SparkSession, folder: str, out: str | None = None,
    after: Sequence[str] = (),
) -> DataFrame:
    """Ingest the submissions, then enrich the grown catalog with the stored bytes added."""
    out = _folder(spark, "upload_to_enriched_catalog", out)
    samples, blobs = _t(spark, folder, "samples", after), _t(spark, folder, "blobs", after)
    added = run_ingest(spark, _t(spark, folder, "submissions", after), samples, _t(spark, folder, "sample_sources", after), f"{out}/ingest")
    enriched = run_enrichment(spark, samples, blobs, f"{out}/enrich", added)["samples"]
    paths = _paths(f"{out}/ingest", "outcomes", "sample_sources", "blobs") | _paths(f"{out}/enrich", "samples")
    mark_published(spark, out, paths, ("sample_sources", "blobs"))
    state = enriched.select(F.col("id").alias("sample_id"), F.col("pending").alias("pending_after"), "size")
    return added["outcomes"].join(state, "sample_id", "left").select(
        "submission_id", "sample_id", "outcome", "pending_after", "size"
    )


def url_to_enriched_catalog(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    now: int = NOW,
    self_token: str = tasks.SELF_TOKEN,
    max_bytes: int = tasks.MAX_BYTES,
    after: Sequence[str] = (),
) -> DataFrame:
    """Finish queued tasks, ingest the accepted bodies, then enrich the grown catalog."""
    out = _folder(spark, "url_to_enriched_catalog", out)
    queue, responses = _t(spark, folder, "url_tasks", after), _t(spark, folder, "responses", after)
    done = run_url_tasks(spark, queue, responses, f"{out}/tasks", now, self_token, max_bytes)
    samples, blobs = _t(spark, folder, "samples", after), _t(spark, folder, "blobs", after)
    added = run_ingest(spark, done["submissions"], samples, _t(spark, folder, "sample_sources", after), f"{out}/ingest")
    enriched = run_enrichment(spark, samples, blobs, f"{out}/enrich", added)
    paths = _paths(f"{out}/tasks", "outcomes", "url_tasks") | _paths(f"{out}/ingest", "sample_sources", "blobs")
    mark_published(spark, out, paths | _paths(f"{out}/enrich", "samples"), ("sample_sources", "blobs"))
    state = enriched["samples"].select(F.col("id").alias("sample_id"), F.col("pending").alias("pending_after"))
    placed = added["outcomes"].select(
        F.col("submission_id").alias("task_id"), "sample_id", F.col("outcome").alias("ingest")
    )
    return (
        done["outcomes"]
        .select("task_id", "outcome")
        .join(placed, "task_id", "left")
        .join(state, "sample_id", "left")
        .select("task_id", "outcome", "sample_id", "ingest", "pending_after")
    )


# Retention and statistics.

def run_compaction(
    spark: SparkSession, calls: DataFrame, daily: DataFrame, out: str, now: int, raw_days: int, user_days: int
) -> dict[str, DataFrame]:
    # Tier 1 groups feed the next daily table and every count of the report.
    tier1 = retention.rollup_calls_daily(calls, now, raw_days).checkpoint()
    result = retention.compact_api_calls(calls, daily, now, raw_days, user_days, tier1)
    return _written(spark, out, {"api_calls": result.calls, "api_calls_daily": result.daily, "report": result.report})


def compact_api_calls(
    spark: SparkSession, folder: str, out: str | None = None, now: int = NOW, raw_days: int = 30, user_days: int = 365,
    after: Sequence[str] = (),
) -> DataFrame:
    """Both retention tiers; publishes the next raw log and daily table together."""
    out = _folder(spark, "compact_api_calls", out)
    written = run_compaction(
        spark, _t(spark, folder, "api_calls", after), _t(spark, folder, "api_calls_daily", after), out, now, raw_days, user_days
    )
    mark_published(spark, out, _paths(out, *written))
    return written["api_calls_daily"]


def refresh_stats(
    spark: SparkSession, folder: str, out: str | None = None, now: int = NOW,
    after: Sequence[str] = (),
) -> DataFrame:
    """Recompute the seven statistics and publish the next cache in one write."""
    out = _folder(spark, "refresh_stats", out)
    cache = stats.refresh_stats(
        _t(spark, folder, "samples", after),
        _t(spark, folder, "api_calls", after),
        _t(spark, folder, "api_calls_daily", after),
        _t(spark, folder, "stats_cache", after),
        now,
    )
    publish(spark, out, {"stats_cache": cache})
    return read_published(spark, out, "stats_cache")


def rollup_then_refresh_stats(spark: SparkSession, folder: str, out: str | None = None, now: int = NOW) -> DataFrame:
    """Retention first, then statistics on its result, with one clock."""
    out = _folder(spark, "rollup_then_refresh_stats", out)
    compacted = run_compaction(
        spark, _t(spark, folder, "api_calls"), _t(spark, folder, "api_calls_daily"), f"{out}/retention", now, 30, 365
    )
    cache = stats.refresh_stats(
        _t(spark, folder, "samples"), compacted["api_calls"], compacted["api_calls_daily"], _t(spark, folder, "stats_cache"), now
    )
    written = _written(spark, f"{out}/stats", {"stats_cache": cache})
    mark_published(
        spark, out, _paths(f"{out}/retention", "api_calls", "api_calls_daily", "report") | _paths(f"{out}/stats", "stats_cache")
    )
    return written["stats_cache"]


def cleanup_users(
    spark: SparkSession, folder: str, out: str | None = None, now: int = NOW, days: int = 90,
    after: Sequence[str] = (),
) -> DataFrame:
    """Apply the privacy rule; publishes the next users table and the number cleared."""
    out = _folder(spark, "cleanup_users", out)
    users = _t(spark, folder, "users", after)
    report = retention.scrub_inactive_users(users, now, days).agg(F.count(F.lit(1)).alias("addresses_cleared"))
    publish(spark, out, {"users": retention.cleanup_users(users, now, days), "report": report})
    return read_published(spark, out, "users")


# Catalog maintenance.

def backfill_sizes(spark: SparkSession, folder: str, out: str | None = None, after: Sequence[str] = ()) -> DataFrame:
    """Fill NULL sizes from the listing; publishes the next catalog and the three counts."""
    out = _folder(spark, "backfill_sizes", out)
    samples, listing = _t(spark, folder, "samples", after), _t(spark, folder, "object_listing", after)
    # The rows without a size, joined with the listing once, feed both outputs.
    unsized = backfill.unsized_with_listing(samples, listing).checkpoint()
    publish(
        spark,
        out,
        {
            "samples": backfill.backfill_sizes(samples, listing, unsized),
            "report": backfill.backfill_report(samples, listing, unsized),
        },
    )
    return read_published(spark, out, "samples").select("id", "size")


def repair_store(spark: SparkSession, folder: str, out: str | None = None, now: int = NOW, after: Sequence[str] = ()) -> DataFrame:
    """Restore broken objects from bytes received again and catalogue stray ones; publishes catalog and blobs together."""
    out = _folder(spark, "repair_store", out)
    blobs, samples = _t(spark, folder, "blobs", after), _t(spark, folder, "samples", after)
    received = _t(spark, folder, "submissions").select("content").unionByName(_t(spark, folder, "responses").select("content"))
    result = repair.repair_store(blobs, samples, received, now)
    tables = {"report": result.report, "blobs": result.restored, "samples": result.adopted}
    publish(spark, out, tables, appended=("blobs", "samples"))
    return read_published(spark, out, "report")


def match_hash_lists(spark: SparkSession, folder: str, lines: DataFrame, lookup_path: str | None = None) -> DataFrame:
    """Which hashes of a list the catalog holds; ``lookup_path`` names a lasting copy that serves further lists."""
    path = lookup_path or f"{_folder(spark, 'match_hash_lists', None)}/lookup"
    if all_exist(spark, path, ["_SUCCESS"]):
        copy = lookup.open_lookup(spark, path)
    else:
        copy = lookup.write_lookup(_t(spark, folder, "samples"), path)
    return lookup.match_hash_lists(lines, copy, _t(spark, folder, "sample_sources"))


def merge_duplicate_samples(spark: SparkSession, folder: str, out: str | None = None, after: Sequence[str] = ()) -> DataFrame:
    """Merge rows with one SHA-256; publishes the next catalog and sources table together."""
    out = _folder(spark, "merge_duplicate_samples", out)
    result = relations.merge_duplicate_samples(_t(spark, folder, "samples", after), _t(spark, folder, "sample_sources", after))
    publish(spark, out, {"samples": result.samples, "sample_sources": result.sources, "merged": result.merged})
    return read_published(spark, out, "merged").select(
        "id", "sha256", "counter", "pending", "ftype", "ssdeep", "size", "n_merged", "n_sources"
    )


def load_catalog_validated(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read with the declared schema; publish valid rows as the catalog, quarantine the rest."""
    out = _folder(spark, "load_catalog_validated", out)
    samples = _t(spark, folder, "samples")
    valid, invalid = catalog.split_valid(samples)
    publish(spark, out, {"samples": valid, "quarantine": invalid})
    kept = read_published(spark, out, "samples").select("id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    held = read_published(spark, out, "quarantine").select("id", F.lit(False).alias("valid"), "reason")
    return kept.unionByName(held)


# Feeds.

def _copy_current(
    spark: SparkSession, samples: DataFrame, root: str, day: datetime.date | None, lists: DataFrame | None, anchor: int | None, now: int,
    prefix: str,
) -> DataFrame:
    """Overwrite the current copies with the day's four lists; returns (kind, file_name, checksum, n_rows).

    ``lists`` records the lists that earlier runs, or this one, have finished.
    If the day's stand in the feed, they are copied as they are.  Otherwise the lines come from the catalog, of which only that day is read.
    """
    names = feeds.current_copies(day, prefix) if day else {}
    if names and lists is not None and all_exist(spark, root, list(names)):
        copy_files(spark, root, names)
        recorded = feeds.recorded_lists(lists.where(F.col("day") == F.lit(day)))
        return recorded.select(
            "kind", feeds.current_file_name(prefix, F.col("kind")).alias("file_name"), F.col("recorded_checksum").alias("checksum"),
            F.col("recorded_rows").alias("n_rows"),
        )
    recent = samples.where(F.lit(False)) if anchor is None or day is None else feeds.window_samples(samples, anchor, day)
    lines = feeds.window_lines(recent, now, prefix, anchor=F.lit(anchor or 0))
    latest = spark.createDataFrame([(day,)], "day date")
    return feeds.write_current_files(feeds.current_lines(lines, latest, prefix), root).drop("n_bytes")


def run_export(
    spark: SparkSession, samples: DataFrame, manifest: DataFrame, root: str, out: str, now: int, prefix: str
) -> dict[str, DataFrame]:
    """Bring the feed below ``root`` up to date; writes the lists' rows, checksum files and current copies to ``out``."""
    anchor = samples.agg(F.min("added")).first()[0]
    todo = feeds.windows_to_export(samples, manifest, now).select("day", "window_start").checkpoint()
    first, last = todo.agg(F.min("window_start"), F.max("window_start")).first()
    # Literal bounds reach the scan, so a daily run reads little more than a day.
    open_ = samples.where(F.col("added").between(first, last + DAY_SECONDS - 1) if first is not None else F.lit(False))
    lines = feeds.window_lines(open_, now, prefix, anchor=F.lit(anchor or 0)).join(todo.select("day"), "day", "left_semi")
    written = feeds.list_checksums_of(lines, root=root).join(todo, "day").select(
        "day", "kind", "file_name", "checksum", "n_rows", (F.col("window_start") + F.lit(DAY_SECONDS) <= F.lit(now)).alias("complete")
    )
    delta = _written(spark, f"{out}/lists", {"written": written})["written"]
    days = feeds.done_days(manifest).unionByName(delta.select("day").distinct())
    # A list written now replaces what is recorded of its day.
    lists = manifest.join(delta.select("day"), "day", "left_anti").unionByName(delta)
    current = _copy_current(spark, samples, root, days.agg(F.max("day")).first()[0], lists, anchor, now, prefix)
    return {"written": delta} | _written(
        spark, f"{out}/files", {"checksum_files": feeds.write_manifest_files(delta, root), "current_files": current}
    )


def export_daily(
    spark: SparkSession, folder: str, out: str | None = None, now: int = NOW, prefix: str = feeds.DEFAULT_PREFIX,
    after: Sequence[str] = (), feed_root: str | None = None,
) -> DataFrame:
    """Write the lists of windows not yet done, their checksum files and the current copies.

    Publishes the manifest rows written now and the next manifest.  A
    window is marked complete only if it ended at or before ``now``, so a
    list written before its day is over is written again next time.
    """
    out = _folder(spark, "export_daily", out)
    samples, manifest = _t(spark, folder, "samples", after), _t(spark, folder, "export_manifest", after)
    result = run_export(spark, samples, manifest, feed_root or f"{out}/feed", out, now, prefix)
    _written(spark, out, {"export_manifest": manifest.unionByName(result["written"])})
    paths = _paths(f"{out}/lists", "written") | _paths(f"{out}/files", "checksum_files", "current_files")
    mark_published(spark, out, paths | _paths(out, "export_manifest"))
    return result["written"]


def resume_feed_runs(
    spark: SparkSession, folder: str, out: str | None = None, runs: Sequence[int] = DAILY_RUNS, prefix: str = feeds.DEFAULT_PREFIX,
    feed_root: str | None = None,
) -> DataFrame:
    """Export at several times into one lasting feed; returns its lists with the time that last wrote each.

    Every run sees the samples added before it and publishes the feed's
    manifest, with one entry per list.  With the ``out`` of a sequence that
    was stopped, finished runs are kept and the others go on from them.
    """
    out = _folder(spark, "resume_feed_runs", out)
    samples, root = _t(spark, folder, "samples"), feed_root or f"{out}/feed"
    lists = spark.createDataFrame([], StructType([*TABLES["export_manifest"].fields, StructField("written_at", LongType())]))
    for now in runs:
        run = f"{out}/{now}"
        if not is_published(spark, run):
            attempt = f"{run}/{uuid.uuid4().hex}"
            seen = samples.where(F.col("added") < now)
            fresh = run_export(spark, seen, lists.drop("written_at"), root, attempt, now, prefix)["written"]
            kept = lists.join(fresh.select("day", "kind"), ["day", "kind"], "left_anti")
            state = kept.unionByName(fresh.withColumn("written_at", F.lit(now).cast("long")))
            _written(spark, attempt, {"export_manifest": state})
            mark_published(spark, run, _paths(attempt, "export_manifest"))
        lists = read_published(spark, run, "export_manifest")
    return lists.select("day", "kind", "file_name", "checksum", "n_rows", "complete", "written_at")


def export_full_hash_sets(
    spark: SparkSession, folder: str, out: str | None = None, prefix: str = feeds.DEFAULT_PREFIX, feed_root: str | None = None
) -> DataFrame:
    """Publish the digests of the whole catalog as four sorted files with a checksum file."""
    out = _folder(spark, "export_full_hash_sets", out)
    root = feed_root or f"{out}/feed"
    sets = _written(spark, f"{out}/lists", {"written": feeds.export_full_hash_sets(_t(spark, folder, "samples"), root, prefix)})["written"]
    publish(spark, out, {"checksum_files": feeds.write_full_manifest(sets, root, prefix)})
    return sets


def write_daily_lists(
    spark: SparkSession, folder: str, out: str | None = None, now: int = NOW, prefix: str = feeds.DEFAULT_PREFIX
) -> DataFrame:
    """Write the four lists of every counted non-empty window; returns their lines."""
    out = _folder(spark, "write_daily_lists", out)
    lines = feeds.window_lines(_t(spark, folder, "samples"), now, prefix)
    publish(spark, out, {"written": feeds.list_checksums_of(lines, root=f"{out}/feed")})
    return feeds.numbered_lines(lines).select("day", "kind", "file_name", "line_no", "line")


def write_manifests(
    spark: SparkSession, folder: str, out: str | None = None, now: int = NOW, prefix: str = feeds.DEFAULT_PREFIX
) -> DataFrame:
    """Write every counted window's checksum file; returns its lines."""
    out = _folder(spark, "write_manifests", out)
    lines = feeds.window_lines(_t(spark, folder, "samples"), now, prefix)
    checksums = _written(spark, f"{out}/lists", {"checksums": feeds.list_checksums_of(lines)})["checksums"]
    publish(spark, out, {"checksum_files": feeds.write_manifest_files(checksums, f"{out}/feed")})
    return feeds.manifest_lines(checksums)


def publish_current(
    spark: SparkSession, folder: str, out: str | None = None, now: int = NOW, prefix: str = feeds.DEFAULT_PREFIX,
    after: Sequence[str] = (), feed_root: str | None = None,
) -> DataFrame:
    """Overwrite the current copies with the latest day's lists; returns their lines."""
    out = _folder(spark, "publish_current", out)
    samples, manifest = _t(spark, folder, "samples", after), _t(spark, folder, "export_manifest", after)
    root = feed_root or f"{out}/feed"
    latest = feeds.latest_export_window(samples, manifest, now).first()["day"]
    done = not feeds.done_days(manifest).where(F.col("day") == F.lit(latest)).isEmpty()
    anchor = samples.agg(F.min("added")).first()[0]
    publish(spark, out, {"current_files": _copy_current(spark, samples, root, latest, manifest if done else None, anchor, now, prefix)})
    names = dict(zip(feeds.KINDS, feeds.current_copies(latest, prefix).values())) if latest else {}
    return feeds.text_lines(spark, root, {kind: name for kind, name in names.items() if all_exist(spark, root, [name])})


# DuckDB statements of the end-to-end results over tables registered as
# views under their names, at the default parameters; used as test oracles.
_ENRICHED_CATALOG_SQL = """
SELECT s.id,
       CASE WHEN s.pending = 1 AND octet_length(b.content) > 0 THEN 0 ELSE s.pending END AS pending_after,
       CASE WHEN s.pending = 1 AND octet_length(b.content) > 0 THEN CAST(octet_length(b.content) AS BIGINT)
            ELSE s.size END AS size
FROM samples s LEFT JOIN blobs b ON s.sha256 = b.sha256
"""

UPLOAD_TO_ENRICHED_CATALOG_SQL = f"""
WITH {ingest.PLACED_CTES},
after AS ({_ENRICHED_CATALOG_SQL})
SELECT p.submission_id, p.sample_id, p.outcome,
       CASE WHEN p.outcome IN ('new', 'repeat') THEN 0 ELSE a.pending_after END AS pending_after,
       CASE WHEN p.outcome IN ('new', 'repeat')
            THEN (SELECT CAST(octet_length(f.content) AS BIGINT) FROM submissions f WHERE f.submission_id = p.first_sub)
            ELSE a.size END AS size
FROM placed p LEFT JOIN after a ON a.id = p.sample_id
UNION ALL
SELECT submission_id, NULL, 'empty', NULL, NULL FROM submissions WHERE octet_length(content) = 0
"""

URL_TO_ENRICHED_CATALOG_SQL = f"""
WITH outcomes AS ({tasks.OUTCOMES_SQL}),
submissions AS (
  SELECT o.task_id AS submission_id, r.content, t.url AS source_url, CAST(1782907200 AS BIGINT) AS submitted_at
  FROM outcomes o
  JOIN url_tasks t ON t.id = o.task_id
  JOIN (SELECT task_id, any_value(content) AS content FROM responses GROUP BY task_id) r ON r.task_id = o.task_id
  WHERE o.outcome = 'ok'
),
{ingest.PLACED_CTES},
after AS ({_ENRICHED_CATALOG_SQL})
SELECT o.task_id, o.outcome, p.sample_id, p.outcome AS ingest,
       CASE WHEN p.sample_id IS NULL THEN NULL
            WHEN p.outcome IN ('new', 'repeat') THEN 0 ELSE a.pending_after END AS pending_after
FROM outcomes o LEFT JOIN placed p ON p.submission_id = o.task_id LEFT JOIN after a ON a.id = p.sample_id
"""

# Compaction keeps the raw-plus-summarized call total and touches no other
# input of the statistics, so the refreshed cache equals a plain refresh.
ROLLUP_THEN_REFRESH_STATS_SQL = stats.REFRESH_STATS_SQL
