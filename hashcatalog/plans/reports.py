"""Read-only jobs over a folder of catalog tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``), reads what it needs with the declared
schemas, and returns a lazy DataFrame: nothing runs until the caller acts
on it, so Catalyst sees the whole plan, pushes filters into the Parquet
scans and prunes unread columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashcatalog.functions.filetype import with_file_type
from hashcatalog.functions.fuzzy import fuzzy_hash
from hashcatalog.operators import backfill, blobs, catalog, enrichment, feeds, hunting, ingest, load, relations, retention, stats, tasks
from hashcatalog.sources.tables import read_table

NOW = 1782907200


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# Catalog reads and filters.

def scan_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """All ten catalog columns, exactly as stored, read with the declared schema."""
    return _t(spark, folder, "samples")


def pending_samples(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.pending_samples(_t(spark, folder, "samples"))


def samples_added_between(spark: SparkSession, folder: str, start: int = 1704067200, end: int = 1706745600) -> DataFrame:
    return catalog.samples_added_between(_t(spark, folder, "samples"), start, end)


def shard_keys(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.shard_keys(_t(spark, folder, "samples"))


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.calendar_columns(_t(spark, folder, "samples"))


def digest_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.digest_conflicts(_t(spark, folder, "samples"))


# Statistics.

def total_samples(spark: SparkSession, folder: str) -> DataFrame:
    return stats.total_samples(_t(spark, folder, "samples"))


def upload_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return stats.upload_time_bounds(_t(spark, folder, "samples"))


def uploads_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return stats.uploads_by_year(_t(spark, folder, "samples"))


def top_file_types(spark: SparkSession, folder: str) -> DataFrame:
    return stats.top_file_types(_t(spark, folder, "samples"))


def file_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return stats.file_type_breakdown(_t(spark, folder, "samples")).select("ftype", "n")


def total_bytes(spark: SparkSession, folder: str) -> DataFrame:
    return stats.total_bytes(_t(spark, folder, "samples"))


def api_calls_all_time(spark: SparkSession, folder: str) -> DataFrame:
    return stats.api_calls_all_time(_t(spark, folder, "api_calls"), _t(spark, folder, "api_calls_daily"))


def encode_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.encode_stats(
        _t(spark, folder, "samples"), _t(spark, folder, "api_calls"), _t(spark, folder, "api_calls_daily")
    )


def upsert_stats(spark: SparkSession, folder: str, now: int = NOW) -> DataFrame:
    fresh = encode_stats(spark, folder)
    return stats.upsert_stats(_t(spark, folder, "stats_cache"), fresh, now)


# Retention.

def rollup_calls_daily(spark: SparkSession, folder: str, now: int = NOW, raw_days: int = 30) -> DataFrame:
    return retention.rollup_calls_daily(_t(spark, folder, "api_calls"), now, raw_days)


def merge_daily_counts(spark: SparkSession, folder: str, now: int = NOW, raw_days: int = 30) -> DataFrame:
    delta = retention.rollup_calls_daily(_t(spark, folder, "api_calls"), now, raw_days)
    return retention.merge_daily_counts(_t(spark, folder, "api_calls_daily"), delta)


def expire_raw_calls(spark: SparkSession, folder: str, now: int = NOW, raw_days: int = 30) -> DataFrame:
    return retention.expire_raw_calls(_t(spark, folder, "api_calls"), now, raw_days)


def collapse_daily_calls(spark: SparkSession, folder: str, now: int = NOW, user_days: int = 365) -> DataFrame:
    return retention.collapse_daily_calls(_t(spark, folder, "api_calls_daily"), now, user_days)


def expire_user_dailies(spark: SparkSession, folder: str, now: int = NOW, user_days: int = 365) -> DataFrame:
    return retention.expire_user_dailies(_t(spark, folder, "api_calls_daily"), now, user_days)


def scrub_inactive_users(spark: SparkSession, folder: str, now: int = NOW, days: int = 90) -> DataFrame:
    return retention.scrub_inactive_users(_t(spark, folder, "users"), now, days)


def retention_report(spark: SparkSession, folder: str, now: int = NOW) -> DataFrame:
    return retention.retention_report(
        _t(spark, folder, "api_calls"), _t(spark, folder, "api_calls_daily"), _t(spark, folder, "users"), now
    )


def daily_endpoint_totals(spark: SparkSession, folder: str) -> DataFrame:
    return retention.daily_endpoint_totals(_t(spark, folder, "api_calls"), _t(spark, folder, "api_calls_daily"))


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return retention.approx_daily_active_users(_t(spark, folder, "api_calls"))


def top_api_users(spark: SparkSession, folder: str, k: int = retention.TOP_USERS) -> DataFrame:
    return retention.top_api_users(
        _t(spark, folder, "api_calls"), _t(spark, folder, "api_calls_daily"), _t(spark, folder, "users"), k
    )


# Bucket listing and backfill.

def scan_object_listing(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.scan_object_listing(_t(spark, folder, "object_listing"))


def parse_object_keys(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.parse_object_keys(_t(spark, folder, "object_listing"))


def fill_missing_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.fill_missing_sizes(_t(spark, folder, "samples"), _t(spark, folder, "object_listing"))


def backfill_report(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.backfill_report(_t(spark, folder, "samples"), _t(spark, folder, "object_listing"))


def catalog_bucket_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.catalog_bucket_reconciliation(_t(spark, folder, "samples"), _t(spark, folder, "object_listing"))


# Stored objects.

def read_blobs(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.read_blobs(_t(spark, folder, "samples"), _t(spark, folder, "blobs"))


def blob_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return blobs.blob_integrity_check(_t(spark, folder, "blobs"))


def classify_file_types(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored object's file-type label, from its bytes."""
    return with_file_type(_t(spark, folder, "blobs")).select("sha256", "key", "ftype")


def fuzzy_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored object's context-triggered piecewise hash."""
    b = _t(spark, folder, "blobs")
    return b.select("sha256", "key", fuzzy_hash(F.col("content")).alias("ssdeep"))


def enrich_preview(spark: SparkSession, folder: str) -> DataFrame:
    """What enrichment would do to each pending row, without writing."""
    return enrichment.enrich_pending(_t(spark, folder, "samples"), _t(spark, folder, "blobs"))


def apply_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    samples = _t(spark, folder, "samples")
    results = enrichment.enrich_pending(samples, _t(spark, folder, "blobs"))
    return enrichment.apply_enrichment(samples, results).select("id", "pending", "size", "ftype", "ssdeep")


# Submissions and ingest lookups.

def content_digests(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.content_digests(_t(spark, folder, "submissions"))


def content_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.content_sizes(_t(spark, folder, "submissions"))


def drop_empty_content(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.drop_empty_content(_t(spark, folder, "submissions"))


def resolve_by_sha256(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.resolve_by_sha256(_t(spark, folder, "submissions"), _t(spark, folder, "samples"))


def resolve_by_md5(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.resolve_by_md5(_t(spark, folder, "submissions"), _t(spark, folder, "samples"))


def unseen_sources(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.unseen_sources(
        _t(spark, folder, "submissions"), _t(spark, folder, "samples"), _t(spark, folder, "sample_sources")
    )


def insert_new_samples(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest(
        _t(spark, folder, "submissions"), _t(spark, folder, "samples"), _t(spark, folder, "sample_sources")
    ).new_samples


def insert_new_sources(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest(
        _t(spark, folder, "submissions"), _t(spark, folder, "samples"), _t(spark, folder, "sample_sources")
    ).new_sources


# URL tasks.

def pending_url_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return tasks.pending_url_tasks(_t(spark, folder, "url_tasks"))


def skip_self_urls(spark: SparkSession, folder: str, self_token: str = tasks.SELF_TOKEN) -> DataFrame:
    return tasks.skip_self_urls(_t(spark, folder, "url_tasks"), self_token)


def gate_responses(spark: SparkSession, folder: str, max_bytes: int = tasks.MAX_BYTES) -> DataFrame:
    return tasks.gate_responses(_t(spark, folder, "responses"), max_bytes)


def attach_responses(spark: SparkSession, folder: str) -> DataFrame:
    return tasks.attach_responses(_t(spark, folder, "url_tasks"), _t(spark, folder, "responses"))


def stamp_tasks(spark: SparkSession, folder: str, now: int = NOW) -> DataFrame:
    t = _t(spark, folder, "url_tasks")
    outcomes = tasks.task_outcomes(t, _t(spark, folder, "responses"), now)
    return tasks.stamp_tasks(t, outcomes, now)


# Feeds.

def assign_export_windows(spark: SparkSession, folder: str, now: int = NOW) -> DataFrame:
    return feeds.assign_export_windows(_t(spark, folder, "samples"), now)


def format_hash_lines(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.format_hash_lines(_t(spark, folder, "samples"))


def list_checksums(spark: SparkSession, folder: str, now: int = NOW) -> DataFrame:
    return feeds.list_checksums(_t(spark, folder, "samples"), now)


def windows_to_export(spark: SparkSession, folder: str, now: int = NOW) -> DataFrame:
    return feeds.windows_to_export(_t(spark, folder, "samples"), _t(spark, folder, "export_manifest"), now)


def latest_export_window(spark: SparkSession, folder: str, now: int = NOW) -> DataFrame:
    return feeds.latest_export_window(_t(spark, folder, "samples"), _t(spark, folder, "export_manifest"), now)


def audit_exported_days(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.audit_exported_days(_t(spark, folder, "samples"), _t(spark, folder, "export_manifest"))


def source_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.source_hosts(_t(spark, folder, "sample_sources"))


def scan_catalog_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "tbl_samples",
    lower_id: int = 0,
    upper_id: int = 1 << 40,
    num_partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The catalog read from a live database, in parallel id ranges, with the declared schema."""
    from hashcatalog.sources.tables import read_jdbc_table

    return read_jdbc_table(spark, url, table, "samples", "id", lower_id, upper_id, num_partitions, properties)


def scan_bucket_folder(spark: SparkSession, root: str) -> DataFrame:
    """A bucket copy on a filesystem listed as (key, size), bodies unread."""
    return blobs.list_objects(spark, root)


def ingest_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.ingest_volume_by_day(_t(spark, folder, "samples"))


def stale_pending(spark: SparkSession, folder: str, now: int = NOW, days: int = 7) -> DataFrame:
    return enrichment.stale_pending(_t(spark, folder, "samples"), _t(spark, folder, "blobs"), now, days)


# Relations between samples, and load by users.

def shared_source_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The distribution cluster of every sample: samples that one URL, or a chain of them, connects."""
    return relations.shared_source_clusters(_t(spark, folder, "samples"), _t(spark, folder, "sample_sources"))


def similar_samples(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of samples whose fuzzy hashes show shared content."""
    return relations.similar_samples(_t(spark, folder, "samples"))


def peak_api_load(spark: SparkSession, folder: str, span: int = load.SPAN) -> DataFrame:
    """Each user's busiest ``span`` seconds in the raw call log."""
    return load.peak_api_load(_t(spark, folder, "api_calls"), span)


def hunt_byte_patterns(spark: SparkSession, folder: str, patterns: Mapping[str, str] = hunting.PATTERNS) -> DataFrame:
    """The stored objects, and their samples, whose bytes hold any of the named patterns."""
    return hunting.hunt_byte_patterns(_t(spark, folder, "blobs"), _t(spark, folder, "samples"), patterns)
