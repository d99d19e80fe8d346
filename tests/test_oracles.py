"""Every query with a SQL statement of its result, checked against DuckDB.

Runs at scale 0.01 and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from hashcatalog.operators import backfill, blobs, catalog, enrichment, feeds, ingest, retention, stats, tasks
from hashcatalog.plans import jobs, reports

# The total of API calls is compared with hand-counted figures in test_reported_faults.py.
def without_calls(query):
    return lambda spark, folder: query(spark, folder).where("name != 'api_calls_all_time'")


def sql_without_calls(sql):
    return f"SELECT * FROM ({sql}) WHERE name != 'api_calls_all_time'"


CASES = [
    ("total_samples", reports.total_samples, stats.TOTAL_SAMPLES_SQL, None),
    ("upload_time_bounds", reports.upload_time_bounds, stats.UPLOAD_TIME_BOUNDS_SQL, None),
    ("uploads_by_year", reports.uploads_by_year, stats.UPLOADS_BY_YEAR_SQL, None),
    ("top_file_types", reports.top_file_types, stats.TOP_FILE_TYPES_SQL, None),
    ("file_type_breakdown", reports.file_type_breakdown, stats.FILE_TYPE_BREAKDOWN_SQL, None),
    ("total_bytes", reports.total_bytes, stats.TOTAL_BYTES_SQL, None),
    ("encode_stats", without_calls(reports.encode_stats), sql_without_calls(stats.ENCODE_STATS_SQL), None),
    ("upsert_stats", without_calls(reports.upsert_stats), sql_without_calls(stats.UPSERT_STATS_SQL), None),
    ("refresh_stats", without_calls(jobs.refresh_stats), sql_without_calls(stats.REFRESH_STATS_SQL), None),
    ("rollup_calls_daily", reports.rollup_calls_daily, retention.ROLLUP_CALLS_DAILY_SQL, None),
    ("merge_daily_counts", reports.merge_daily_counts, retention.MERGE_DAILY_COUNTS_SQL, None),
    ("expire_raw_calls", reports.expire_raw_calls, retention.EXPIRE_RAW_CALLS_SQL, None),
    ("collapse_daily_calls", reports.collapse_daily_calls, retention.COLLAPSE_DAILY_CALLS_SQL, None),
    ("expire_user_dailies", reports.expire_user_dailies, retention.EXPIRE_USER_DAILIES_SQL, None),
    ("compact_api_calls", jobs.compact_api_calls, retention.COMPACT_API_CALLS_SQL, None),
    ("scrub_inactive_users", reports.scrub_inactive_users, retention.SCRUB_INACTIVE_USERS_SQL, None),
    ("cleanup_users", jobs.cleanup_users, retention.CLEANUP_USERS_SQL, None),
    ("retention_report", reports.retention_report, retention.RETENTION_REPORT_SQL, None),
    ("daily_endpoint_totals", reports.daily_endpoint_totals, retention.DAILY_ENDPOINT_TOTALS_SQL, None),
    ("top_api_users", reports.top_api_users, retention.TOP_API_USERS_SQL, None),
    ("scan_catalog", reports.scan_catalog, catalog.SCAN_CATALOG_SQL, None),
    ("pending_samples", reports.pending_samples, catalog.PENDING_SAMPLES_SQL, None),
    ("samples_added_between", reports.samples_added_between, catalog.SAMPLES_ADDED_BETWEEN_SQL, None),
    ("shard_keys", reports.shard_keys, catalog.SHARD_KEYS_SQL, None),
    ("calendar_columns", reports.calendar_columns, catalog.CALENDAR_COLUMNS_SQL, None),
    ("digest_conflicts", reports.digest_conflicts, catalog.DIGEST_CONFLICTS_SQL, None),
    ("load_catalog_validated", jobs.load_catalog_validated, catalog.LOAD_CATALOG_VALIDATED_SQL, None),
    ("ingest_volume_by_day", reports.ingest_volume_by_day, catalog.INGEST_VOLUME_BY_DAY_SQL, None),
    ("stale_pending", reports.stale_pending, enrichment.STALE_PENDING_SQL, None),
    ("scan_object_listing", reports.scan_object_listing, backfill.SCAN_OBJECT_LISTING_SQL, None),
    ("parse_object_keys", reports.parse_object_keys, backfill.PARSE_OBJECT_KEYS_SQL, None),
    ("fill_missing_sizes", reports.fill_missing_sizes, backfill.FILL_MISSING_SIZES_SQL, None),
    ("backfill_sizes", jobs.backfill_sizes, backfill.BACKFILL_SIZES_SQL, None),
    ("backfill_report", reports.backfill_report, backfill.BACKFILL_REPORT_SQL, None),
    ("catalog_bucket_reconciliation", reports.catalog_bucket_reconciliation, backfill.CATALOG_BUCKET_RECONCILIATION_SQL, None),
    ("blob_integrity_check", reports.blob_integrity_check, blobs.BLOB_INTEGRITY_CHECK_SQL, None),
    ("read_blobs", reports.read_blobs, enrichment.READ_BLOBS_SQL, None),
    ("enrich_pending", jobs.enrich_pending, enrichment.ENRICH_OUTCOMES_SQL, ["id", "outcome", "size", "pending_after"]),
    ("content_digests", reports.content_digests, ingest.CONTENT_DIGESTS_SQL, None),
    ("content_sizes", reports.content_sizes, ingest.CONTENT_SIZES_SQL, None),
    ("drop_empty_content", reports.drop_empty_content, ingest.DROP_EMPTY_CONTENT_SQL, None),
    ("resolve_by_sha256", reports.resolve_by_sha256, ingest.RESOLVE_BY_SHA256_SQL, None),
    ("resolve_by_md5", reports.resolve_by_md5, ingest.RESOLVE_BY_MD5_SQL, None),
    ("unseen_sources", reports.unseen_sources, ingest.UNSEEN_SOURCES_SQL, None),
    ("ingest_submissions", jobs.ingest_submissions, ingest.INGEST_SUBMISSIONS_SQL, None),
    ("insert_new_sources", reports.insert_new_sources, ingest.INSERT_NEW_SOURCES_SQL, None),
    ("write_blobs", jobs.write_blobs, ingest.WRITE_BLOBS_SQL, None),
    ("pending_url_tasks", reports.pending_url_tasks, tasks.PENDING_URL_TASKS_SQL, None),
    ("skip_self_urls", reports.skip_self_urls, tasks.SKIP_SELF_URLS_SQL, None),
    ("gate_responses", reports.gate_responses, tasks.GATE_RESPONSES_SQL, None),
    ("attach_responses", reports.attach_responses, tasks.ATTACH_RESPONSES_SQL, None),
    ("process_url_tasks", jobs.process_url_tasks, tasks.PROCESS_URL_TASKS_SQL, None),
    ("stamp_tasks", reports.stamp_tasks, tasks.STAMP_TASKS_SQL, None),
    ("assign_export_windows", reports.assign_export_windows, feeds.ASSIGN_EXPORT_WINDOWS_SQL, None),
    ("format_hash_lines", reports.format_hash_lines, feeds.FORMAT_HASH_LINES_SQL, None),
    ("list_checksums", reports.list_checksums, feeds.LIST_CHECKSUMS_SQL, None),
    ("windows_to_export", reports.windows_to_export, feeds.WINDOWS_TO_EXPORT_SQL, None),
    ("latest_export_window", reports.latest_export_window, feeds.LATEST_EXPORT_WINDOW_SQL, None),
    ("write_daily_lists", jobs.write_daily_lists, feeds.WRITE_DAILY_LISTS_SQL, None),
    ("write_manifests", jobs.write_manifests, feeds.WRITE_MANIFESTS_SQL, None),
    ("export_daily", jobs.export_daily, feeds.EXPORT_DAILY_SQL, None),
    ("publish_current", jobs.publish_current, feeds.PUBLISH_CURRENT_SQL, None),
    ("audit_exported_days", reports.audit_exported_days, feeds.AUDIT_EXPORTED_DAYS_SQL, None),
    ("upload_to_enriched_catalog", jobs.upload_to_enriched_catalog, jobs.UPLOAD_TO_ENRICHED_CATALOG_SQL, None),
    ("url_to_enriched_catalog", jobs.url_to_enriched_catalog, jobs.URL_TO_ENRICHED_CATALOG_SQL, None),
    ("rollup_then_refresh_stats", without_calls(jobs.rollup_then_refresh_stats), sql_without_calls(jobs.ROLLUP_THEN_REFRESH_STATS_SQL), None),
]


@pytest.mark.parametrize("name,query,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_at_sf001(spark, sf001, name, query, sql, columns):
    assert_same(query(spark, sf001), duck(sf001), sql, columns)


@pytest.mark.parametrize("name,query,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, name, query, sql, columns):
    assert_same(query(spark, odd), duck(odd), sql, columns)
