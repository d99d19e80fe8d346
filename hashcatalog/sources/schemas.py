"""Declared schemas of the catalog's tables.

Every reader in this package applies one of these explicitly; no schema is
ever inferred from the files.  Times in ``long`` columns are epoch seconds
(UTC); task times are timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SAMPLES = _schema(
    ("id", LongType()),
    ("md5", StringType()),
    ("sha1", StringType()),
    ("sha256", StringType()),
    ("added", LongType()),
    ("counter", IntegerType()),
    ("pending", IntegerType()),
    ("ftype", StringType()),
    ("ssdeep", StringType()),
    ("size", LongType()),
)

SAMPLE_SOURCES = _schema(
    ("id", LongType()),
    ("source", StringType()),
    ("added", LongType()),
)

BLOBS = _schema(
    ("sha256", StringType()),
    ("key", StringType()),
    ("content", BinaryType()),
)

OBJECT_LISTING = _schema(
    ("key", StringType()),
    ("size", LongType()),
)

SUBMISSIONS = _schema(
    ("submission_id", LongType()),
    ("content", BinaryType()),
    ("source_url", StringType()),
    ("submitted_at", LongType()),
)

URL_TASKS = _schema(
    ("id", LongType()),
    ("url", StringType()),
    ("created_at", TimestampType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
    ("fetchall", IntegerType()),
)

RESPONSES = _schema(
    ("task_id", LongType()),
    ("status", IntegerType()),
    ("content", BinaryType()),
    ("error", StringType()),
)

USERS = _schema(
    ("id", LongType()),
    ("last_login", LongType()),
    ("last_login_ip_address", StringType()),
)

API_CALLS = _schema(
    ("ts", LongType()),
    ("endpoint", StringType()),
    ("user_id", LongType()),
)

API_CALLS_DAILY = _schema(
    ("day", DateType()),
    ("endpoint", StringType()),
    ("user_id", LongType()),
    ("call_count", LongType()),
)

STATS_CACHE = _schema(
    ("name", StringType()),
    ("value", StringType()),
    ("updated_at", LongType()),
)

EXPORT_MANIFEST = _schema(
    ("day", DateType()),
    ("kind", StringType()),
    ("file_name", StringType()),
    ("checksum", StringType()),
    ("n_rows", LongType()),
    ("complete", BooleanType()),
)

TABLES: dict[str, StructType] = {
    "samples": SAMPLES,
    "sample_sources": SAMPLE_SOURCES,
    "blobs": BLOBS,
    "object_listing": OBJECT_LISTING,
    "submissions": SUBMISSIONS,
    "url_tasks": URL_TASKS,
    "responses": RESPONSES,
    "users": USERS,
    "api_calls": API_CALLS,
    "api_calls_daily": API_CALLS_DAILY,
    "stats_cache": STATS_CACHE,
    "export_manifest": EXPORT_MANIFEST,
}
