"""Reconciling the catalog with the bucket listing.

A listed key names a sample if its last path segment, stripped and
lower-cased, is a SHA-256.  For each digest the object with the smallest
raw key (byte order) wins.  The listing is reduced to one row per digest
before any join, with a partial aggregate, so a digest listed many times
costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashcatalog.functions.digests import digest_from_key


def parse_object_keys(listing: DataFrame) -> DataFrame:
    return listing.select("key", digest_from_key(F.col("key")).alias("sha256"), "size")


def listed_digests(listing: DataFrame) -> DataFrame:
    """One row per digest: the smallest key naming it and that object's size."""
    return (
        parse_object_keys(listing)
        .filter(F.col("sha256").isNotNull())
        .groupBy("sha256")
        .agg(F.min("key").alias("object_key"), F.min_by("size", "key").alias("listed_size"))
    )


def fill_missing_sizes(samples: DataFrame, listing: DataFrame) -> DataFrame:
    """Catalog rows with a NULL size that the listing fills, with size and source key."""
    return (
        samples.filter(F.col("size").isNull())
        .select("id", "sha256")
        .join(listed_digests(listing), "sha256")
        .select("id", "sha256", F.col("listed_size").alias("size"), F.col("object_key").alias("source_key"))
    )


def unsized_with_listing(samples: DataFrame, listing: DataFrame) -> DataFrame:
    """Catalog rows without a size, each with its digest's listed size (NULL if unlisted)."""
    listed = listed_digests(listing).select("sha256", "listed_size")
    return samples.filter(F.col("size").isNull()).join(listed, "sha256", "left")


def backfill_sizes(samples: DataFrame, listing: DataFrame, unsized: DataFrame | None = None) -> DataFrame:
    """The next catalog: NULL sizes filled from the listing, everything else kept.

    Only rows without a size can change, so only they meet the listing; the
    rows with a size pass through the scan unshuffled.  ``unsized`` may pass
    a materialized ``unsized_with_listing`` shared with the report.
    """
    if unsized is None:
        unsized = unsized_with_listing(samples, listing)
    updated = unsized.select(*[F.col("listed_size").alias("size") if c == "size" else F.col(c) for c in samples.columns])
    return samples.filter(F.col("size").isNotNull()).unionByName(updated)


def backfill_report(samples: DataFrame, listing: DataFrame, unsized: DataFrame | None = None) -> DataFrame:
    """Objects seen (keys without a digest included), rows updated, rows still NULL."""
    if unsized is None:
        unsized = unsized_with_listing(samples, listing)
    per_row = unsized.agg(
        F.count_if(F.col("listed_size").isNotNull()).alias("rows_updated"),
        F.count_if(F.col("listed_size").isNull()).alias("rows_still_null"),
    )
    seen = listing.agg(F.count(F.lit(1)).alias("objects_seen"))
    parts = seen.select(F.lit("objects_seen").alias("name"), F.col("objects_seen").alias("v")).unionByName(
        per_row.select(F.lit("rows_updated").alias("name"), F.col("rows_updated").alias("v"))
    ).unionByName(per_row.select(F.lit("rows_still_null").alias("name"), F.col("rows_still_null").alias("v")))
    names = ["objects_seen", "rows_updated", "rows_still_null"]
    return parts.agg(*[F.max(F.when(F.col("name") == n, F.col("v"))).alias(n) for n in names]).select(
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    )


def catalog_bucket_reconciliation(samples: DataFrame, listing: DataFrame) -> DataFrame:
    """Digests present on one side only: ``catalog_only`` or ``bucket_only``."""
    catalog = samples.groupBy("sha256").agg(
        F.min("id").alias("sample_id"), F.min_by("size", "id").alias("catalog_size")
    )
    bucket = listed_digests(listing)
    both = catalog.join(bucket, "sha256", "full_outer")
    return both.filter(F.col("sample_id").isNull() | F.col("object_key").isNull()).select(
        "sha256",
        F.when(F.col("object_key").isNull(), F.lit("catalog_only")).otherwise(F.lit("bucket_only")).alias("side"),
        "sample_id",
        "object_key",
        F.when(F.col("object_key").isNull(), F.col("catalog_size")).otherwise(F.col("listed_size")).alias("size"),
    )


def scan_object_listing(listing: DataFrame) -> DataFrame:
    """Every listed object, key and size exactly as listed."""
    return listing.select("key", "size")


# DuckDB statements of the same results over tables registered as views
# under their names; used as test oracles.
PARSE_OBJECT_KEYS_SQL = """
SELECT key,
       CASE WHEN regexp_full_match(seg, '[0-9a-f]{64}') THEN seg END AS sha256,
       size
FROM (
  SELECT key, size,
         lower(trim(regexp_extract(key, '[^/]*$'), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS seg
  FROM object_listing
)
"""

_LISTED_SQL = f"""
SELECT sha256, min(key) AS object_key, arg_min(size, key) AS listed_size
FROM ({PARSE_OBJECT_KEYS_SQL}) WHERE sha256 IS NOT NULL GROUP BY sha256
"""

SCAN_OBJECT_LISTING_SQL = "SELECT key, size FROM object_listing"

FILL_MISSING_SIZES_SQL = f"""
SELECT s.id, s.sha256, l.listed_size AS size, l.object_key AS source_key
FROM samples s JOIN ({_LISTED_SQL}) l ON s.sha256 = l.sha256
WHERE s.size IS NULL
"""

BACKFILL_SIZES_SQL = f"""
SELECT s.id, coalesce(s.size, l.listed_size) AS size
FROM samples s LEFT JOIN ({_LISTED_SQL}) l ON s.sha256 = l.sha256
"""

BACKFILL_REPORT_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM object_listing) AS objects_seen,
       (SELECT CAST(count(*) AS BIGINT) FROM ({FILL_MISSING_SIZES_SQL})) AS rows_updated,
       (SELECT CAST(count(*) AS BIGINT) FROM ({BACKFILL_SIZES_SQL}) WHERE size IS NULL) AS rows_still_null
"""

CATALOG_BUCKET_RECONCILIATION_SQL = f"""
WITH c AS (
  SELECT sha256, min(id) AS sample_id, arg_min(size, id) AS catalog_size
  FROM samples WHERE sha256 IS NOT NULL GROUP BY sha256
), l AS ({_LISTED_SQL})
SELECT coalesce(c.sha256, l.sha256) AS sha256,
       CASE WHEN l.sha256 IS NULL THEN 'catalog_only' ELSE 'bucket_only' END AS side,
       c.sample_id, l.object_key,
       CASE WHEN l.sha256 IS NULL THEN c.catalog_size ELSE l.listed_size END AS size
FROM c FULL OUTER JOIN l ON c.sha256 = l.sha256
WHERE c.sha256 IS NULL OR l.sha256 IS NULL
"""
