"""Reads, filters and integrity checks over the catalog of samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashcatalog.functions.calendar import date_start, date_text, instant, utc_date
from hashcatalog.functions.digests import MD5_PATTERN, SHA1_PATTERN, SHA256_PATTERN, shard_key

# Default range of samples_added_between: January 2024, UTC.
JANUARY_2024 = (1704067200, 1706745600)


def pending_samples(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("pending") == 1).select("id", "md5", "sha256")


def samples_added_between(samples: DataFrame, start: int = JANUARY_2024[0], end: int = JANUARY_2024[1]) -> DataFrame:
    """Digests of samples with ``start <= added < end`` (half-open; pending included)."""
    added = F.col("added")
    return samples.filter((added >= F.lit(start)) & (added < F.lit(end))).select("id", "md5", "sha1", "sha256")


def shard_keys(samples: DataFrame) -> DataFrame:
    return samples.select("id", shard_key(F.col("sha256")).alias("key"))


def calendar_columns(samples: DataFrame) -> DataFrame:
    """Instant, UTC date, year, UTC midnight and date text of each ``added``."""
    day = utc_date(F.col("added"))
    return samples.select(
        "id",
        instant(F.col("added")).alias("added_at"),
        day.alias("day"),
        F.year(day).cast("int").alias("year"),
        date_start(day).alias("day_start"),
        date_text(day).alias("day_text"),
    )


def validation_reason(samples: DataFrame):
    """The first failed check of a catalog row, or NULL when all pass."""

    def fails(column: str, pattern: str):
        return ~F.coalesce(F.col(column).rlike(pattern), F.lit(False))

    return (
        F.when(fails("md5", MD5_PATTERN), F.lit("md5"))
        .when(F.col("sha1").isNotNull() & fails("sha1", SHA1_PATTERN), F.lit("sha1"))
        .when(fails("sha256", SHA256_PATTERN), F.lit("sha256"))
        .when(~F.coalesce(F.col("pending").isin(0, 1), F.lit(False)), F.lit("pending"))
        .when(F.col("added").isNull(), F.lit("added"))
    )


def load_catalog_validated(samples: DataFrame) -> DataFrame:
    """Every row with ``valid`` and the first failed check as ``reason``."""
    reason = validation_reason(samples)
    return samples.select("id", reason.isNull().alias("valid"), reason.alias("reason"))


def split_valid(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid catalog rows, and the others with their reason, for quarantine."""
    checked = samples.withColumn("reason", validation_reason(samples))
    return (
        checked.filter(F.col("reason").isNull()).drop("reason"),
        checked.filter(F.col("reason").isNotNull()),
    )


def digest_conflicts(samples: DataFrame) -> DataFrame:
    """SHA-256 values held under several ids, and MD5 values shared by different SHA-256s.

    The MD5 check first reduces to distinct (md5, sha256) pairs, so a hot
    MD5 is combined map-side before it is grouped.
    """
    sha = (
        samples.filter(F.col("sha256").isNotNull())
        .groupBy("sha256")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.min("id").alias("first_id"))
        .filter(F.col("n_ids") >= 2)
        .select(F.lit("sha256").alias("kind"), F.col("sha256").alias("digest"), "n_ids", "first_id")
    )
    md5 = (
        samples.filter(F.col("md5").isNotNull())
        .groupBy("md5", "sha256")
        .agg(F.min("id").alias("first_id"))
        .groupBy("md5")
        .agg(F.count("sha256").alias("n_ids"), F.min("first_id").alias("first_id"))
        .filter(F.col("n_ids") >= 2)
        .select(F.lit("md5").alias("kind"), F.col("md5").alias("digest"), "n_ids", "first_id")
    )
    return sha.unionByName(md5)


def ingest_volume_by_day(samples: DataFrame) -> DataFrame:
    """Per UTC day of ``added``: samples, pending ones, known bytes and rows without a size.

    The growth curve of the corpus; NULL ``added`` forms one NULL day.
    """
    return samples.groupBy(utc_date(F.col("added")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.col("pending") == 1).alias("n_pending"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("known_bytes"),
        F.count_if(F.col("size").isNull()).alias("n_unsized"),
    )


# DuckDB statements of the same results over tables registered as views
# under their names, at the default parameters; used as test oracles.
_DAY_OF_ADDED = "DATE '1970-01-01' + CAST(floor(added / 86400) AS INTEGER)"

SCAN_CATALOG_SQL = "SELECT id, md5, sha1, sha256, added, counter, pending, ftype, ssdeep, size FROM samples"

PENDING_SAMPLES_SQL = "SELECT id, md5, sha256 FROM samples WHERE pending = 1"

SAMPLES_ADDED_BETWEEN_SQL = """
SELECT id, md5, sha1, sha256 FROM samples WHERE added >= 1704067200 AND added < 1706745600
"""

SHARD_KEYS_SQL = """
SELECT id, substr(sha256, 1, 3) || '/' || substr(sha256, 4, 3) || '/' || substr(sha256, 7, 3) || '/' || sha256 AS key
FROM samples
"""

CALENDAR_COLUMNS_SQL = f"""
SELECT id, make_timestamptz(added * 1000000) AS added_at, {_DAY_OF_ADDED} AS day,
       CAST(year({_DAY_OF_ADDED}) AS INTEGER) AS year,
       CAST(floor(added / 86400) * 86400 AS BIGINT) AS day_start,
       strftime({_DAY_OF_ADDED}, '%Y-%m-%d') AS day_text
FROM samples
"""

DIGEST_CONFLICTS_SQL = """
SELECT 'sha256' AS kind, sha256 AS digest, CAST(count(*) AS BIGINT) AS n_ids, min(id) AS first_id
FROM samples WHERE sha256 IS NOT NULL GROUP BY sha256 HAVING count(*) >= 2
UNION ALL
SELECT 'md5', md5, CAST(count(DISTINCT sha256) AS BIGINT), min(id)
FROM samples WHERE md5 IS NOT NULL GROUP BY md5 HAVING count(DISTINCT sha256) >= 2
"""

LOAD_CATALOG_VALIDATED_SQL = """
SELECT id, reason IS NULL AS valid, reason FROM (
  SELECT id, CASE
    WHEN NOT coalesce(regexp_full_match(md5, '[0-9a-f]{32}'), false) THEN 'md5'
    WHEN sha1 IS NOT NULL AND NOT regexp_full_match(sha1, '[0-9a-f]{40}') THEN 'sha1'
    WHEN NOT coalesce(regexp_full_match(sha256, '[0-9a-f]{64}'), false) THEN 'sha256'
    WHEN NOT coalesce(pending IN (0, 1), false) THEN 'pending'
    WHEN added IS NULL THEN 'added'
  END AS reason
  FROM samples
)
"""


#: The host of a URL, after any user name and before any port; the rest may be malformed.
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)"


def source_hosts(sources: DataFrame) -> DataFrame:
    """Per source-URL host: provenance rows, distinct samples, and whether it is an IP literal.

    The host is the lower-cased host part of ``source`` with white space
    trimmed; URLs without one group under a NULL host.  Distinct samples
    are counted after a first grouping by (host, id), so a host that feeds
    a third of the catalog is combined map-side before its final group.
    """
    host = F.nullif(F.lower(F.regexp_extract(F.trim(F.col("source")), HOST, 1)), F.lit(""))
    per_sample = sources.select(host.alias("host"), "id").groupBy("host", "id").agg(F.count(F.lit(1)).alias("_n"))
    return per_sample.groupBy("host").agg(
        F.sum("_n").cast("long").alias("n_sources"),
        F.count(F.lit(1)).cast("long").alias("n_samples"),
    ).select(
        "host",
        "n_sources",
        "n_samples",
        F.coalesce(
            F.col("host").rlike(r"^(\d{1,3}\.){3}\d{1,3}$") | F.col("host").startswith("["), F.lit(False)
        ).alias("ip_literal"),
    )

INGEST_VOLUME_BY_DAY_SQL = f"""
SELECT {_DAY_OF_ADDED} AS day, CAST(count(*) AS BIGINT) AS n_samples,
       CAST(count(*) FILTER (WHERE pending = 1) AS BIGINT) AS n_pending,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS known_bytes,
       CAST(count(*) FILTER (WHERE size IS NULL) AS BIGINT) AS n_unsized
FROM samples GROUP BY 1
"""
