"""Ingest of submitted files: deduplicate by SHA-256, store, record provenance.

Plan shape, chosen for a catalog far larger than any batch:

* Digests and sizes are computed in the submissions scan; content is then
  dropped, and only metadata is shuffled.
* The catalog and the sources table are first reduced to the batch's
  digests and pairs by a left-semi join, whose build side is the batch.
  With a small batch, adaptive execution broadcasts it and the large table
  is only scanned, never shuffled.
* New ids are the catalog maximum plus a dense rank in order of each new
  digest's first submission, computed by ``ordering.numbered`` without a
  single-task window.
* The batch joined with its catalog ids, and the batch's unrecorded
  source pairs, are checkpointed, so the outputs read those batch-sized
  tables and the catalog and sources table are each scanned once per
  batch, not once per output.
* Content comes back (one join on submission id) only for the first
  submission of each new digest, to be stored and classified.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashcatalog.functions.digests import md5_hex, n_bytes, sha1_hex, sha256_hex, shard_key
from hashcatalog.functions.filetype import with_file_type
from hashcatalog.functions.ordering import numbered
from hashcatalog.sources.schemas import SAMPLE_SOURCES
from hashcatalog.sources.workspace import shared_root


def content_digests(submissions: DataFrame) -> DataFrame:
    c = F.col("content")
    return submissions.select(
        "submission_id", md5_hex(c).alias("md5"), sha1_hex(c).alias("sha1"), sha256_hex(c).alias("sha256")
    )


def content_sizes(submissions: DataFrame) -> DataFrame:
    return submissions.select("submission_id", n_bytes(F.col("content")).alias("n_bytes"))


def drop_empty_content(submissions: DataFrame) -> DataFrame:
    """Submissions with at least one byte; zero-byte content is dropped."""
    return content_sizes(submissions).filter(F.col("n_bytes") > 0)


def hashed_submissions(submissions: DataFrame) -> DataFrame:
    """Non-empty submissions with their digests and size, without the content."""
    c = F.col("content")
    return with_file_type(submissions.filter(F.octet_length(c) > 0)).select(
        "submission_id",
        md5_hex(c).alias("md5"),
        sha1_hex(c).alias("sha1"),
        sha256_hex(c).alias("sha256"),
        n_bytes(c).alias("n_bytes"),
        "ftype",
        "source_url",
        "submitted_at",
    )


def first_catalog_ids(samples: DataFrame, batch: DataFrame, digest: str) -> DataFrame:
    """Smallest catalog id per digest, for the digests that occur in ``batch``."""
    wanted = batch.select(digest).distinct()
    return (
        samples.select(digest, "id")
        .join(wanted, digest, "left_semi")
        .groupBy(digest)
        .agg(F.min("id").alias("sample_id"))
    )


def resolve_by_sha256(submissions: DataFrame, samples: DataFrame, hashed: DataFrame | None = None) -> DataFrame:
    """Each non-empty submission's SHA-256 and smallest catalog id (NULL if new)."""
    h = hashed if hashed is not None else hashed_submissions(submissions)
    known = first_catalog_ids(samples, h, "sha256")
    return h.join(known, "sha256", "left").select("submission_id", "sha256", "sample_id")


def resolve_by_md5(submissions: DataFrame, samples: DataFrame, hashed: DataFrame | None = None) -> DataFrame:
    """Each non-empty submission's MD5 and the smallest catalog id with it (NULL on a miss)."""
    h = hashed if hashed is not None else hashed_submissions(submissions)
    known = first_catalog_ids(samples, h, "md5")
    return h.join(known, "md5", "left").select("submission_id", "md5", "sample_id")


def _valid_url():
    return F.col("source_url").isNotNull() & (F.col("source_url") != F.lit(""))


def unrecorded_pairs(pairs: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows of ``pairs`` (id, source, ...) whose exact pair ``sources`` lacks.

    The sources table is reduced to the batch's pairs first, so only that
    reduction is joined back.
    """
    recorded = sources.select("id", "source").join(pairs.select("id", "source"), ["id", "source"], "left_semi")
    return pairs.join(recorded, ["id", "source"], "left_anti")


def unseen_sources(
    submissions: DataFrame, samples: DataFrame, sources: DataFrame, hashed: DataFrame | None = None
) -> DataFrame:
    """Pairs of known sample and source URL in the batch that are not yet recorded."""
    resolved = resolve_by_sha256(submissions, samples, hashed)
    h = hashed if hashed is not None else hashed_submissions(submissions)
    pairs = (
        h.filter(_valid_url())
        .select("submission_id", F.col("source_url").alias("source"))
        .join(resolved.filter(F.col("sample_id").isNotNull()).select("submission_id", F.col("sample_id").alias("id")), "submission_id")
        .select("id", "source")
        .distinct()
    )
    return unrecorded_pairs(pairs, sources).select(F.col("id").alias("sample_id"), "source")


@dataclass
class IngestResult:
    outcomes: DataFrame  # submission_id, sha256, sample_id, outcome, new_source
    new_samples: DataFrame  # catalog rows to append
    new_sources: DataFrame  # sample_sources rows to append
    new_blobs: DataFrame  # sha256, key, content, n_bytes


def ingest(
    submissions: DataFrame,
    samples: DataFrame,
    sources: DataFrame,
    hashed: DataFrame | None = None,
    baseline: DataFrame | None = None,
) -> IngestResult:
    """Deduplicate a batch of submissions into the catalog.

    ``hashed`` may pass a materialized ``hashed_submissions`` so that the
    bytes are hashed once however many outputs are written.  The batch
    resolved against the catalog is checkpointed here, and the table of new
    ids, which every output uses, by ``numbered``.

    ``baseline`` is the catalog before the first of a sequence of batches
    (a stream, or a backlog ingested in ordered parts).  Content that only
    an earlier batch of the sequence added is then a ``repeat``, not
    ``known``, so the parts give the same outcomes as one batch.
    """
    h = hashed if hashed is not None else hashed_submissions(submissions)
    known = first_catalog_ids(samples, h, "sha256")
    resolved = h.join(known, "sha256", "left")
    if baseline is not None:
        before = first_catalog_ids(baseline, h, "sha256").select("sha256", F.lit(True).alias("_before"))
        resolved = resolved.join(before, "sha256", "left")
    else:
        resolved = resolved.withColumn("_before", F.col("sample_id").isNotNull())
    # The batch with its catalog ids feeds the new ids, the outcomes and the
    # source pairs, several times each.  Checkpointed once, it is the only
    # plan that probes the catalog, so the catalog is scanned once per batch.
    shared_root(resolved.sparkSession)
    resolved = resolved.checkpoint()

    fresh = (
        resolved.filter(F.col("sample_id").isNull())
        .groupBy("sha256")
        .agg(
            F.min("submission_id").alias("first_sub"),
            F.min_by("md5", "submission_id").alias("md5"),
            F.min_by("sha1", "submission_id").alias("sha1"),
            F.min_by("submitted_at", "submission_id").alias("added"),
            F.min_by("ftype", "submission_id").alias("ftype"),
        )
    )
    # One number, fetched once: every output then shares the same base id
    # instead of each re-running a scalar subquery over the catalog.
    max_id = F.lit(samples.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).first()[0])
    new_ids = numbered(fresh, order=["first_sub"], out="rank").withColumn("new_id", max_id + F.col("rank"))

    ids = resolved.join(new_ids.select("sha256", "first_sub", "new_id"), "sha256", "left")
    outcome = (
        F.when(F.coalesce(F.col("_before"), F.lit(False)), F.lit("known"))
        .when(F.col("sample_id").isNotNull(), F.lit("repeat"))
        .when(F.col("submission_id") == F.col("first_sub"), F.lit("new"))
        .otherwise(F.lit("repeat"))
    )
    placed = ids.select(
        "submission_id",
        "sha256",
        F.coalesce("sample_id", "new_id").alias("sample_id"),
        outcome.alias("outcome"),
        "source_url",
        "submitted_at",
    )

    pairs = (
        placed.filter(_valid_url())
        .groupBy(F.col("sample_id").alias("id"), F.col("source_url").alias("source"))
        .agg(F.min("submission_id").alias("pair_sub"), F.min("submitted_at").alias("added"))
    )
    # Used by the outcomes and by the appended sources: checkpointed, so the
    # sources table is scanned once per batch.
    new_pairs = unrecorded_pairs(pairs, sources).checkpoint()

    flagged = placed.join(new_pairs.select("pair_sub", F.lit(True).alias("new_source")), placed.submission_id == F.col("pair_sub"), "left")
    non_empty = flagged.select(
        "submission_id", "sha256", "sample_id", "outcome", F.coalesce("new_source", F.lit(False)).alias("new_source")
    )
    empty = submissions.filter(F.octet_length("content") == 0).select(
        "submission_id",
        F.lit(None).cast("string").alias("sha256"),
        F.lit(None).cast("long").alias("sample_id"),
        F.lit("empty").alias("outcome"),
        F.lit(False).alias("new_source"),
    )

    firsts = new_ids.select("sha256", F.col("first_sub").alias("submission_id"))
    blobs = (
        submissions.select("submission_id", "content")
        .join(firsts, "submission_id")
        .select(
            "sha256",
            shard_key(F.col("sha256")).alias("key"),
            "content",
            n_bytes(F.col("content")).alias("n_bytes"),
        )
    )
    new_samples = new_ids.select(
        F.col("new_id").alias("id"),
        "md5",
        "sha1",
        "sha256",
        "added",
        F.lit(0).cast("int").alias("counter"),
        F.lit(1).cast("int").alias("pending"),
        "ftype",
        F.lit(None).cast("string").alias("ssdeep"),
        F.lit(None).cast("long").alias("size"),
    )
    new_sources = new_pairs.select("id", "source", F.col("added").cast("long").alias("added"))
    return IngestResult(non_empty.unionByName(empty), new_samples, new_sources, blobs)


def _no_sources(samples: DataFrame) -> DataFrame:
    return samples.sparkSession.createDataFrame([], SAMPLE_SOURCES)


def insert_new_samples(submissions: DataFrame, samples: DataFrame) -> DataFrame:
    """The catalog rows that ingest appends for unseen content."""
    return ingest(submissions, samples, _no_sources(samples)).new_samples


def insert_new_sources(submissions: DataFrame, samples: DataFrame, sources: DataFrame) -> DataFrame:
    """The (sample, source URL) rows that ingest appends."""
    return ingest(submissions, samples, sources).new_sources


def write_blobs(submissions: DataFrame, samples: DataFrame) -> DataFrame:
    """The objects to store for new samples, one per new digest."""
    return ingest(submissions, samples, _no_sources(samples)).new_blobs


# DuckDB statements of the same results over tables registered as views
# under their names; used as test oracles.
_HASHED_SQL = """
SELECT submission_id, md5(content) AS md5, sha1(content) AS sha1, sha256(content) AS sha256,
       source_url, submitted_at
FROM submissions WHERE octet_length(content) > 0
"""

CONTENT_DIGESTS_SQL = """
SELECT submission_id, md5(content) AS md5, sha1(content) AS sha1, sha256(content) AS sha256 FROM submissions
"""

CONTENT_SIZES_SQL = "SELECT submission_id, CAST(octet_length(content) AS BIGINT) AS n_bytes FROM submissions"

DROP_EMPTY_CONTENT_SQL = f"SELECT * FROM ({CONTENT_SIZES_SQL}) WHERE n_bytes > 0"

RESOLVE_BY_SHA256_SQL = f"""
SELECT h.submission_id, h.sha256, k.sample_id
FROM ({_HASHED_SQL}) h LEFT JOIN (SELECT sha256, min(id) AS sample_id FROM samples GROUP BY sha256) k
  ON h.sha256 = k.sha256
"""

RESOLVE_BY_MD5_SQL = f"""
SELECT h.submission_id, h.md5, k.sample_id
FROM ({_HASHED_SQL}) h LEFT JOIN (SELECT md5, min(id) AS sample_id FROM samples GROUP BY md5) k
  ON h.md5 = k.md5
"""

UNSEEN_SOURCES_SQL = f"""
SELECT DISTINCT r.sample_id, h.source_url AS source
FROM ({_HASHED_SQL}) h JOIN ({RESOLVE_BY_SHA256_SQL}) r ON h.submission_id = r.submission_id
WHERE r.sample_id IS NOT NULL AND h.source_url IS NOT NULL AND h.source_url <> ''
  AND NOT EXISTS (SELECT 1 FROM sample_sources s WHERE s.id = r.sample_id AND s.source = h.source_url)
"""

PLACED_CTES = f"""
h AS ({_HASHED_SQL}),
k AS (SELECT sha256, min(id) AS sample_id FROM samples GROUP BY sha256),
r AS (SELECT h.*, k.sample_id AS known_id FROM h LEFT JOIN k ON h.sha256 = k.sha256),
fresh AS (SELECT sha256, min(submission_id) AS first_sub FROM r WHERE known_id IS NULL GROUP BY sha256),
ids AS (
  SELECT sha256, first_sub,
         (SELECT coalesce(max(id), 0) FROM samples) + row_number() OVER (ORDER BY first_sub) AS new_id
  FROM fresh
),
placed AS (
  SELECT r.submission_id, r.sha256, coalesce(r.known_id, ids.new_id) AS sample_id,
         CASE WHEN r.known_id IS NOT NULL THEN 'known'
              WHEN r.submission_id = ids.first_sub THEN 'new' ELSE 'repeat' END AS outcome,
         r.source_url, r.submitted_at, ids.first_sub
  FROM r LEFT JOIN ids ON r.sha256 = ids.sha256
),
pairs AS (
  SELECT sample_id, source_url, min(submission_id) AS pair_sub, min(submitted_at) AS added
  FROM placed WHERE source_url IS NOT NULL AND source_url <> '' GROUP BY sample_id, source_url
),
new_pairs AS (
  SELECT * FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM sample_sources s WHERE s.id = p.sample_id AND s.source = p.source_url)
)
"""
_PLACED_SQL = "WITH " + PLACED_CTES

INGEST_SUBMISSIONS_SQL = f"""
{_PLACED_SQL}
SELECT p.submission_id, p.sha256, p.sample_id, p.outcome,
       p.submission_id IN (SELECT pair_sub FROM new_pairs) AS new_source
FROM placed p
UNION ALL
SELECT submission_id, NULL, NULL, 'empty', false FROM submissions WHERE octet_length(content) = 0
"""

INSERT_NEW_SOURCES_SQL = f"""
{_PLACED_SQL}
SELECT sample_id AS id, source_url AS source, added FROM new_pairs
"""

WRITE_BLOBS_SQL = f"""
{_PLACED_SQL}
SELECT p.sha256,
       substr(p.sha256, 1, 3) || '/' || substr(p.sha256, 4, 3) || '/' || substr(p.sha256, 7, 3) || '/' || p.sha256 AS key,
       s.content, CAST(octet_length(s.content) AS BIGINT) AS n_bytes
FROM placed p JOIN submissions s ON s.submission_id = p.submission_id
WHERE p.outcome = 'new'
"""
