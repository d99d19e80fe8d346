"""Enrichment of pending samples from their stored bytes.

Each distinct pending digest is looked up once in the blob store; size,
file type and fuzzy hash are computed per object, next to its bytes, and
only that small result is joined back to the (possibly many) catalog rows
sharing the digest.  Missing and empty objects leave their rows pending,
so the next run retries them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashcatalog.functions.digests import n_bytes
from hashcatalog.functions.filetype import with_file_type
from hashcatalog.functions.fuzzy import fuzzy_hash


def read_blobs(samples: DataFrame, blobs: DataFrame) -> DataFrame:
    """Whether each sample's object exists, and its length; the bytes stay put."""
    sizes = blobs.select("sha256", n_bytes(F.col("content")).alias("n_bytes"), F.lit(True).alias("found"))
    return samples.select("id", "sha256").join(sizes, "sha256", "left").select(
        "id", "sha256", F.coalesce("found", F.lit(False)).alias("found"), "n_bytes"
    )


def enrich_objects(blobs: DataFrame, digests: DataFrame) -> DataFrame:
    """Size, type and fuzzy hash of the objects whose digest is in ``digests``.

    Empty objects get no type or hash: they stay pending.  The digests stay
    as they are, repeats included, so that Spark can make a Bloom filter of
    them and drop other objects in the scan (see ``filtered_joins``).
    """
    wanted = blobs.join(digests.select("sha256"), "sha256", "left_semi")
    content = F.col("content")
    size = n_bytes(content)
    typed = with_file_type(wanted.select("sha256", "content"), out="_type")
    return typed.select(
        "sha256",
        size.alias("blob_size"),
        F.when(size > 0, F.col("_type")).alias("blob_ftype"),
        F.when(size > 0, fuzzy_hash(content)).alias("blob_ssdeep"),
    )


def enrich_pending(samples: DataFrame, blobs: DataFrame) -> DataFrame:
    """Outcome and next values of every pending row: ``ok``, ``missing`` or ``empty``."""
    pending = samples.filter(F.col("pending") == 1).select("id", "sha256", "size", "ftype", "ssdeep")
    objects = enrich_objects(blobs, pending)
    joined = pending.join(objects, "sha256", "left")
    outcome = (
        F.when(F.col("blob_size").isNull(), F.lit("missing"))
        .when(F.col("blob_size") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    ok = outcome == "ok"
    return joined.select(
        "id",
        outcome.alias("outcome"),
        F.when(ok, F.col("blob_size")).otherwise(F.col("size")).alias("size"),
        F.when(ok, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("pending_after"),
        F.when(ok, F.col("blob_ftype")).otherwise(F.col("ftype")).alias("ftype"),
        F.when(ok, F.col("blob_ssdeep")).otherwise(F.col("ssdeep")).alias("ssdeep"),
    )


def apply_enrichment(samples: DataFrame, results: DataFrame) -> DataFrame:
    """The next catalog: ``ok`` rows take the results and leave pending; others unchanged."""
    ok = results.filter(F.col("outcome") == "ok").select(
        "id",
        F.col("size").alias("_size"),
        F.col("ftype").alias("_ftype"),
        F.col("ssdeep").alias("_ssdeep"),
        F.lit(True).alias("_ok"),
    )
    joined = samples.join(ok, "id", "left")
    hit = F.coalesce(F.col("_ok"), F.lit(False))
    replaced = {
        "pending": F.when(hit, F.lit(0)).otherwise(F.col("pending")).cast("int"),
        "size": F.when(hit, F.col("_size")).otherwise(F.col("size")),
        "ftype": F.when(hit, F.col("_ftype")).otherwise(F.col("ftype")),
        "ssdeep": F.when(hit, F.col("_ssdeep")).otherwise(F.col("ssdeep")),
    }
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in samples.columns])


def enrich_pending_from_store(samples: DataFrame, store_root: str) -> DataFrame:
    """``enrich_pending`` with the objects read by key from a blob store folder.

    Only the objects of pending digests are read; the rest of the store is
    never touched.
    """
    from hashcatalog.operators.blobs import fetch_objects

    pending = samples.filter(F.col("pending") == 1).select("sha256")
    return enrich_pending(samples, fetch_objects(pending, store_root))


def stale_pending(samples: DataFrame, blobs: DataFrame, now: int = 1782907200, days: int = 7) -> DataFrame:
    """Samples pending since before ``now - days*86400``: age in days and whether an object exists.

    These are the rows enrichment keeps retrying; ``has_object`` false means
    the bytes never reached the store.
    """
    stored = blobs.select("sha256").distinct().withColumn("has_object", F.lit(True))
    old = samples.filter((F.col("pending") == 1) & (F.col("added") < F.lit(now - days * 86400)))
    return old.select("id", "sha256", "added").join(stored, "sha256", "left").select(
        "id",
        "sha256",
        "added",
        F.floor((F.lit(now) - F.col("added")) / 86400).cast("long").alias("age_days"),
        F.coalesce("has_object", F.lit(False)).alias("has_object"),
    )


# DuckDB statements of the same results over tables registered as views
# under their names; used as test oracles.  Type and fuzzy hash are
# computed in Spark only, so these state outcome, size and pending.
READ_BLOBS_SQL = """
SELECT s.id, s.sha256, b.sha256 IS NOT NULL AS found, CAST(octet_length(b.content) AS BIGINT) AS n_bytes
FROM samples s LEFT JOIN blobs b ON s.sha256 = b.sha256
"""

ENRICH_OUTCOMES_SQL = """
SELECT s.id,
       CASE WHEN b.sha256 IS NULL THEN 'missing' WHEN octet_length(b.content) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       CASE WHEN octet_length(b.content) > 0 THEN CAST(octet_length(b.content) AS BIGINT) ELSE s.size END AS size,
       CASE WHEN octet_length(b.content) > 0 THEN 0 ELSE 1 END AS pending_after
FROM samples s LEFT JOIN blobs b ON s.sha256 = b.sha256
WHERE s.pending = 1
"""

STALE_PENDING_SQL = """
SELECT s.id, s.sha256, s.added, CAST(floor((1782907200 - s.added) / 86400) AS BIGINT) AS age_days,
       EXISTS (SELECT 1 FROM blobs b WHERE b.sha256 = s.sha256) AS has_object
FROM samples s WHERE s.pending = 1 AND s.added < 1782907200 - 7 * 86400
"""
