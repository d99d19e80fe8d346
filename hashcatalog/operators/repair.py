"""Repair of what broken uploads left behind, from bytes that were received again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashcatalog.functions.digests import md5_hex, n_bytes, sha1_hex, sha256_hex, shard_key
from hashcatalog.functions.filetype import with_file_type
from hashcatalog.functions.joins import filtered_joins
from hashcatalog.functions.ordering import numbered
from hashcatalog.sources.schemas import SAMPLES
from hashcatalog.sources.workspace import shared_root


@dataclass
class RepairResult:
    report: DataFrame  # sha256, before, after, n_bytes, sample_id
    restored: DataFrame  # objects to store, in place of damaged ones
    adopted: DataFrame  # catalog rows to append


def faults(blobs: DataFrame, samples: DataFrame) -> DataFrame:
    """(sha256, before, n_bytes, sample_id) of damaged, missing and uncatalogued objects; no bytes are shuffled."""
    content = F.col("content")
    sound = (n_bytes(content) > 0) & (sha256_hex(content) == F.col("sha256"))
    objects = blobs.select("sha256", n_bytes(content).alias("n_bytes"), F.coalesce(sound, F.lit(False)).alias("sound"))
    known = samples.groupBy("sha256").agg(F.min("id").alias("sample_id"), F.max(F.col("pending") == 1).alias("pending"))
    before = (
        F.when(~F.col("sound"), F.lit("damaged"))
        .when(F.col("sound").isNull() & F.col("pending"), F.lit("missing"))
        .when(F.col("sound") & F.col("sample_id").isNull(), F.lit("sound"))
    )
    both = objects.join(known, "sha256", "full").withColumn("before", before)
    return both.where("before is not null").select("sha256", "before", "n_bytes", "sample_id")


def repair_store(blobs: DataFrame, samples: DataFrame, received: DataFrame, now: int) -> RepairResult:
    """Restore damaged and missing objects from ``received`` (content), and catalogue sound ones that have no sample.

    Every received content is hashed where it is read; only the few that
    restore an object leave that task.  Adopted objects become pending samples
    with ids above the greatest one, in the order of their SHA-256.
    """
    spark = samples.sparkSession
    shared_root(spark)
    found = faults(blobs, samples).checkpoint()
    broken = found.where("before != 'sound'").select("sha256")
    digests = received.where(n_bytes(F.col("content")) > 0).select(sha256_hex(F.col("content")).alias("sha256"), "content")
    with filtered_joins(spark):
        restored = digests.join(broken, "sha256").groupBy("sha256").agg(F.first("content").alias("content"))
        restored = restored.select("sha256", shard_key(F.col("sha256")).alias("key"), "content").checkpoint()

    mended = restored.select("sha256", n_bytes(F.col("content")).alias("restored_bytes"))
    state = found.join(mended, "sha256", "left").select(
        "sha256", "before", F.when(F.col("restored_bytes").isNotNull(), F.lit("sound")).otherwise(F.col("before")).alias("after"),
        F.coalesce("restored_bytes", "n_bytes").alias("n_bytes"), "sample_id",
    )
    most = samples.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    orphans = numbered(state.where("after = 'sound' and sample_id is null").select("sha256"), ["sha256"], out="rank")
    ids = orphans.select("sha256", (F.col("rank") + most).alias("new_id"))
    report = state.join(ids, "sha256", "left").select(
        "sha256", "before", "after", "n_bytes", F.coalesce("sample_id", "new_id").alias("sample_id")
    )

    # An orphan's bytes are either restored ones or sound in the store.
    kept = found.where("before = 'sound'").select("sha256")
    with filtered_joins(spark):
        bytes_of = blobs.join(kept, "sha256", "left_semi").select("sha256", "content").unionByName(restored.select("sha256", "content"))
        typed = with_file_type(bytes_of.join(ids, "sha256"))
        adopted = typed.select(
            F.col("new_id").alias("id"), md5_hex(F.col("content")).alias("md5"), sha1_hex(F.col("content")).alias("sha1"), "sha256",
            F.lit(now).cast("long").alias("added"), F.lit(0).alias("counter"), F.lit(1).alias("pending"), "ftype",
            F.lit(None).cast("string").alias("ssdeep"), F.lit(None).cast("long").alias("size"),
        ).select(SAMPLES.fieldNames()).checkpoint()
    return RepairResult(report, restored, adopted)
