"""A lasting copy of the catalog's digests, laid out for lookups by hash.

The copy is bucketed and sorted by hash.  A long list of hashes is dealt to
the same buckets and merged with them; the catalog side is never shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("md5", "sha1", "sha256")
#: Buckets of a new copy; its readers must name the same number.
BUCKETS = 64


def _name() -> str:
    return f"hash_lookup_{uuid.uuid4().hex}"


def write_lookup(samples: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write (hash, kind, id, file, added) for every digest of every sample below ``path``; returns the table."""
    digests = F.array(*[F.struct(F.col(x).alias("hash"), F.lit(x).alias("kind")) for x in KINDS])
    rows = samples.select(F.explode(digests).alias("d"), "id", F.col("sha256").alias("file"), "added").select("d.*", "id", "file", "added")
    name = _name()
    rows = rows.where("hash is not null").repartition(buckets, "hash")
    rows.write.bucketBy(buckets, "hash").sortBy("hash").option("path", path).saveAsTable(name)
    return samples.sparkSession.table(name)


def open_lookup(spark: SparkSession, path: str, buckets: int = BUCKETS) -> DataFrame:
    """The copy that an earlier session wrote below ``path``."""
    name, where = _name(), path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} (hash string, kind string, id bigint, file string, added bigint) USING parquet "
        f"CLUSTERED BY (hash) SORTED BY (hash) INTO {buckets} BUCKETS LOCATION '{where}'"
    )
    return spark.table(name)


def match_hash_lists(lines: DataFrame, lookup: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per distinct hash in ``lines`` (line): kind, n_lines, and its files, first sample, time and sources.

    Case and white space around a hash don't matter.  A line that is no MD5,
    SHA-1 or SHA-256 by its length has no kind and matches nothing.
    """
    text = F.lower(F.regexp_replace("line", r"^\s+|\s+$", ""))
    kind = F.element_at(F.create_map(*[F.lit(x) for pair in ((32, "md5"), (40, "sha1"), (64, "sha256")) for x in pair]), F.length("hash"))
    listed = lines.groupBy(text.alias("hash")).agg(F.count(F.lit(1)).alias("n_lines")).withColumn("kind", kind)
    hits = lookup.join(listed.select("hash", "kind"), ["hash", "kind"]).select("hash", "id", "file", "added")
    # Two digests of different kinds never have one length, so the hash alone names its matches.
    files = hits.groupBy("hash").agg(
        F.count_distinct("file").alias("n_files"), F.min("id").alias("sample_id"), F.min("added").alias("first_added")
    )
    seen = hits.select("hash", "id").join(sources.where("source is not null").select("id", "source"), "id").select("hash", "source").distinct()
    seen = seen.groupBy("hash").agg(F.count(F.lit(1)).alias("n_sources"))
    return listed.join(files, "hash", "left").join(seen, "hash", "left").na.fill(0, ["n_files", "n_sources"]).select(
        "hash", "kind", "n_lines", "n_files", "sample_id", "first_added", "n_sources"
    )
