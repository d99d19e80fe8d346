"""How catalog samples belong together: shared sources, shared content, repeated rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashcatalog.functions.graphs import connected_components
from hashcatalog.sources.schemas import SAMPLES
from hashcatalog.sources.workspace import shared_root

#: Characters that two fuzzy hashes must have in common, in one piece.
COMMON = 7
#: Rows with one run of characters that are compared in one task.
CROWD = 4096


def shared_source_clusters(samples: DataFrame, sources: DataFrame) -> DataFrame:
    """(id, cluster_id, cluster_size): samples connected by sources or equal bytes, over any number of steps.

    Each source, and each digest, links its samples with the smallest id among
    them.  That is one link per row, however many samples share a source.
    """
    ids = samples.select("id")
    seen = sources.where("source != ''").select("id", F.col("source").alias("at")).join(ids, "id", "left_semi")
    links = []
    for rows in (seen, samples.select("id", F.col("sha256").alias("at"))):
        first = rows.groupBy("at").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last").drop("last")
        links.append(rows.join(first, "at").select(F.col("id").alias("a"), "b"))
    group = connected_components(links[0].unionByName(links[1])).withColumnRenamed("component", "cluster_id")
    named = ids.join(group, "id", "left").select("id", F.coalesce("cluster_id", "id").alias("cluster_id"))
    sizes = named.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return named.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")


def _signatures(samples: DataFrame) -> DataFrame:
    """(id, block_size, signature): both signatures of each fuzzy hash, runs of a character cut to three."""
    parts = F.split("ssdeep", ":", 3)
    block = parts[0].try_cast("long")
    both = F.array(*[F.struct((k * block).alias("block_size"), F.get(parts, F.lit(k)).alias("signature")) for k in (1, 2)])
    rows = samples.where("ssdeep is not null").select("id", F.explode(both).alias("s"))
    return rows.select("id", "s.block_size", F.regexp_replace("s.signature", r"(.)\1{3,}", "$1$1$1").alias("signature"))


def common_stretch(a: list[str], b: list[str]) -> np.ndarray:
    """The length of the longest piece that each a[i] and b[i] have in common."""
    size = max(map(len, [*a, *b]), default=1)
    left, right = (np.array(side, dtype=f"U{size}").view(np.uint32).reshape(len(side), size) for side in (a, b))
    right = np.where(right == 0, 1, right)  # what pads short signatures must not match
    best = np.zeros(len(a), dtype=np.int32)
    before = np.zeros((len(a), size + 1), dtype=np.int32)
    for k in range(size):
        now = np.zeros_like(before)
        now[:, 1:] = np.where(left[:, k : k + 1] == right, before[:, :-1] + 1, 0)
        np.maximum(best, now.max(axis=1), out=best)
        before = now
    return best


def _with_stretch(pairs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = common_stretch(*[batch.column(x).to_pylist() for x in ("signature_a", "signature_b")])
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("id_a", "id_b")), pa.array(found)], names=["id_a", "id_b", "shared"])

    return pairs.mapInArrow(run, "id_a long, id_b long, shared int")


def similar_samples(samples: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(id_a, id_b, shared): pairs whose fuzzy hashes have at least seven characters in common, in one piece.

    An index of all runs of seven characters per block size finds the pairs.
    A run that more than ``crowd`` samples hold is split: its samples are dealt
    into parts, and each two parts meet in a task of their own.

    Spark takes an exploded table to be as small as the one before, and would
    broadcast the index.  So the joins name their strategy.
    """
    shared_root(samples.sparkSession)
    signatures = _signatures(samples).where(F.length("signature") >= COMMON).checkpoint()
    starts = F.sequence(F.lit(1), F.length("signature") - COMMON + 1)
    runs = F.array_distinct(F.transform(starts, lambda k: F.xxhash64(F.substring(F.col("signature"), k, F.lit(COMMON)))))
    index = signatures.select("id", "block_size", F.explode(runs).alias("run"))
    held = index.groupBy("block_size", "run").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    held = held.select("block_size", "run", F.ceil(F.col("n") / crowd).alias("parts"))
    index = index.join(held.hint("merge"), ["block_size", "run"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts")).checkpoint()
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    left = index.select("block_size", "run", F.col("id").alias("id_a"), F.col("part").alias("part_a"), every.alias("part_b"))
    right = index.select("block_size", "run", F.col("id").alias("id_b"), F.col("part").alias("part_b"), every.alias("part_a"))
    pairs = left.join(right.hint("merge"), ["block_size", "run", "part_a", "part_b"]).where("id_a < id_b").select("block_size", "id_a", "id_b").distinct()
    for x in "ab":
        named = signatures.select("block_size", F.col("id").alias(f"id_{x}"), F.col("signature").alias(f"signature_{x}"))
        pairs = pairs.join(named.hint("merge"), ["block_size", f"id_{x}"])
    # Equal hashes of runs only propose a pair; the stretch decides.  A pair can meet at two block sizes.
    return _with_stretch(pairs).groupBy("id_a", "id_b").agg(F.max("shared").alias("shared")).where(F.col("shared") >= COMMON)


@dataclass
class MergeResult:
    merged: DataFrame  # the next catalog's rows with n_merged and n_sources
    samples: DataFrame  # the next catalog
    sources: DataFrame  # the next sample_sources


def merge_duplicate_samples(samples: DataFrame, sources: DataFrame) -> MergeResult:
    """Merge the rows that hold one SHA-256 under several ids into the smallest id.

    Download counters add up.  The enrichment columns come together from the
    smallest enriched id.  Sources move to the kept id, each once, with its
    earliest time; sources of ids that the catalog lacks stay as they are.
    """
    enrichment, own = ("pending", "ftype", "ssdeep", "size"), ("md5", "sha1", "added")

    def first(columns: tuple[str, ...], order: Column) -> Column:
        return F.min_by(F.struct(*columns), order)

    shared_root(samples.sparkSession)
    rows = samples.groupBy("sha256").agg(
        F.min("id").alias("id"), first(own, F.col("id")).alias("own"), F.sum("counter").cast("long").alias("counter"),
        first(enrichment, F.struct(F.col("pending") != 0, "id")).alias("enrichment"), F.count(F.lit(1)).alias("n_merged"),
    ).select("id", "own.*", "sha256", "counter", "enrichment.*", "n_merged").checkpoint()
    repeated = rows.where("n_merged > 1").select("sha256", F.col("id").alias("kept"))
    moved = samples.select("id", "sha256").join(repeated, "sha256").where("id != kept").select("id", "kept")
    named = sources.join(moved, "id", "left").select(F.coalesce("kept", "id").alias("id"), "source", "added")
    placed = named.groupBy("id", "source").agg(F.min("added").alias("added")).checkpoint()
    counts = placed.where("source is not null").groupBy("id").agg(F.count(F.lit(1)).alias("n_sources"))
    merged = rows.join(counts, "id", "left").withColumn("n_sources", F.coalesce("n_sources", F.lit(0).cast("long")))
    return MergeResult(merged, rows.select(SAMPLES.fieldNames()), placed)


# DuckDB statement of the merged catalog over tables registered as views under their names; the tests compare with it.
MERGE_DUPLICATE_SAMPLES_SQL = """
WITH kept AS (SELECT id, min(id) OVER (PARTITION BY sha256) AS kept FROM samples),
n AS (
  SELECT coalesce(k.kept, s.id) AS id, count(DISTINCT s.source) AS n_sources
  FROM sample_sources s LEFT JOIN kept k ON k.id = s.id GROUP BY 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sha256 ORDER BY pending != 0, id) AS place,
         min(id) OVER w AS kept, sum(counter) OVER w AS total, count(*) OVER w AS n_merged
  FROM samples WINDOW w AS (PARTITION BY sha256)
)
SELECT r.kept AS id, sha256, CAST(total AS BIGINT) AS counter, pending, ftype, ssdeep, size, n_merged,
       coalesce(n_sources, 0) AS n_sources
FROM ranked r LEFT JOIN n ON n.id = r.kept WHERE place = 1
"""
