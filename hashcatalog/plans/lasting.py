"""One stored catalog that all runs share, of which a run rewrites only what it changes.

Samples are partitioned by ranges of ids, sources and objects by the run that
added them.  A run first publishes its changes in a folder of its own, then
puts them into the catalog.  Both steps replace whole partitions with the same
rows when they are repeated, so a stopped run can be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashcatalog.functions.joins import filtered_joins
from hashcatalog.operators import backfill, enrichment, ingest
from hashcatalog.sources.schemas import SAMPLES, TABLES
from hashcatalog.sources.tables import read_table, table_path
from hashcatalog.sources.workspace import is_published, mark_published, new_run_folder, publish, read_published, shared_root

#: Ids in one partition of the samples.
RANGE = 100_000
ADDED = ("sample_sources", "blobs")


def _put(rows: DataFrame, root: str, name: str, by: str) -> None:
    """Replace the partitions that ``rows`` belong to; all others keep their files."""
    rows.write.partitionBy(by).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table_path(root, name))


def _ranged(samples: DataFrame, width: int) -> DataFrame:
    return samples.withColumn("id_range", F.floor(F.col("id") / width))


def read_lasting(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the stored catalog; ``sample_sources`` and ``blobs`` hold what runs have added."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name)).select(TABLES[name].fieldNames())


def create_catalog(spark: SparkSession, folder: str, root: str, width: int = RANGE) -> None:
    """Start a stored catalog from a folder of tables.  Its objects stay where they are."""
    _put(read_table(spark, folder, "sample_sources").withColumn("run", F.lit("start")), root, "sample_sources", "run")
    read_table(spark, folder, "blobs").limit(0).write.mode("append").parquet(table_path(root, "blobs"))
    _put(_ranged(read_table(spark, folder, "samples"), width), root, "samples", "id_range")
    mark_published(spark, root, {name: table_path(root, name) for name in ("samples", *ADDED)})


def changes(
    submissions: DataFrame, samples: DataFrame, sources: DataFrame, blobs: DataFrame, listing: DataFrame
) -> dict[str, DataFrame]:
    """Ingest, enrich and fill in listed sizes: the changed samples with ``change``, and the sources and objects to add."""
    hashed = ingest.hashed_submissions(submissions).checkpoint()
    result = ingest.ingest(submissions, samples, sources, hashed=hashed)
    added, objects = result.new_samples.checkpoint(), result.new_blobs.select("sha256", "key", "content").checkpoint()
    # Samples with a size that are not pending stay as they are, so they meet neither objects nor the listing.
    open_ = samples.where("pending = 1 or size is null").withColumn("new", F.lit(False)).unionByName(added.withColumn("new", F.lit(True)))
    open_ = open_.withColumns({"was_pending": F.col("pending"), "was_sized": F.col("size").isNotNull()})
    with filtered_joins(samples.sparkSession):
        results = enrichment.enrich_pending(samples, blobs).unionByName(enrichment.enrich_pending(added, objects)).checkpoint()
    after = backfill.backfill_sizes(enrichment.apply_enrichment(open_, results), listing)
    change = (
        F.when(F.col("new"), F.lit("new"))
        .when((F.col("was_pending") == 1) & (F.col("pending") == 0), F.lit("enriched"))
        .when(~F.col("was_sized") & F.col("size").isNotNull(), F.lit("sized"))
    )
    changed = after.withColumn("change", change).where("change is not null").select(*SAMPLES.fieldNames(), "change")
    return {"changed": changed, "sample_sources": result.new_sources, "blobs": objects}


def apply_changes(spark: SparkSession, root: str, run: str, width: int = RANGE) -> None:
    """Put a published run's changes into the stored catalog, the samples last."""
    for name in ADDED:
        _put(read_published(spark, run, name).withColumn("run", F.lit(run.rsplit("/", 1)[-1])), root, name, "run")
    changed = _ranged(read_published(spark, run, "changed").drop("change"), width)
    ranges = [r[0] for r in changed.select("id_range").distinct().collect()]
    if ranges:
        stored = spark.read.schema(_ranged(spark.createDataFrame([], SAMPLES), width).schema).parquet(table_path(root, "samples"))
        kept = stored.where(F.col("id_range").isin(ranges)).join(changed.select("id"), "id", "left_anti")
        # The rows are read in full before their partitions are replaced.
        _put(kept.unionByName(changed).checkpoint(), root, "samples", "id_range")


def update_lasting_catalog(
    spark: SparkSession, folder: str, out: str | None = None, root: str | None = None, width: int = RANGE
) -> DataFrame:
    """Bring the catalog below ``root`` up to date; returns (id, sha256, change, pending, size) of every changed sample.

    The first run starts the catalog from the folder's tables.  A stopped run
    is finished by calling it again with the same ``out``.
    """
    shared_root(spark)
    out = (out or new_run_folder(spark, "update_lasting_catalog")).rstrip("/")
    root = root or f"{out}/catalog"
    if not is_published(spark, root):
        create_catalog(spark, folder, root, width)
    if not is_published(spark, out):
        samples, sources = (read_lasting(spark, root, x) for x in ("samples", "sample_sources"))
        blobs = read_table(spark, folder, "blobs")
        publish(spark, out, changes(read_table(spark, folder, "submissions"), samples, sources, blobs, read_table(spark, folder, "object_listing")))
    apply_changes(spark, root, out, width)
    return read_published(spark, out, "changed").select("id", "sha256", "change", "pending", "size")
