"""Continuous versions of ingest, URL processing, enrichment and call counting.

Each stream reads tables as file streams and handles micro-batches with
``foreachBatch``.  A batch replaces its own partition of the stream's tables
(see ``batches``), so a restart from the checkpoint loses and repeats
nothing.  The catalog state that a batch deduplicates against is the starting
table plus everything that earlier batches wrote, so deduplication covers
the whole history.

Without ``every``, a stream drains what is there and stops.  With ``every``,
such as ``"30 seconds"``, it looks for input at that interval until its
query, which the ``run_`` functions return, is stopped.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from hashcatalog.functions.calendar import utc_date
from hashcatalog.functions.joins import filtered_joins
from hashcatalog.operators import enrichment, ingest, tasks
from hashcatalog.sources.schemas import BLOBS, SAMPLE_SOURCES, SAMPLES, TABLES
from hashcatalog.sources.tables import read_table, table_path
from hashcatalog.sources.textfiles import open_filesystem, with_scheme
from hashcatalog.sources.workspace import new_run_folder, shared_root
from hashcatalog.streaming.batches import create_tables, read_batches, write_batch

COUNTS = StructType(
    [
        StructField("day", TABLES["api_calls_daily"]["day"].dataType, True),
        StructField("endpoint", StringType(), True),
        StructField("user_id", LongType(), True),
        StructField("call_count", LongType(), True),
    ]
)
INGEST_OUTCOMES = StructType(
    [
        StructField("submission_id", LongType(), True),
        StructField("sha256", StringType(), True),
        StructField("sample_id", LongType(), True),
        StructField("outcome", StringType(), True),
        StructField("new_source", TABLES["export_manifest"]["complete"].dataType, True),
    ]
)
ENRICHED = StructType(
    [
        StructField("id", LongType(), True),
        StructField("outcome", StringType(), True),
        StructField("size", LongType(), True),
        StructField("pending_after", IntegerType(), True),
        StructField("ftype", StringType(), True),
        StructField("ssdeep", StringType(), True),
    ]
)
TASK_OUTCOMES = StructType(
    [
        StructField("task_id", LongType(), True),
        StructField("url", StringType(), True),
        StructField("outcome", StringType(), True),
        StructField("started_at", TimestampType(), True),
        StructField("finished_at", TimestampType(), True),
        StructField("n_bytes", LongType(), True),
    ]
)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the folder as a file stream, with its declared schema."""
    schema = TABLES[name]
    path = table_path(folder, name)
    fs, local = open_filesystem(with_scheme(spark, path))
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.get_file_info(local).type == pafs.FileType.File:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").load(folder)
    else:
        stream = reader.load(path)
    return stream.select(schema.fieldNames())


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, every: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _run_folder(spark: SparkSession, job: str, out: str | None) -> str:
    """The stream's folder; also makes sure checkpoints have a shared folder."""
    shared_root(spark)
    return out or new_run_folder(spark, job)


def _latest(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key, the columns of the row from the latest batch."""
    latest = F.max_by(F.struct(*columns), "batch_id")
    return df.groupBy(key).agg(latest.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in columns])


# Daily call counts.

def run_daily_call_counts(spark: SparkSession, calls: DataFrame, out: str, every: str | None = None) -> StreamingQuery:
    """Count each micro-batch per (day, endpoint, user) and keep the partial counts."""
    root = f"{out}/batches"
    create_tables(spark, root, {"counts": COUNTS})

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.filter(F.col("ts").isNotNull())
            .groupBy(utc_date(F.col("ts")).alias("day"), "endpoint", "user_id")
            .agg(F.count(F.lit(1)).alias("call_count"))
        )
        write_batch(root, batch_id, {"counts": counts})

    return _start(calls, handle, f"{out}/checkpoint", every)


def daily_call_counts(spark: SparkSession, out: str) -> DataFrame:
    """The running counts: partial counts of all batches, summed per key."""
    parts = read_batches(spark, f"{out}/batches", "counts", COUNTS)
    return parts.groupBy("day", "endpoint", "user_id").agg(F.sum("call_count").cast("long").alias("call_count"))


def stream_daily_call_counts(
    spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-day, per-endpoint, per-user call counts of the raw log, kept by a stream.

    No watermark: a late row, whatever its lag, adds to its day.
    """
    out = _run_folder(spark, "stream_daily_call_counts", out)
    run_daily_call_counts(spark, stream_table(spark, folder, "api_calls", max_files_per_trigger), out)
    return daily_call_counts(spark, out)


# Ingest of submissions.

CATALOG = {"samples": SAMPLES, "sample_sources": SAMPLE_SOURCES, "blobs": BLOBS}


def _catalog_state(spark: SparkSession, root: str, batch_id: int, samples: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalog and sources before a batch."""
    added, seen = (read_batches(spark, root, name, CATALOG[name], batch_id).drop("batch_id") for name in ("samples", "sample_sources"))
    return samples.unionByName(added), sources.unionByName(seen)


def _added(result: ingest.IngestResult) -> dict[str, DataFrame]:
    blobs = result.new_blobs.select("sha256", "key", "content")
    return {"samples": result.new_samples, "sample_sources": result.new_sources, "blobs": blobs}


def run_ingest_stream(
    spark: SparkSession, submissions: DataFrame, samples: DataFrame, sources: DataFrame, out: str, every: str | None = None
) -> StreamingQuery:
    root = f"{out}/batches"
    create_tables(spark, root, {"outcomes": INGEST_OUTCOMES, **CATALOG})

    def handle(batch: DataFrame, batch_id: int) -> None:
        grown, recorded = _catalog_state(batch.sparkSession, root, batch_id, samples, sources)
        hashed = ingest.hashed_submissions(batch).checkpoint()
        result = ingest.ingest(batch, grown, recorded, hashed=hashed, baseline=samples)
        write_batch(root, batch_id, {"outcomes": result.outcomes, **_added(result)})

    return _start(submissions, handle, f"{out}/checkpoint", every)


def stream_ingest_submissions(
    spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest submissions as they arrive; returns one outcome per submission."""
    out = _run_folder(spark, "stream_ingest_submissions", out)
    run_ingest_stream(
        spark, stream_table(spark, folder, "submissions", max_files_per_trigger), read_table(spark, folder, "samples"),
        read_table(spark, folder, "sample_sources"), out,
    )
    return read_batches(spark, f"{out}/batches", "outcomes", INGEST_OUTCOMES).drop("batch_id")


# Enrichment.

def run_enrichment_stream(
    spark: SparkSession, arrivals: DataFrame, blobs: Callable[[], DataFrame], out: str, every: str | None = None
) -> StreamingQuery:
    """``blobs`` is called in every micro-batch, so objects that arrive late are found then."""
    root = f"{out}/batches"
    create_tables(spark, root, {"arrivals": SAMPLES, "results": ENRICHED})

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = read_batches(session, root, "arrivals", SAMPLES, batch_id).drop("batch_id")
        done = read_batches(session, root, "results", ENRICHED, batch_id).filter(F.col("outcome") == "ok").select("id")
        seen = earlier.unionByName(batch.select(SAMPLES.fieldNames()))
        waiting = seen.filter(F.col("pending") == 1).join(done, "id", "left_anti")
        with filtered_joins(session):
            results = enrichment.enrich_pending(waiting, blobs())
            write_batch(root, batch_id, {"results": results, "arrivals": batch.select(SAMPLES.fieldNames())})

    return _start(arrivals, handle, f"{out}/checkpoint", every)


def enrichment_results(spark: SparkSession, out: str) -> DataFrame:
    """Per pending row, its result from the latest batch that examined it."""
    results = read_batches(spark, f"{out}/batches", "results", ENRICHED)
    return _latest(results, "id", ["outcome", "size", "pending_after", "ftype", "ssdeep"])


def enriched_catalog(spark: SparkSession, out: str) -> DataFrame:
    """The catalog as the stream has left it: arrived rows with ``ok`` results applied."""
    arrivals = read_batches(spark, f"{out}/batches", "arrivals", SAMPLES).drop("batch_id")
    return enrichment.apply_enrichment(arrivals, enrichment_results(spark, out))


def stream_enrichment(
    spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Enrich pending samples as catalog rows arrive, re-examining every row still pending."""
    out = _run_folder(spark, "stream_enrichment", out)
    samples = stream_table(spark, folder, "samples", max_files_per_trigger)
    run_enrichment_stream(spark, samples, lambda: read_table(spark, folder, "blobs"), out)
    return enrichment_results(spark, out)


# URL tasks into the catalog.

def _finished(
    session: SparkSession, root: str, batch_id: int, url_tasks: DataFrame, responses: DataFrame, clock: int, self_token: str, max_bytes: int
) -> DataFrame:
    """The outcomes of tasks that a batch of responses finishes; tasks of earlier batches are left alone."""
    handled = read_batches(session, root, "task_outcomes", TASK_OUTCOMES, batch_id).select(F.col("task_id").alias("id"))
    outcomes = tasks.task_outcomes(url_tasks.join(handled, "id", "left_anti"), responses, clock, self_token, max_bytes)
    return outcomes.filter(F.col("outcome") != "queued").checkpoint()


def _stamped(url_tasks: DataFrame, finished: DataFrame, clock: int) -> DataFrame:
    """The rows of ``url_tasks`` that a batch has finished, with their stamps."""
    return tasks.stamp_tasks(url_tasks.join(finished.select(F.col("task_id").alias("id")), "id", "left_semi"), finished, clock)


def run_url_stream(
    spark: SparkSession,
    responses: DataFrame,
    url_tasks: DataFrame,
    samples: DataFrame,
    sources: DataFrame,
    out: str,
    now: int | None = None,
    self_token: str = tasks.SELF_TOKEN,
    max_bytes: int = tasks.MAX_BYTES,
    every: str | None = None,
) -> StreamingQuery:
    root = f"{out}/batches"
    create_tables(
        spark, root, {"task_outcomes": TASK_OUTCOMES, "url_tasks": TABLES["url_tasks"], "ingest": INGEST_OUTCOMES, **CATALOG}
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        clock = now if now is not None else int(time.time())
        finished = _finished(session, root, batch_id, url_tasks, batch, clock, self_token, max_bytes)
        submissions = tasks.accepted_submissions(finished, batch, clock)
        grown, recorded = _catalog_state(session, root, batch_id, samples, sources)
        hashed = ingest.hashed_submissions(submissions).checkpoint()
        result = ingest.ingest(submissions, grown, recorded, hashed=hashed)
        stamped = _stamped(url_tasks, finished, clock)
        write_batch(root, batch_id, {"url_tasks": stamped, "ingest": result.outcomes, **_added(result), "task_outcomes": finished})

    return _start(responses, handle, f"{out}/checkpoint", every)


def current_url_tasks(spark: SparkSession, url_tasks: DataFrame, out: str) -> DataFrame:
    """The task table as the stream has left it: finished tasks carry their stamps."""
    stamped = read_batches(spark, f"{out}/batches", "url_tasks", TABLES["url_tasks"]).drop("batch_id")
    return url_tasks.join(stamped.select("id"), "id", "left_anti").unionByName(stamped)


def url_stream_outcomes(spark: SparkSession, url_tasks: DataFrame, samples: DataFrame, out: str) -> DataFrame:
    """One row per task queued at the start: outcome, and for ``ok`` the ingest and sample id."""
    root = f"{out}/batches"
    finished = read_batches(spark, root, "task_outcomes", TASK_OUTCOMES).select("task_id", "outcome")
    placed = read_batches(spark, root, "ingest", INGEST_OUTCOMES).select(
        F.col("submission_id").alias("task_id"), "sha256", "sample_id"
    )
    known = samples.select("sha256").distinct().withColumn("_known", F.lit(True))
    start = tasks.queued(url_tasks).select(F.col("id").alias("task_id"))
    joined = start.join(finished, "task_id", "left").join(placed, "task_id", "left").join(known, "sha256", "left")
    outcome = F.coalesce(F.col("outcome"), F.lit("queued"))
    ok = outcome == "ok"
    return joined.select(
        "task_id",
        outcome.alias("outcome"),
        F.when(ok, F.when(F.col("_known"), F.lit("known")).otherwise(F.lit("new"))).alias("ingest"),
        F.when(ok, F.col("sample_id")).alias("sample_id"),
    )


def stream_url_ingest(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    now: int | None = None,
    self_token: str = tasks.SELF_TOKEN,
    max_bytes: int = tasks.MAX_BYTES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Finish tasks as their responses arrive and ingest the accepted bodies."""
    out = _run_folder(spark, "stream_url_ingest", out)
    url_tasks = read_table(spark, folder, "url_tasks")
    samples = read_table(spark, folder, "samples")
    run_url_stream(
        spark,
        stream_table(spark, folder, "responses", max_files_per_trigger),
        url_tasks,
        samples,
        read_table(spark, folder, "sample_sources"),
        out,
        now,
        self_token,
        max_bytes,
    )
    return url_stream_outcomes(spark, url_tasks, samples, out)


# The whole intake as one service.

ENTERED = StructType(
    [StructField("sha256", StringType()), StructField("sample_id", LongType()), StructField("n_submissions", LongType()), StructField("n_tasks", LongType())]
)


def _intake(submissions: DataFrame, responses: DataFrame) -> DataFrame:
    """Both inputs as one stream, so that one query owns the state that they share."""
    nothing = F.lit(None)
    handed_in = submissions.select(
        F.col("submission_id").alias("id"), "content", "source_url", "submitted_at", nothing.cast("int").alias("status"),
        nothing.cast("string").alias("error"), F.lit(False).alias("response"),
    )
    fetched = responses.select(
        F.col("task_id").alias("id"), "content", nothing.cast("string").alias("source_url"), nothing.cast("long").alias("submitted_at"),
        "status", "error", F.lit(True).alias("response"),
    )
    return handed_in.unionByName(fetched)


def run_intake_stream(
    spark: SparkSession,
    submissions: DataFrame,
    responses: DataFrame,
    url_tasks: DataFrame,
    samples: DataFrame,
    sources: DataFrame,
    blobs: Callable[[], DataFrame],
    out: str,
    now: int | None = None,
    self_token: str = tasks.SELF_TOKEN,
    max_bytes: int = tasks.MAX_BYTES,
    every: str | None = None,
) -> StreamingQuery:
    """Catalogue uploads and downloaded bodies as they arrive, and enrich all that is pending in every micro-batch.

    ``blobs`` gives the store as it was without this stream; it is read anew in
    every batch, so samples whose object was missing are tried again.
    """
    root = f"{out}/batches"
    schemas = {"task_outcomes": TASK_OUTCOMES, "url_tasks": TABLES["url_tasks"], "entered": ENTERED, "results": ENRICHED, **CATALOG}
    create_tables(spark, root, schemas)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        clock = now if now is not None else int(time.time())
        arrived = batch.where("response").select(F.col("id").alias("task_id"), "status", "content", "error")
        finished = _finished(session, root, batch_id, url_tasks, arrived, clock, self_token, max_bytes)
        accepted = tasks.accepted_submissions(finished, arrived, clock)
        # Ids of uploads and tasks can be equal: even numbers are uploads, odd ones tasks.
        uploads = batch.where("not response").select((2 * F.col("id")).alias("submission_id"), "content", "source_url", "submitted_at")
        handed_in = uploads.unionByName(accepted.withColumn("submission_id", 2 * F.col("submission_id") + 1).select(uploads.columns))

        grown, recorded = _catalog_state(session, root, batch_id, samples, sources)
        hashed = ingest.hashed_submissions(handed_in).checkpoint()
        result = ingest.ingest(handed_in, grown, recorded, hashed=hashed)
        task = F.pmod("submission_id", F.lit(2)) == 1
        entered = result.outcomes.where("sha256 is not null").groupBy("sha256", "sample_id").agg(
            F.count_if(~task).alias("n_submissions"), F.count_if(task).alias("n_tasks")
        )
        added = _added(result)
        write_batch(root, batch_id, {"url_tasks": _stamped(url_tasks, finished, clock), "entered": entered, **added})

        # What the batch stored is read back, so the new samples' objects are hashed from the store.
        fresh, stored = (read_batches(session, root, name, CATALOG[name]).where(F.col("batch_id") == batch_id).drop("batch_id") for name in ("samples", "blobs"))
        done = read_batches(session, root, "results", ENRICHED, batch_id).where("outcome = 'ok'").select("id")
        waiting = samples.where("pending = 1").join(done, "id", "left_anti")
        with filtered_joins(session):
            results = enrichment.enrich_pending(waiting, blobs()).unionByName(enrichment.enrich_pending(fresh, stored))
            write_batch(root, batch_id, {"results": results, "task_outcomes": finished})

    return _start(_intake(submissions, responses), handle, f"{out}/checkpoint", every)


def intake_catalog(spark: SparkSession, samples: DataFrame, out: str) -> DataFrame:
    """The catalog as the intake has left it."""
    added = read_batches(spark, f"{out}/batches", "samples", SAMPLES).drop("batch_id")
    return enrichment.apply_enrichment(samples.unionByName(added), enrichment_results(spark, out))


def intake_results(spark: SparkSession, samples: DataFrame, out: str) -> DataFrame:
    """One row per distinct SHA-256 that entered: how often, whether it was known, and its sample's state."""
    entered = read_batches(spark, f"{out}/batches", "entered", ENTERED).groupBy("sha256").agg(
        F.min("sample_id").alias("sample_id"), F.sum("n_submissions").alias("n_submissions"), F.sum("n_tasks").alias("n_tasks")
    )
    before = samples.select(F.col("id").alias("sample_id"), F.lit(True).alias("known"))
    state = intake_catalog(spark, samples, out).select(F.col("id").alias("sample_id"), F.col("pending").alias("pending_after"))
    joined = entered.join(before, "sample_id", "left").join(state, "sample_id")
    return joined.select("sha256", "sample_id", F.coalesce("known", F.lit(False)).alias("known"), "n_submissions", "n_tasks", "pending_after")


def stream_intake_to_catalog(
    spark: SparkSession, folder: str, out: str | None = None, now: int | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in all submissions and responses that are there, then stop; ``run_intake_stream`` can run on for ever."""
    out = _run_folder(spark, "stream_intake_to_catalog", out)
    url_tasks, samples, sources = (read_table(spark, folder, x) for x in ("url_tasks", "samples", "sample_sources"))
    submissions, responses = (stream_table(spark, folder, x, max_files_per_trigger) for x in ("submissions", "responses"))
    run_intake_stream(spark, submissions, responses, url_tasks, samples, sources, lambda: read_table(spark, folder, "blobs"), out, now)
    return intake_results(spark, samples, out)
