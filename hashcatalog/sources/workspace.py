"""Where jobs write their outputs, and how several outputs publish together.

Outputs go under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own, since a machine-local folder is invisible to other
executors.

A run writes every table into a new folder ``<root>/<job>/<run_id>/`` and
then writes a small ``_PUBLISHED`` marker with Spark.  A reader trusts a
run folder only if the marker exists, so a job that dies half way leaves
no half-published state, and a retry writes a new run folder instead of
adding to the old one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from hashcatalog.sources.tables import table_path
from hashcatalog.sources.textfiles import all_exist

MARKER = "_PUBLISHED"
MARKER_SCHEMA = "table string, path string, appended boolean"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="hashcatalog-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    return f"{shared_root(spark)}/runs/{job}/{uuid.uuid4().hex}"


def write_tables(folder: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write all tables into ``folder`` and return their paths.

    The tables are written by concurrent Spark jobs, so the outputs of one
    run share the cluster instead of queueing.  Nothing that a plan reads is
    ever overwritten: ``folder`` is new.
    """
    paths = {name: table_path(folder, name) for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, min(len(tables), 8))) as pool:
        for done in [pool.submit(write, name) for name in tables]:
            done.result()
    return paths


def mark_published(spark: SparkSession, folder: str, paths: dict[str, str], appended: Collection[str] = ()) -> None:
    """Publish written tables together; those in ``appended`` hold only the rows to add."""
    rows = [(name, path, name in appended) for name, path in paths.items()]
    spark.createDataFrame(rows, MARKER_SCHEMA).coalesce(1).write.mode("errorifexists").json(f"{folder}/{MARKER}")


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame], appended: Collection[str] = ()) -> None:
    """Write all tables into ``folder``, then the marker, once every write has succeeded."""
    mark_published(spark, folder, write_tables(folder, tables), appended)


def is_published(spark: SparkSession, folder: str) -> bool:
    return all_exist(spark, folder, [f"{MARKER}/_SUCCESS"])


def published_tables(spark: SparkSession, folder: str) -> dict[str, tuple[str, bool]]:
    """Path of each table of a published run, and whether it only adds rows; fails if the run never published."""
    return {r.table: (r.path, r.appended) for r in spark.read.schema(MARKER_SCHEMA).json(f"{folder}/{MARKER}").collect()}


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of a published run; fails if the run never published."""
    return spark.read.parquet(published_tables(spark, folder)[name][0])
