"""Checks over stored objects, and reading a folder tree of loose files.

Spark's ``binaryFile`` source skips zero-byte files and names starting
with ``_`` or ``.``, but a bucket copy must be read whole.  So the tree is
listed by Spark tasks: the driver lists only the top level (for a shard
layout, at most 4,096 prefixes), each task lists its prefixes recursively
with pyarrow, the file list is spread over the cluster, and each task
hashes its files as it streams them.  Bodies are read only for the digest
and never leave the task.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashcatalog.functions.digests import n_bytes, sha256_hex, shard_key
from hashcatalog.sources.textfiles import open_filesystem, with_scheme

READ_CHUNK = 1 << 20


def blob_integrity_check(blobs: DataFrame) -> DataFrame:
    """Objects that are empty, whose bytes do not hash to their digest, or are misfiled."""
    content = F.col("content")
    problem = (
        F.when(F.octet_length(content) == 0, F.lit("empty"))
        .when(~F.coalesce(sha256_hex(content) == F.col("sha256"), F.lit(False)), F.lit("digest"))
        .when(~F.coalesce(F.col("key") == shard_key(F.col("sha256")), F.lit(False)), F.lit("key"))
    )
    return blobs.select("sha256", "key", problem.alias("problem"), n_bytes(content).alias("n_bytes")).filter(
        F.col("problem").isNotNull()
    )


def _list_prefixes(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_filesystem(root)
        for batch in batches:
            keys, sizes = [], []
            for entry in batch.column("entry").to_pylist():
                path = f"{base}/{entry}"
                info = fs.get_file_info(path)
                if info.type == pafs.FileType.File:
                    keys.append(entry)
                    sizes.append(info.size)
                elif info.type == pafs.FileType.Directory:
                    for sub in fs.get_file_info(pafs.FileSelector(path, recursive=True)):
                        if sub.type == pafs.FileType.File:
                            keys.append(sub.path[len(base) + 1:])
                            sizes.append(sub.size)
            yield pa.RecordBatch.from_pydict(
                {"key": keys, "size": sizes}, schema=pa.schema([("key", pa.string()), ("size", pa.int64())])
            )

    return run


def _hash_files(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_filesystem(root)
        for batch in batches:
            digests = []
            for key in batch.column("key").to_pylist():
                h = hashlib.sha256()
                with fs.open_input_stream(f"{base}/{key}") as stream:
                    while True:
                        chunk = stream.read(READ_CHUNK)
                        if not chunk:
                            break
                        h.update(chunk)
                digests.append(h.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("size"), pa.array(digests, pa.string())],
                names=["key", "size", "sha256"],
            )

    return run


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its key and size; no body is read.

    Zero-byte files and names starting with ``_`` or ``.`` are kept, unlike
    Spark's file sources, so the row count is the number of objects.
    """
    root = with_scheme(spark, root)
    fs, base = open_filesystem(root)
    top = [info.path[len(base.rstrip("/")) + 1:] for info in fs.get_file_info(pafs.FileSelector(base))]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = spark.createDataFrame([(t,) for t in top], "entry string").repartition(max(1, min(n, len(top) or 1)))
    return entries.mapInArrow(_list_prefixes(root), "key string, size long")


def read_blob_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``: key (relative, '/'-separated), size and SHA-256."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    root = with_scheme(spark, root)
    listed = list_objects(spark, root)
    return listed.repartition(n, "key").mapInArrow(_hash_files(root), "key string, size long, sha256 string")


def write_blob_files(blobs: DataFrame, root: str) -> None:
    """Store each object's bytes at ``root/<key>``, the layout of the blob store.

    Each object is written under a temporary name and moved into place, so
    a task lost half way never leaves a torn object; a retry writes the same
    bytes again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_filesystem(root)
        written = 0
        for batch in batches:
            for key, content in zip(batch.column("key").to_pylist(), batch.column("content").to_pylist()):
                path = f"{base}/{key}"
                parent, name = path.rsplit("/", 1)
                fs.create_dir(parent, recursive=True)
                tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
                with fs.open_output_stream(tmp) as out:
                    out.write(content)
                fs.move(tmp, path)
                written += 1
        yield pa.RecordBatch.from_pydict({"written": [written]}, schema=pa.schema([("written", pa.int64())]))

    root = with_scheme(blobs.sparkSession, root)
    blobs.select("key", "content").mapInArrow(run, "written long").agg(F.sum("written")).collect()


def _fetch(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_filesystem(root)
        schema = pa.schema([("sha256", pa.string()), ("key", pa.string()), ("content", pa.binary())])
        for batch in batches:
            digests, keys, contents = [], [], []
            for digest in batch.column("sha256").to_pylist():
                if digest is None:
                    continue
                key = f"{digest[0:3]}/{digest[3:6]}/{digest[6:9]}/{digest}"
                path = f"{base}/{key}"
                if fs.get_file_info(path).type != pafs.FileType.File:
                    continue
                with fs.open_input_stream(path) as stream:
                    contents.append(stream.read())
                digests.append(digest)
                keys.append(key)
            yield pa.RecordBatch.from_pydict({"sha256": digests, "key": keys, "content": contents}, schema=schema)

    return run


def fetch_objects(digests: DataFrame, root: str) -> DataFrame:
    """The stored objects of the given digests, read by shard key from a blob store.

    Only the named objects are read, so enriching a few pending samples of
    a store of any size reads a few objects; a digest without an object is
    absent from the result.  The digests are spread over the cluster first,
    so the reads run in parallel.
    """
    spark = digests.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = digests.select("sha256").distinct().repartition(n, "sha256")
    return wanted.mapInArrow(_fetch(with_scheme(spark, root)), "sha256 string, key string, content binary")


# DuckDB statement of the same result over tables registered as views under
# their names; used as a test oracle.
BLOB_INTEGRITY_CHECK_SQL = """
SELECT sha256, key, problem, CAST(octet_length(content) AS BIGINT) AS n_bytes FROM (
  SELECT sha256, key, content, CASE
    WHEN octet_length(content) = 0 THEN 'empty'
    WHEN sha256(content) <> sha256 THEN 'digest'
    WHEN key <> substr(sha256, 1, 3) || '/' || substr(sha256, 4, 3) || '/' || substr(sha256, 7, 3) || '/' || sha256 THEN 'key'
  END AS problem
  FROM blobs
) WHERE problem IS NOT NULL
"""
