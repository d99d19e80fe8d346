"""Ordered text files with a running SHA-256, written by Spark tasks.

A feed file is one list in a fixed line order with a checksum of its
bytes.  Many tasks sort the lines and join them into segments of some
megabytes: the rows are range-partitioned by file and order, so one large
list spreads over many tasks.  SHA-256 cannot be merged, so one task per
file then hashes and writes the segments in turn.  It handles no single
lines, and no file is ever held in memory whole.  Segments travel compressed
by the frequency of their characters, which halves lists of hex digests.

Files are written under a temporary name and then moved into place, so a
retried or speculative task never leaves a torn file; rewriting gives the
same bytes.  The output folder may be any filesystem that pyarrow can open
(local or mounted shared storage, HDFS, S3); a path without a scheme is on
Spark's default filesystem.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

#: Bytes of a list that travel as one value.
SEGMENT = 4 << 20
CODEC = "zstd"


def with_scheme(spark: SparkSession, root: str) -> str:
    """``root`` as Spark itself would resolve it, with the scheme of its filesystem."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def arrow_uri(root: str) -> str:
    """``root`` under the name that pyarrow has for its filesystem."""
    return "s3://" + root.split("://", 1)[1] if root.startswith(("s3a://", "s3n://")) else root


def open_filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    """A pyarrow filesystem and the path of ``root`` within it."""
    if root.startswith("file:"):
        path = root[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    if "://" not in root:
        return pafs.LocalFileSystem(), root
    return pafs.FileSystem.from_uri(arrow_uri(root))


def _packed(lines: DataFrame, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Sorted lines joined into segments: the key columns, part, place, n_rows, n_bytes and compressed data."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, key, part, held, size = 0, None, 0, [], 0
        codec = pa.Codec(CODEC, 1)

        def segment() -> pa.RecordBatch:
            data = "".join(f"{x}\n" for x in held if x is not None).encode()
            rows = sum(x is not None for x in held)
            return pa.RecordBatch.from_pylist([dict(zip(arrow.names, (*key, part, place, rows, len(data), codec.compress(data, asbytes=True))))], schema=arrow)

        for batch in batches:
            rows = zip(zip(*[batch.column(x).to_pylist() for x in keys]), batch.column("_part").to_pylist(), batch.column("_line").to_pylist())
            for own, at, line in rows:
                if held and (own != key or size >= SEGMENT):
                    yield segment()
                    place, held, size = place + 1, [], 0
                key, part = own, at
                held.append(line)
                size += len(line or "")
        if held:
            yield segment()

    return lines.mapInArrow(run, schema)


def _written(segments: DataFrame, keys: Sequence[str], path_col: str | None, root: str | None, schema: StructType) -> DataFrame:
    """Hash each file's segments in turn, and write them below ``root`` if it is given."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_filesystem(root) if root is not None else (None, None)
        key = stream = digest = None
        rows = size = 0
        names = ("", "")
        codec = pa.Codec(CODEC)

        def finish() -> pa.RecordBatch:
            if stream is not None:
                stream.close()
                fs.move(*names)
            return pa.RecordBatch.from_pylist([dict(zip(arrow.names, (*key, digest.hexdigest(), rows, size)))], schema=arrow)

        for batch in batches:
            for i, own in enumerate(zip(*[batch.column(x).to_pylist() for x in keys])):
                if own != key:
                    if key is not None:
                        yield finish()
                    key, digest, rows, size = own, hashlib.sha256(), 0, 0
                    if fs is not None:
                        final = f"{base}/{batch.column(path_col)[i].as_py()}"
                        parent, name = final.rsplit("/", 1)
                        fs.create_dir(parent, recursive=True)
                        names = (f"{parent}/.{name}.{uuid.uuid4().hex}.tmp", final)
                        stream = fs.open_output_stream(names[0])
                data = codec.decompress(batch.column("data")[i].as_buffer(), batch.column("n_bytes")[i].as_py(), asbytes=True)
                digest.update(data)
                if stream is not None:
                    stream.write(data)
                rows, size = rows + batch.column("n_rows")[i].as_py(), size + len(data)
        if key is not None:
            yield finish()

    return segments.mapInArrow(run, schema)


def ordered_checksums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    line_col: str,
    root: str | None = None,
    path_col: str | None = None,
) -> DataFrame:
    """Per group: SHA-256 of its lines in order, each ending in a newline, n_rows and n_bytes.

    A null line is none, so that a group can be empty.  With ``root`` and
    ``path_col``, which is the same for a whole group, its lines are also
    written to ``root/<path>`` as UTF-8 text.  The result is lazy: files are
    written when it is evaluated, so evaluate it once (for instance by
    writing it).
    """
    spark = df.sparkSession
    root = root and with_scheme(spark, root)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(group_cols)
    keys = groups + ([path_col] if path_col and path_col not in groups else [])
    order = [f"_order_{i}" for i in range(len(order_cols))]
    lines = df.select(*keys, *[F.col(x).alias(y) for x, y in zip(order_cols, order)], F.col(line_col).alias("_line"))
    sorted_lines = lines.repartitionByRange(n, *groups, *order).sortWithinPartitions(*groups, *order)
    fields = [lines.schema[x] for x in keys]
    counts = [StructField(x, LongType()) for x in ("place", "n_rows", "n_bytes")]
    packed = StructType([*fields, StructField("part", IntegerType()), *counts, StructField("data", BinaryType())])
    segments = _packed(sorted_lines.withColumn("_part", F.spark_partition_id()), keys, packed)
    segments = segments.repartition(n, *groups).sortWithinPartitions(*groups, "part", "place")
    result = StructType(
        [*fields[: len(groups)], StructField("checksum", StringType()), StructField("n_rows", LongType()), StructField("n_bytes", LongType())]
    )
    return _written(segments, groups, path_col, root, result)


def copy_files(spark: SparkSession, root: str, names: dict[str, str]) -> None:
    """Copy files within ``root`` over others, each by a task of its own; ``names`` maps old names to new ones."""
    root = with_scheme(spark, root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_filesystem(root)
        for batch in batches:
            for old, new in zip(*[x.to_pylist() for x in batch.columns]):
                parent, name = f"{base}/{new}".rsplit("/", 1)
                passing = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
                with fs.open_input_stream(f"{base}/{old}") as source, fs.open_output_stream(passing) as target:
                    while data := source.read(SEGMENT):
                        target.write(data)
                fs.move(passing, f"{base}/{new}")
            yield batch

    pairs = spark.createDataFrame(list(names.items()), "old string, new string").repartition(len(names), "old")
    pairs.mapInArrow(run, pairs.schema).count()


def all_exist(spark: SparkSession, root: str, names: Sequence[str]) -> bool:
    fs, base = open_filesystem(with_scheme(spark, root))
    return all(x.type == pafs.FileType.File for x in fs.get_file_info([f"{base}/{name}" for name in names]))


EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()
