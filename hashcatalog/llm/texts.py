"""Documents as rows with a stable identity, and words as numbers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from hashcatalog.llm.windows import Hashes, mix
from hashcatalog.sources.tables import table_path
from hashcatalog.sources.workspace import new_run_folder

#: Sorts after every other document; stands for a null doc_id.
LAST = (1 << 63) - 1
#: White space between words: the space and the five controls \t \n \v \f \r.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of text hashed at once.
CHUNK = 1 << 19
#: Bytes of text that a task turns into Python objects at once.
PORTION = 1 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def identified(docs: DataFrame) -> DataFrame:
    """(doc, twin, text) of every row; ``twin`` tells rows with one doc_id apart.

    ``doc`` is the doc_id, or ``LAST`` where that is null.  Rows that agree
    in id and text are interchangeable, so they may share an identity.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
        F.hash("text").alias("twin"),
        F.col("text").cast("string").alias("text"),
    )


def extended(schema: StructType, **columns: DataType) -> StructType:
    """The schema with further columns at its end."""
    return StructType([*schema.fields, *[StructField(name, kind) for name, kind in columns.items()]])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    It cuts the lineage, so a lost executor costs no more than its own tasks,
    and gives Spark the table's true size.
    """
    path = f"{new_run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portions(batches: Iterator[pa.RecordBatch], size: int = PORTION) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` has about ``size`` bytes; texts stay whole.

    Spark fills batches by their number of rows, so long texts make them large.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text").cast(pa.binary())), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def _pieces(data: bytes) -> Iterator[bytes]:
    """Cut a text between words, into pieces of about ``CHUNK`` bytes."""
    at = 0
    while at < len(data):
        end = at + CHUNK
        while end < len(data) and not SPACES[data[end]]:
            end += 1
        yield data[at:end]
        at = end


def word_hashes(texts: Iterator[bytes]) -> Iterator[np.ndarray]:
    """For each text, a 64-bit hash of each of its words."""
    held: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        data = np.frombuffer(b" ".join(held) + b" ", dtype=np.uint8)
        space = SPACES[data]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).view(np.int8)))
        first, last = edges[::2], edges[1::2]
        hashed = mix(Hashes(data.astype(np.uint64) + np.uint64(1)).at(first, last - first) + (last - first).astype(np.uint64))
        ends = np.cumsum([len(x) + 1 for x in held])
        yield from np.split(hashed, np.searchsorted(first, ends)[:-1])

    for text in texts:
        if len(text) > CHUNK:
            if held:
                yield from flush()
            own = []
            for piece in _pieces(text):
                held = [piece]
                own += flush()
            held, size = [], 0
            yield np.concatenate(own)
            continue
        held.append(text)
        size += len(text)
        if size >= CHUNK:
            yield from flush()
            held, size = [], 0
    if held:
        yield from flush()
