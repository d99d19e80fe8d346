"""Search of stored objects for byte patterns with wildcards."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names and bytes in hex; ?? stands for any one byte.
PATTERNS = {"pe_header": "50450000????", "zip_entry": "504b0304", "closing_tag": "3c2f????", "echo": "61??61"}


def compiled(pattern: str) -> re.Pattern[bytes]:
    pairs = re.findall("..", pattern)
    if not pairs or len(pattern) % 2:
        raise ValueError(f"not a sequence of bytes: {pattern!r}")
    return re.compile(b"".join(b"." if x == "??" else re.escape(bytes.fromhex(x)) for x in pairs), re.DOTALL)


def hunt_byte_patterns(blobs: DataFrame, samples: DataFrame, patterns: Mapping[str, str] = PATTERNS) -> DataFrame:
    """(pattern, sha256, n_matches, first_offset, sample_id) of every object that holds a pattern, at any offset.

    Overlapping matches each count.  Objects are searched where they are
    read, whole and as stored; only the findings leave the task.
    """
    searched = {name: compiled(text) for name, text in patterns.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for sha256, value in zip(batch.column("sha256").to_pylist(), batch.column("content")):
                content = value.as_py() or b""
                for name, pattern in searched.items():
                    match = pattern.search(content)
                    first, n = match and match.start(), 0
                    while match:
                        n += 1
                        match = pattern.search(content, match.start() + 1)
                    if n:
                        found.append({"pattern": name, "sha256": sha256, "n_matches": n, "first_offset": first})
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema([("pattern", pa.string()), ("sha256", pa.string()), ("n_matches", pa.int64()), ("first_offset", pa.int64())])
    found = blobs.select("sha256", "content").mapInArrow(run, "pattern string, sha256 string, n_matches long, first_offset long")
    ids = samples.join(blobs.select("sha256"), "sha256", "left_semi").groupBy("sha256").agg(F.min("id").alias("sample_id"))
    return found.join(ids, "sha256", "left").select("pattern", "sha256", "n_matches", "first_offset", "sample_id")
