"""Small hand-made catalog folders for the tests.

Every table of the folder is written with its declared schema; tables a
test does not name are written empty.  All content is invented.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from hashcatalog.sources.schemas import TABLES

NOW = 1782907200
DAY = 86400


def make_folder(spark, **tables) -> str:
    folder = tempfile.mkdtemp(prefix="hashcatalog-tables-")
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def sample_row(i: int, content: bytes | None = None, added: int = NOW - 10 * DAY, pending: int = 0, **over):
    data = content if content is not None else f"invented sample {i}".encode()
    row = {
        "id": i,
        "md5": hashlib.md5(data).hexdigest(),
        "sha1": hashlib.sha1(data).hexdigest(),
        "sha256": hashlib.sha256(data).hexdigest(),
        "added": added,
        "counter": 0,
        "pending": pending,
        "ftype": "data",
        "ssdeep": None,
        "size": len(data),
    }
    row.update(over)
    return tuple(row[f] for f in TABLES["samples"].fieldNames())


def shard(h: str) -> str:
    return f"{h[0:3]}/{h[3:6]}/{h[6:9]}/{h}"


def sha(b: bytes) -> str:
    return hashlib.sha256(b).hexdigest()
