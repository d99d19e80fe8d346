"""Joins that read much and keep little."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BLOOM = "spark.sql.optimizer.runtime.bloomFilter"


@contextmanager
def filtered_joins(spark: SparkSession) -> Iterator[None]:
    """Let Spark filter the large side of a join by a Bloom filter of the small one.

    Spark does so by itself from 10 GB of scanned data on, and only while the
    small side has less than 10 MB; the jobs planned here profit at any size,
    as what they drop is whole objects or texts.
    """
    wanted = {f"{BLOOM}.applicationSideScanSizeThreshold": "0", f"{BLOOM}.creationSideThreshold": "1g"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
