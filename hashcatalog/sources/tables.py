"""Readers and writers for the catalog's tables.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet`` (a single file or a directory of part files; Spark
reads both the same way).  Readers always apply the declared schema from
``schemas`` and select the declared columns in order, so extra columns in
the files are ignored and a missing column fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashcatalog.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(schema.fieldNames())


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table of a live database with the declared schema of ``name``.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one full scan through one
    connection.  ``customSchema`` pins the Spark types, so nothing is
    inferred from the database's metadata.
    """
    schema = TABLES[name]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option(
        "customSchema", ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
    )
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return conform(reader.load(), schema)
