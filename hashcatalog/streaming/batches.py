"""Tables that a stream extends by one partition per micro-batch.

Spark may run a micro-batch again after a failure, with the same number.
Each batch therefore replaces its own partition (dynamic partition
overwrite), and reads only what earlier batches wrote.  A replay leaves the
tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hashcatalog.sources.tables import table_path


def write_batch(root: str, batch_id: int, tables: dict[str, DataFrame]) -> None:
    for name, table in tables.items():
        numbered = table.withColumn("batch_id", F.lit(batch_id).cast("long"))
        numbered.write.partitionBy("batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table_path(root, name))


def create_tables(spark: SparkSession, root: str, schemas: dict[str, StructType]) -> None:
    """Make sure that the tables can be read before the first batch."""
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.mode("append").parquet(table_path(root, name))


def read_batches(spark: SparkSession, root: str, name: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All rows of the table, or those of the batches ``before`` one, with their ``batch_id``."""
    whole = StructType([*schema.fields, StructField("batch_id", LongType())])
    rows = spark.read.schema(whole).parquet(table_path(root, name)).where("batch_id is not null")
    return rows if before is None else rows.where(F.col("batch_id") < before)
