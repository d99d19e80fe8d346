"""Row numbers in a global or per-group order, without a single-task window.

``row_number() OVER (PARTITION BY g ORDER BY o)`` puts a whole group into
one task, and without ``g`` the whole table.  Here the rows are first
range-partitioned on ``(g, o)``, so a large group spreads over several
partitions.  Each partition numbers its own slice of each group, a small
table of per-(partition, group) counts gives every slice its offset, and a
join adds the offset.  The count table has at most one row per partition
and group, so adaptive execution can broadcast it when it is small.

Range bounds come from sampling, and Spark seeds that sample per RDD, so
two evaluations of the same range partitioning can cut at different
places.  The locally numbered rows are therefore checkpointed once to the
shared checkpoint folder, and both the counts and the join read that one
copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashcatalog.sources.workspace import shared_root


def _name(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numbered(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    out: str = "row_no",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``group`` in ``order`` (ascending).

    The order columns must identify a row within its group, so the numbers
    do not depend on how ties are broken.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    order = list(order)
    ranged = df.repartitionByRange(n, *[_name(c) for c in group + order]).withColumn(
        "_slice", F.spark_partition_id()
    )
    shared_root(spark)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *group).orderBy(*order))
    ).checkpoint()
    sizes = local.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_slice", *group, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    joined = local.join(offsets, ["_slice", *group] if group else ["_slice"])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_slice", "_local", "_offset"
    )
