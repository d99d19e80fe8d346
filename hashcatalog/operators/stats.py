"""Corpus statistics and the statistics cache.

The seven statistics are computed with as few passes as possible: count,
bounds and byte total come from one aggregate over the catalog, the year
and type breakdowns from one grouped aggregate each, and the call total
from two global aggregates.  Nothing is collected to the driver: even the
JSON encodings are built by Spark from the (bounded) breakdown rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashcatalog.functions.calendar import utc_date

DEFAULT_NOW = 1782907200
TOP_TYPES = 8
# ftype values that the breakdown treats as placeholders rather than types.
PLACEHOLDER_TYPES = ["", "-", "data"]
OTHER = "Other"
STAT_NAMES = [
    "total_samples",
    "earliest_upload",
    "latest_upload",
    "uploads_by_year",
    "file_type_breakdown",
    "api_calls_all_time",
    "total_bytes",
]


def total_samples(samples: DataFrame) -> DataFrame:
    return samples.agg(F.count(F.lit(1)).alias("total_samples"))


def upload_time_bounds(samples: DataFrame) -> DataFrame:
    return samples.agg(
        F.coalesce(F.min("added"), F.lit(0)).cast("long").alias("earliest_upload"),
        F.coalesce(F.max("added"), F.lit(0)).cast("long").alias("latest_upload"),
    )


def total_bytes(samples: DataFrame) -> DataFrame:
    return samples.agg(F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("total_bytes"))


def uploads_by_year(samples: DataFrame) -> DataFrame:
    """Samples per UTC year of ``added``; NULL ``added`` forms one NULL year."""
    return samples.groupBy(F.year(utc_date(F.col("added"))).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n")
    )


def top_file_types(samples: DataFrame, k: int = TOP_TYPES) -> DataFrame:
    """The k most frequent ftype values, ties by ftype with NULL first, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a top-k per partition and a merge of
    k rows per partition, so no task sees more than k candidates per
    partition.
    """
    order = [F.col("n").desc(), F.col("ftype").asc_nulls_first()]
    top = samples.groupBy("ftype").agg(F.count(F.lit(1)).alias("n")).orderBy(*order).limit(k)
    return top.select("ftype", "n", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def _kept_types(samples: DataFrame) -> DataFrame:
    ftype = F.col("ftype")
    dropped = ftype.isin(PLACEHOLDER_TYPES + [OTHER])
    return top_file_types(samples).filter(ftype.isNull() | ~dropped)


def file_type_breakdown(samples: DataFrame) -> DataFrame:
    """Kept top types plus ``Other`` = total minus kept; counts sum to the total.

    The limit comes before the exclusion, so fewer than eight types can
    remain.  A real type named ``Other`` folds into the remainder.
    Carries ``rank`` (Other last) for the statistic's order.
    """
    kept = _kept_types(samples)
    remainder = (
        samples.agg(F.count(F.lit(1)).alias("v"))
        .unionByName(kept.agg(F.coalesce(-F.sum("n"), F.lit(0)).alias("v")))
        .agg(F.sum("v").cast("long").alias("n"))
        .select(F.lit(OTHER).alias("ftype"), "n", F.lit(TOP_TYPES + 1).alias("rank"))
    )
    return kept.unionByName(remainder)


def api_calls_all_time(calls: DataFrame, daily: DataFrame) -> DataFrame:
    """Raw rows plus summarized counts; compaction leaves it unchanged."""
    return (
        calls.agg(F.count(F.lit(1)).cast("long").alias("v"))
        .unionByName(daily.agg(F.coalesce(F.sum("call_count"), F.lit(0)).cast("long").alias("v")))
        .agg(F.sum("v").cast("long").alias("calls"))
    )


def _json_key(key: Column) -> Column:
    """A JSON string literal for ``key``, escaped by Spark's JSON writer."""
    listed = F.to_json(F.array(key))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def _json_object(order: str, key: Column, value: str) -> Column:
    """Aggregate expression: ``{"k": v, ...}`` in ``order``, with json.dumps spacing."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), key.alias("k"), F.col(value).alias("v"))))
    pairs = F.transform(entries, lambda e: F.concat(_json_key(e["k"]), F.lit(": "), e["v"].cast("string")))
    return F.concat(F.lit("{"), F.array_join(pairs, ", "), F.lit("}"))


def encode_stats(samples: DataFrame, calls: DataFrame, daily: DataFrame) -> DataFrame:
    """The seven statistics as the text values the cache stores, one row per name.

    Scalars are decimal text.  ``uploads_by_year`` maps year text to count,
    years ascending, a NULL year keyed ``None``; ``file_type_breakdown`` maps
    kept types in rank order and then ``Other``, a NULL type keyed ``null``.
    The breakdowns hold one entry per year or kept type, so collecting them
    into one value is bounded.
    """
    scalars = samples.agg(
        F.count(F.lit(1)).cast("long").alias("total_samples"),
        F.coalesce(F.min("added"), F.lit(0)).cast("long").alias("earliest_upload"),
        F.coalesce(F.max("added"), F.lit(0)).cast("long").alias("latest_upload"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("total_bytes"),
    )
    scalar_rows = scalars.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("name"), F.col(n).cast("string").alias("value"))
                    for n in ["total_samples", "earliest_upload", "latest_upload", "total_bytes"]
                ]
            )
        ).alias("e")
    ).select("e.name", "e.value")

    years = uploads_by_year(samples).withColumn(
        "o", F.when(F.col("year").isNull(), F.lit(-(2**31))).otherwise(F.col("year"))
    )
    year_row = years.agg(
        _json_object("o", F.coalesce(F.col("year").cast("string"), F.lit("None")), "n").alias("value")
    ).select(F.lit("uploads_by_year").alias("name"), "value")

    types = file_type_breakdown(samples)
    type_row = types.agg(
        _json_object("rank", F.coalesce(F.col("ftype"), F.lit("null")), "n").alias("value")
    ).select(F.lit("file_type_breakdown").alias("name"), "value")

    calls_row = api_calls_all_time(calls, daily).select(
        F.lit("api_calls_all_time").alias("name"), F.col("calls").cast("string").alias("value")
    )
    return scalar_rows.unionByName(year_row).unionByName(type_row).unionByName(calls_row)


def upsert_stats(cache: DataFrame, fresh: DataFrame, now: int = DEFAULT_NOW) -> DataFrame:
    """Replace cache entries by exact name under one timestamp; keep all others.

    ``replaced`` marks fresh names that the cache already held.
    """
    held = cache.select("name").distinct().withColumn("replaced", F.lit(True))
    new_rows = (
        fresh.select("name", "value")
        .join(held, "name", "left")
        .select("name", "value", F.lit(now).cast("long").alias("updated_at"), F.coalesce("replaced", F.lit(False)).alias("replaced"))
    )
    kept = cache.join(fresh.select("name"), "name", "left_anti").select(
        "name", "value", "updated_at", F.lit(False).alias("replaced")
    )
    return new_rows.unionByName(kept)


def refresh_stats(
    samples: DataFrame, calls: DataFrame, daily: DataFrame, cache: DataFrame, now: int = DEFAULT_NOW
) -> DataFrame:
    """The next statistics cache: seven fresh entries, every other entry kept."""
    return upsert_stats(cache, encode_stats(samples, calls, daily), now).drop("replaced")


# DuckDB statements of the same results over tables registered as views
# under their names, at the default parameters; used as test oracles.
TOTAL_SAMPLES_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_samples FROM samples"

UPLOAD_TIME_BOUNDS_SQL = """
SELECT CAST(coalesce(min(added), 0) AS BIGINT) AS earliest_upload,
       CAST(coalesce(max(added), 0) AS BIGINT) AS latest_upload
FROM samples
"""

UPLOADS_BY_YEAR_SQL = """
SELECT CAST(year(DATE '1970-01-01' + CAST(floor(added / 86400) AS INTEGER)) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS n
FROM samples GROUP BY 1
"""

TOP_FILE_TYPES_SQL = """
SELECT ftype, n, CAST(row_number() OVER (ORDER BY n DESC, ftype ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT ftype, CAST(count(*) AS BIGINT) AS n FROM samples GROUP BY ftype)
ORDER BY n DESC, ftype ASC NULLS FIRST
LIMIT 8
"""

FILE_TYPE_BREAKDOWN_SQL = f"""
WITH kept AS (
  SELECT * FROM ({TOP_FILE_TYPES_SQL})
  WHERE ftype IS NULL OR ftype NOT IN ('', '-', 'data', 'Other')
)
SELECT ftype, n FROM kept
UNION ALL
SELECT 'Other', CAST((SELECT count(*) FROM samples) - coalesce((SELECT sum(n) FROM kept), 0) AS BIGINT)
"""

TOTAL_BYTES_SQL = "SELECT CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes FROM samples"

#: All statistics but the total of API calls.
ENCODE_STATS_SQL = f"""
WITH years AS ({UPLOADS_BY_YEAR_SQL}),
kept AS (
  SELECT * FROM ({TOP_FILE_TYPES_SQL})
  WHERE ftype IS NULL OR ftype NOT IN ('', '-', 'data', 'Other')
),
types AS (
  SELECT ftype, n, rank FROM kept
  UNION ALL
  SELECT 'Other', CAST((SELECT count(*) FROM samples) - coalesce((SELECT sum(n) FROM kept), 0) AS BIGINT), 9
)
SELECT 'total_samples' AS name, CAST((SELECT count(*) FROM samples) AS VARCHAR) AS value
UNION ALL SELECT 'earliest_upload', CAST((SELECT coalesce(min(added), 0) FROM samples) AS VARCHAR)
UNION ALL SELECT 'latest_upload', CAST((SELECT coalesce(max(added), 0) FROM samples) AS VARCHAR)
UNION ALL SELECT 'uploads_by_year',
  '{{' || (SELECT string_agg('"' || coalesce(CAST(year AS VARCHAR), 'None') || '": ' || n, ', ' ORDER BY year NULLS FIRST) FROM years) || '}}'
UNION ALL SELECT 'file_type_breakdown',
  '{{' || (SELECT string_agg('"' || coalesce(ftype, 'null') || '": ' || n, ', ' ORDER BY rank) FROM types) || '}}'
UNION ALL SELECT 'total_bytes', CAST((SELECT coalesce(sum(size), 0) FROM samples) AS VARCHAR)
"""

UPSERT_STATS_SQL = f"""
WITH fresh AS ({ENCODE_STATS_SQL})
SELECT f.name, f.value, CAST(1782907200 AS BIGINT) AS updated_at,
       EXISTS (SELECT 1 FROM stats_cache c WHERE c.name = f.name) AS replaced
FROM fresh f
UNION ALL
SELECT name, value, updated_at, false FROM stats_cache WHERE name NOT IN (SELECT name FROM fresh)
"""

REFRESH_STATS_SQL = f"SELECT name, value, updated_at FROM ({UPSERT_STATS_SQL})"
