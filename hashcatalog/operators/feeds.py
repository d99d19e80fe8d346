"""Daily hash-list feeds: export windows, lists, checksums and manifests.

Export days are not calendar days.  Windows of 86,400 s start at the first
sample's ``added`` (the anchor) plus whole days and are labelled by the UTC
date of their start; a window counts once it starts before the last UTC
midnight at or before ``now``.  Each non-empty window gets four lists --
``all`` (md5, sha1, sha256 joined by tabs), ``md5``, ``sha1`` and
``sha256`` -- with one line per sample in ``(added, id)`` order and a NULL
digest printed as ``None``.

The anchor is an uncorrelated scalar subquery, so Spark computes it once
and the window of every sample is plain arithmetic in the scan stage.  The
lists of all windows are built in one pass: format lines, shuffle by
(day, kind), sort, and stream each list through a hashing writer.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashcatalog.functions.calendar import DAY_SECONDS, date_text, last_midnight, utc_date
from hashcatalog.functions.ordering import numbered
from hashcatalog.sources.textfiles import EMPTY_SHA256, ordered_checksums

DEFAULT_NOW = 1782907200
DEFAULT_PREFIX = "catalog"
# The four lists of a window, in manifest order, and their file-name suffixes.
KINDS = ["all", "md5", "sha1", "sha256"]
LIST_SUFFIX = {"all": ".all.txt", "md5": ".txt", "sha1": ".sha1.txt", "sha256": ".sha256.txt"}
MANIFEST_NAME = "hashes.txt"


def export_anchor(samples: DataFrame) -> Column:
    """min(added) over the catalog, as a scalar subquery."""
    return samples.agg(F.min("added")).scalar()


def _kind_order(kind: Column) -> Column:
    order = F.lit(None).cast("int")
    for i, k in reversed(list(enumerate(KINDS))):
        order = F.when(kind == k, F.lit(i)).otherwise(order)
    return order


def list_file_name(prefix: str, day: Column, kind: Column) -> Column:
    """``<prefix>_fileList.<day><suffix>`` for a list kind."""
    suffix = F.lit(None).cast("string")
    for k in reversed(KINDS):
        suffix = F.when(kind == k, F.lit(LIST_SUFFIX[k])).otherwise(suffix)
    return F.concat(F.lit(f"{prefix}_fileList."), date_text(day), suffix)


def current_file_name(prefix: str, kind: Column) -> Column:
    """``<prefix>.current<suffix>`` for a list kind."""
    suffix = F.lit(None).cast("string")
    for k in reversed(KINDS):
        suffix = F.when(kind == k, F.lit(LIST_SUFFIX[k])).otherwise(suffix)
    return F.concat(F.lit(f"{prefix}.current"), suffix)


def windowed(samples: DataFrame, now: int | None = DEFAULT_NOW, anchor: Column | None = None) -> DataFrame:
    """Samples with ``window_start`` and ``day``; with ``now``, only counted windows."""
    a = export_anchor(samples) if anchor is None else anchor
    start = a + F.floor((F.col("added") - a) / DAY_SECONDS) * DAY_SECONDS
    out = samples.filter(F.col("added").isNotNull()).withColumn("window_start", start.cast("long"))
    if now is not None:
        out = out.filter(F.col("window_start") < F.lit(last_midnight(now)))
    return out.withColumn("day", utc_date(F.col("window_start")))


def assign_export_windows(samples: DataFrame, now: int = DEFAULT_NOW) -> DataFrame:
    return windowed(samples, now).select("id", "window_start", "day")


def _printed(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("None"))


def hash_lines(samples: DataFrame) -> DataFrame:
    """Four (kind, line) rows per sample, other columns kept."""
    triple = F.concat_ws("\t", _printed("md5"), _printed("sha1"), _printed("sha256"))
    entries = F.array(
        F.struct(F.lit("all").alias("kind"), triple.alias("line")),
        *[F.struct(F.lit(k).alias("kind"), _printed(k).alias("line")) for k in KINDS[1:]],
    )
    return samples.withColumn("_e", F.explode(entries)).select("*", "_e.kind", "_e.line").drop("_e")


def format_hash_lines(samples: DataFrame) -> DataFrame:
    return hash_lines(samples.select("id", "md5", "sha1", "sha256")).select("id", "kind", "line")


def window_lines(
    samples: DataFrame, now: int | None = DEFAULT_NOW, prefix: str = DEFAULT_PREFIX, anchor: Column | None = None
) -> DataFrame:
    """Every list line of every counted window: day, kind, file_name, added, id, line."""
    w = windowed(samples.select("id", "added", "md5", "sha1", "sha256"), now, anchor)
    return hash_lines(w).select(
        "day",
        "window_start",
        "kind",
        list_file_name(prefix, F.col("day"), F.col("kind")).alias("file_name"),
        "added",
        "id",
        "line",
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``line_no`` from 1 in (added, id) order within each (day, kind)."""
    return numbered(lines, order=["added", "id"], group=["day", "kind"], out="line_no")


def list_checksums_of(lines: DataFrame, root: str | None = None) -> DataFrame:
    """(day, kind, file_name, checksum, n_rows) per list; writes ``root/DAY/file_name`` if given."""
    staged = lines.withColumn("path", F.concat(date_text(F.col("day")), F.lit("/"), F.col("file_name")))
    return ordered_checksums(
        staged, ["day", "kind", "file_name"], ["added", "id"], "line", root=root, path_col="path" if root else None
    )


def list_checksums(samples: DataFrame, now: int = DEFAULT_NOW) -> DataFrame:
    return list_checksums_of(window_lines(samples, now)).select("day", "kind", "checksum", "n_rows")


def done_days(manifest: DataFrame) -> DataFrame:
    """Days with a complete manifest row of each of the four kinds."""
    return (
        manifest.filter(F.col("complete") & F.col("kind").isin(KINDS))
        .groupBy("day")
        .agg(F.countDistinct("kind").alias("_kinds"))
        .filter(F.col("_kinds") == len(KINDS))
        .select("day")
    )


def export_windows(samples: DataFrame, now: int = DEFAULT_NOW) -> DataFrame:
    """Counted non-empty windows: day, window_start, n_samples."""
    return (
        windowed(samples.select("added"), now)
        .groupBy("day", "window_start")
        .agg(F.count(F.lit(1)).alias("n_samples"))
    )


def windows_to_export(samples: DataFrame, manifest: DataFrame, now: int = DEFAULT_NOW) -> DataFrame:
    return export_windows(samples, now).join(done_days(manifest), "day", "left_anti")


def latest_export_window(samples: DataFrame, manifest: DataFrame, now: int = DEFAULT_NOW) -> DataFrame:
    """The latest day that is done or written in this run; NULL if none."""
    days = done_days(manifest).unionByName(windows_to_export(samples, manifest, now).select("day"))
    return days.agg(F.max("day").alias("day"))


def manifest_lines(checksums: DataFrame) -> DataFrame:
    """The checksum-file lines of each day: checksum, two spaces, file name, in kind order."""
    return checksums.select(
        "day",
        (_kind_order(F.col("kind")) + 1).cast("int").alias("line_no"),
        F.concat(F.col("checksum"), F.lit("  "), F.col("file_name")).alias("line"),
    )


def write_manifest_files(checksums: DataFrame, root: str) -> DataFrame:
    """Write ``root/DAY/hashes.txt`` per day; returns (day, checksum, n_rows) of those files."""
    lines = manifest_lines(checksums).withColumn(
        "path", F.concat(date_text(F.col("day")), F.lit("/" + MANIFEST_NAME))
    )
    return ordered_checksums(lines, ["day"], ["line_no"], "line", root=root, path_col="path")


def window_samples(samples: DataFrame, anchor: int, day: datetime.date) -> DataFrame:
    """The samples of the window labelled ``day``, selected by a literal ``added`` range.

    Windows start at the anchor's time of day, so the window labelled ``day``
    is ``[midnight(day) + anchor % 86400, + 86400)``.  Literal bounds reach
    the Parquet scan, which skips row groups outside them, so one day is read
    without windowing the whole catalog.
    """
    start = (day - datetime.date(1970, 1, 1)).days * DAY_SECONDS + anchor % DAY_SECONDS
    return samples.filter((F.col("added") >= F.lit(start)) & (F.col("added") < F.lit(start + DAY_SECONDS)))


def current_lines(lines: DataFrame, latest: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The latest day's list lines, named as the current copies."""
    chosen = lines.join(latest.filter(F.col("day").isNotNull()), "day", "left_semi")
    return chosen.withColumn("file_name", current_file_name(prefix, F.col("kind")))


def write_current_files(current: DataFrame, root: str) -> DataFrame:
    """Overwrite ``root/<prefix>.current*`` with the latest day's lists."""
    return ordered_checksums(current, ["kind", "file_name"], ["added", "id"], "line", root=root, path_col="file_name")


def export_full_hash_sets(samples: DataFrame, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Write four lists over all samples, each line once and sorted; (kind, file_name, n_rows, n_bytes, checksum)."""
    names = samples.sparkSession.createDataFrame([(k, f"{prefix}.full{x}", None) for k, x in LIST_SUFFIX.items()], "kind string, file_name string, line string")
    lines = hash_lines(samples.select("md5", "sha1", "sha256")).select("kind", "line").distinct()
    # The null line of each list makes a file even of an empty one.
    staged = lines.join(names.drop("line"), "kind").select("kind", "file_name", "line").unionByName(names)
    sets = ordered_checksums(staged, ["kind", "file_name"], ["line"], "line", root=root, path_col="file_name")
    return sets.select("kind", "file_name", "n_rows", "n_bytes", "checksum")


def write_full_manifest(sets: DataFrame, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Write the checksum file of the full hash sets."""
    lines = manifest_lines(sets.withColumn("day", F.lit(None).cast("date"))).withColumn("file_name", F.lit(f"{prefix}.full.{MANIFEST_NAME}"))
    return ordered_checksums(lines, ["file_name"], ["line_no"], "line", root=root, path_col="file_name")


def current_copies(day: datetime.date, prefix: str = DEFAULT_PREFIX) -> dict[str, str]:
    """Where each of the day's four lists stands in a feed, and the name of its current copy."""
    return {f"{day}/{prefix}_fileList.{day}{suffix}": f"{prefix}.current{suffix}" for suffix in LIST_SUFFIX.values()}


def text_lines(spark: SparkSession, root: str, names: dict[str, str]) -> DataFrame:
    """(kind, file_name, line_no, line) of the feed files ``names``, given by kind."""
    parts = [spark.createDataFrame([], "kind string, file_name string, line string, block long, place long")]
    for kind, name in names.items():
        text = spark.read.text(f"{root}/{name}", lineSep="\n")
        # Lines of one block of a file are read in order, and blocks are told apart by where they start.
        parts.append(text.select(
            F.lit(kind).alias("kind"), F.lit(name).alias("file_name"), F.col("value").alias("line"),
            F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        ))
    lines = reduce(DataFrame.unionByName, parts)
    return numbered(lines, order=["block", "place"], group=["kind"], out="line_no").select("kind", "file_name", "line_no", "line")


def recorded_lists(manifest: DataFrame) -> DataFrame:
    """One manifest row per (day, kind): a complete row first, then the greatest checksum and count."""
    best = F.max_by(F.struct("checksum", "n_rows"), F.struct("complete", "checksum", "n_rows"))
    return manifest.groupBy("day", "kind").agg(best.alias("_r")).select(
        "day", "kind", F.col("_r.checksum").alias("recorded_checksum"), F.col("_r.n_rows").alias("recorded_rows")
    )


def audit_exported_days(samples: DataFrame, manifest: DataFrame) -> DataFrame:
    """Recompute every recorded list from the current catalog and compare.

    Only the lines of recorded days are hashed: the lines are semi-joined
    with the manifest's days first.
    """
    recorded = recorded_lists(manifest)
    lines = window_lines(samples, now=None).join(recorded.select("day").distinct(), "day", "left_semi")
    fresh = list_checksums_of(lines).select("day", "kind", "checksum", "n_rows")
    joined = recorded.join(fresh, ["day", "kind"], "left")
    checksum = F.coalesce(F.col("checksum"), F.lit(EMPTY_SHA256))
    rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return joined.select(
        "day",
        "kind",
        "recorded_checksum",
        "recorded_rows",
        checksum.alias("checksum"),
        rows.alias("n_rows"),
        ((checksum == F.col("recorded_checksum")) & (rows == F.col("recorded_rows"))).alias("matches"),
    )


# DuckDB statements of the same results over tables registered as views
# under their names, at the default parameters; used as test oracles.
_WINDOWED_SQL = """
SELECT s.*, CAST(a.anchor + floor((s.added - a.anchor) / 86400) * 86400 AS BIGINT) AS window_start
FROM samples s, (SELECT min(added) AS anchor FROM samples) a
WHERE s.added IS NOT NULL
"""
_COUNTED_SQL = f"""
SELECT *, DATE '1970-01-01' + CAST(floor(window_start / 86400) AS INTEGER) AS day
FROM ({_WINDOWED_SQL}) WHERE window_start < floor(1782907200 / 86400) * 86400
"""
_ALL_WINDOWS_SQL = f"""
SELECT *, DATE '1970-01-01' + CAST(floor(window_start / 86400) AS INTEGER) AS day FROM ({_WINDOWED_SQL})
"""


def _lines_sql(windows: str) -> str:
    line = {
        "all": "coalesce(md5, 'None') || chr(9) || coalesce(sha1, 'None') || chr(9) || coalesce(sha256, 'None')",
        "md5": "coalesce(md5, 'None')",
        "sha1": "coalesce(sha1, 'None')",
        "sha256": "coalesce(sha256, 'None')",
    }
    parts = [
        f"SELECT day, window_start, '{k}' AS kind, 'catalog_fileList.' || strftime(day, '%Y-%m-%d') || '{LIST_SUFFIX[k]}' "
        f"AS file_name, added, id, {line[k]} AS line FROM ({windows})"
        for k in KINDS
    ]
    return "\nUNION ALL\n".join(parts)


_LINES_SQL = _lines_sql(_COUNTED_SQL)
_DONE_SQL = """
SELECT day FROM export_manifest WHERE complete AND kind IN ('all', 'md5', 'sha1', 'sha256')
GROUP BY day HAVING count(DISTINCT kind) = 4
"""

ASSIGN_EXPORT_WINDOWS_SQL = f"SELECT id, window_start, day FROM ({_COUNTED_SQL})"

FORMAT_HASH_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT id, '{k}' AS kind, {v} AS line FROM samples"
    for k, v in {
        "all": "coalesce(md5, 'None') || chr(9) || coalesce(sha1, 'None') || chr(9) || coalesce(sha256, 'None')",
        "md5": "coalesce(md5, 'None')",
        "sha1": "coalesce(sha1, 'None')",
        "sha256": "coalesce(sha256, 'None')",
    }.items()
)

_CHECKSUMS_SQL = f"""
SELECT day, kind, file_name, sha256(string_agg(line || chr(10), '' ORDER BY added, id)) AS checksum,
       CAST(count(*) AS BIGINT) AS n_rows
FROM ({_LINES_SQL}) GROUP BY day, kind, file_name
"""

LIST_CHECKSUMS_SQL = f"SELECT day, kind, checksum, n_rows FROM ({_CHECKSUMS_SQL})"

WRITE_DAILY_LISTS_SQL = f"""
SELECT day, kind, file_name, CAST(row_number() OVER (PARTITION BY day, kind ORDER BY added, id) AS BIGINT) AS line_no, line
FROM ({_LINES_SQL})
"""

WRITE_MANIFESTS_SQL = f"""
SELECT day,
       CAST(CASE kind WHEN 'all' THEN 1 WHEN 'md5' THEN 2 WHEN 'sha1' THEN 3 ELSE 4 END AS INTEGER) AS line_no,
       checksum || '  ' || file_name AS line
FROM ({_CHECKSUMS_SQL})
"""

WINDOWS_TO_EXPORT_SQL = f"""
SELECT day, window_start, CAST(count(*) AS BIGINT) AS n_samples FROM ({_COUNTED_SQL})
WHERE day NOT IN ({_DONE_SQL}) GROUP BY day, window_start
"""

LATEST_EXPORT_WINDOW_SQL = f"""
SELECT max(day) AS day FROM ({_DONE_SQL} UNION ALL SELECT day FROM ({WINDOWS_TO_EXPORT_SQL}))
"""

EXPORT_DAILY_SQL = f"""
SELECT c.day, c.kind, c.file_name, c.checksum, c.n_rows, w.window_start + 86400 <= 1782907200 AS complete
FROM ({_CHECKSUMS_SQL}) c JOIN ({WINDOWS_TO_EXPORT_SQL}) w ON c.day = w.day
"""

PUBLISH_CURRENT_SQL = f"""
SELECT kind, 'catalog.current' || CASE kind WHEN 'all' THEN '.all.txt' WHEN 'md5' THEN '.txt'
                                  WHEN 'sha1' THEN '.sha1.txt' ELSE '.sha256.txt' END AS file_name,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY added, id) AS BIGINT) AS line_no, line
FROM ({_LINES_SQL}) WHERE day = ({LATEST_EXPORT_WINDOW_SQL})
"""

AUDIT_EXPORTED_DAYS_SQL = f"""
WITH recorded AS (
  SELECT day, kind, checksum AS recorded_checksum, n_rows AS recorded_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY day, kind ORDER BY complete DESC, checksum DESC, n_rows DESC) AS r
    FROM export_manifest
  ) WHERE r = 1
),
fresh AS (
  SELECT day, kind, sha256(string_agg(line || chr(10), '' ORDER BY added, id)) AS checksum, count(*) AS n_rows
  FROM ({_lines_sql(_ALL_WINDOWS_SQL)}) GROUP BY day, kind
)
SELECT r.day, r.kind, r.recorded_checksum, r.recorded_rows,
       coalesce(f.checksum, '{EMPTY_SHA256}') AS checksum,
       CAST(coalesce(f.n_rows, 0) AS BIGINT) AS n_rows,
       coalesce(f.checksum, '{EMPTY_SHA256}') = r.recorded_checksum AND coalesce(f.n_rows, 0) = r.recorded_rows AS matches
FROM recorded r LEFT JOIN fresh f ON r.day = f.day AND r.kind = f.kind
"""

EXPORT_FULL_HASH_SETS_SQL = f"""
WITH lines AS (SELECT DISTINCT kind, line FROM ({FORMAT_HASH_LINES_SQL}))
SELECT kind, 'catalog.full' || CASE kind WHEN 'all' THEN '.all' WHEN 'md5' THEN '' ELSE '.' || kind END || '.txt' AS file_name,
       count(*) AS n_rows, CAST(sum(strlen(line) + 1) AS BIGINT) AS n_bytes,
       sha256(string_agg(line || chr(10), '' ORDER BY encode(line))) AS checksum
FROM lines GROUP BY kind
"""
