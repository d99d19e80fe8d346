"""hashcatalog: a content-addressed file catalog on Spark.

The catalog holds one row per stored sample (bytes identified by their
SHA-256), where each sample was seen, the objects in the bucket that store
the bytes, a queue of URLs to fetch, and an API usage log.  Every job is a
function from DataFrames to DataFrames; the ``plans`` package runs the jobs
over a folder of Parquet tables and writes their outputs.

Subpackages:

* ``sources``   -- table schemas and readers (Parquet, JDBC, loose files).
* ``functions`` -- column expressions: digests, shard keys, calendar forms,
  file-type rules and the fuzzy hash.
* ``operators`` -- the catalog, ingest, task, enrichment, feed, retention,
  statistics and backfill operators.
* ``plans``     -- runnable jobs over a folder of tables, with publishing.
* ``streaming`` -- Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
