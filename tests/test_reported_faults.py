"""Late objects, short digests, odd URLs, small days and odd type names.  All content is invented."""

from __future__ import annotations

import json

from tables import DAY, NOW, make_folder, sample_row, sha, shard

from hashcatalog.operators import blobs, catalog, retention, stats
from hashcatalog.sources.schemas import TABLES
from hashcatalog.streaming import streams


def test_stream_finds_an_object_that_arrives_between_batches(spark, scratch):
    late = b"invented late object"
    folder = make_folder(spark, samples=[sample_row(1, late, pending=1)])
    out = f"{scratch}/out"
    first = streams.stream_enrichment(spark, folder, out=out)
    assert [r.outcome for r in first.collect()] == ["missing"]
    row = (sha(late), shard(sha(late)), late)
    spark.createDataFrame([row], TABLES["blobs"]).write.mode("append").parquet(f"{folder}/blobs.parquet")
    spark.createDataFrame([sample_row(2)], TABLES["samples"]).write.mode("append").parquet(f"{folder}/samples.parquet")
    again = streams.stream_enrichment(spark, folder, out=out)
    assert {r.id: r.outcome for r in again.collect()}[1] == "ok"


def test_objects_with_short_digests_are_fetched(spark, scratch):
    stored = spark.createDataFrame([("abc12", shard("abc12"), b"invented")], "sha256 string, key string, content binary")
    blobs.write_blob_files(stored, scratch)
    found = blobs.fetch_objects(stored.select("sha256"), scratch).collect()
    assert [bytes(r.content) for r in found] == [b"invented"]


def test_malformed_urls_keep_their_host(spark):
    urls = ["http://my_host.example/a", "http://h.example/a b", "http://h.example/{x}", "http://h.example/a|b", "http://h.example/%zz"]
    sources = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], TABLES["sample_sources"])
    assert {r.host: r.n_sources for r in catalog.source_hosts(sources).collect()} == {"my_host.example": 1, "h.example": 4}


def test_small_days_are_counted_within_five_percent(spark):
    calls = spark.createDataFrame([(d * DAY, "x", 1000 * d + u) for d in range(500) for u in range(15)] + [(600 * DAY, "x", None)], TABLES["api_calls"])
    users = [r.users for r in retention.approx_daily_active_users(calls).collect()]
    assert sorted(users)[0] == 0 and all(abs(u - 15) <= 0.75 for u in sorted(users)[1:])


def test_statistics_with_odd_type_names_and_counted_calls(spark):
    odd = "a\u2028b \"c\""
    samples = spark.createDataFrame([sample_row(1, ftype=odd)], TABLES["samples"])
    calls = spark.createDataFrame([(NOW, "x", 1), (NOW, "x", None), (None, None, 2)], TABLES["api_calls"])
    daily = spark.createDataFrame([(None, "x", 1, 40), (None, None, None, 7)], TABLES["api_calls_daily"])
    values = {r.name: r.value for r in stats.encode_stats(samples, calls, daily).collect()}
    assert json.loads(values["file_type_breakdown"])[odd] == 1
    assert values["api_calls_all_time"] == "50"
