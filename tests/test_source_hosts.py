"""Provenance by host, against a brute-force count with urllib."""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import urlsplit

from hashcatalog.plans import reports
from tables import make_folder

# Invented source URLs, odd ones included.
URLS = [
    (1, "https://Feed.Example/a"),
    (1, "https://feed.example/b"),
    (2, "https://feed.example/a"),
    (2, "https://feed.example/a"),
    (3, "http://198.51.100.7:8000/x.bin"),
    (4, "https://other.example/p?q=" + "z" * 500),
    (5, "https://other.example/été "),
    (6, "not a url"),
    (7, "http://[2001:db8::1]/x"),
]


def test_source_hosts_match_brute_force(spark):
    folder = make_folder(spark, sample_sources=[(i, u, 0) for i, u in URLS])
    got = {r.host: (r.n_sources, r.n_samples, r.ip_literal) for r in reports.source_hosts(spark, folder).collect()}
    rows, ids = defaultdict(int), defaultdict(set)
    for i, u in URLS:
        host = urlsplit(u.strip()).hostname
        rows[host] += 1
        ids[host].add(i)
    assert got["feed.example"] == (rows["feed.example"], len(ids["feed.example"]), False)
    assert got["other.example"] == (2, 2, False)
    assert got["198.51.100.7"] == (1, 1, True)
    assert got["[2001:db8::1]"][2] is True
    assert got[None][:2] == (1, 1)
    assert sum(v[0] for v in got.values()) == len(URLS)


def test_list_objects_keeps_empty_and_hidden_files(spark, scratch):
    import os

    from hashcatalog.operators.blobs import list_objects, read_blob_files

    # Invented files, including a zero-byte one and hidden names.
    files = {"abc/def/one": b"1", "abc/_under": b"22", "abc/.dot": b"333", "top": b"", "x/y/z/deep": b"4444"}
    for key, data in files.items():
        path = os.path.join(scratch, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    listed = {r.key: r.size for r in list_objects(spark, scratch).collect()}
    assert listed == {k: len(v) for k, v in files.items()}
    import hashlib

    hashed = {r.key: r.sha256 for r in read_blob_files(spark, scratch).collect()}
    assert hashed == {k: hashlib.sha256(v).hexdigest() for k, v in files.items()}
