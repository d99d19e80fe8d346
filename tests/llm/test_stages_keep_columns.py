"""Stages of a corpus pipeline leave columns alone whose names they use themselves.  All rows are made up."""

from __future__ import annotations

import pytest

from hashcatalog.llm import minhash_dedup, quality_rules, secret_scan, source_mixing

OWN = ("_doc", "_twin", "_kept", "_source", "_rate", "size", "target", "copies", "source_size", "n_words", "kept", "n_chars")
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{x} string" for x in OWN)
WORDS = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(4)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*WORDS, WORDS[0], None, ""]
    return spark.createDataFrame([(i, x, "en", "a", *[f"{c}{i}" for c in OWN]) for i, x in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("stage, kept", [
    (quality_rules.passing_documents, {0, 1, 2, 3, 4}),
    (minhash_dedup.without_near_duplicates, {0, 1, 2, 3, 5, 6}),
    (lambda docs: secret_scan.blank_secrets(docs, secret_scan.train()), set(range(7))),
    (source_mixing.mixed_documents, set(range(7))),
], ids=["quality", "near duplicates", "secrets", "mixing"])
def test_columns_stay(docs, stage, kept):
    result = stage(docs)
    assert result.columns == docs.columns
    rows = result.collect()
    assert {x.doc_id for x in rows} == kept
    assert all(x[c] == f"{c}{x.doc_id}" for x in rows for c in OWN)
    empty = stage(docs.limit(0))
    assert empty.columns == docs.columns and empty.collect() == []
