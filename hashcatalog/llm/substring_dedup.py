"""Remove long word passages that an earlier document already holds.

Hashes inside the windows of 50 words cut every text into phrases, so that
equal windows lie in phrases with equal triggers.  A phrase that always
occurs as a whole is counted as one row.  Where texts join or part within
a phrase, its single windows are grouped by Spark.  The places of the phrases
in their documents turn both back into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashcatalog.llm.repeats import cut_phrases, dictionary, parse, repeated, spans, without
from hashcatalog.llm.texts import LAST, identified, word_hashes
from hashcatalog.llm.windows import Hashes, covered, mix

#: Words in a passage, at least.
PASSAGE_WORDS = 50
EDGES = "edge long, trigger long, content long, offset int, doc long"


def remove_repeated_passages(docs: DataFrame, width: int = PASSAGE_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256 and kept.

    A word goes if a run of ``width`` words around it also starts in a
    document with a smaller doc_id.  Words are runs of anything but ASCII
    white space.  ``kept`` holds those left, joined by one space, or null
    where none was removed; ``kept_sha256`` is its digest in either case.
    Runs are judged on the input, not on what is left.  A null text has no words.  A
    null doc_id sorts last.  Rows with one doc_id never remove each other's
    words.
    """
    seed = width // 2
    texts = identified(docs)
    found = repeated(parse(texts, word_hashes, width, seed))
    words = dictionary(found)

    def edges(text: bytes, doc: int, at: dict[str, np.ndarray]) -> Iterator[list[pa.Array]]:
        hashes = Hashes(next(word_hashes(iter([text]))))
        each = np.repeat(np.arange(len(at["start"])), at["windows"])
        offset = np.arange(len(each)) - np.repeat(np.cumsum(at["windows"]) - at["windows"], at["windows"])
        edge = mix(hashes.at(at["start"][each] + offset, width)).view(np.int64)
        yield [
            pa.array(edge), pa.array(at["trigger"][each]), pa.array(at["content"][each]),
            pa.array(offset.astype(np.int32)), pa.array(np.full(len(edge), doc)),
        ]

    cut = cut_phrases(texts, words, edges, EDGES)
    first = cut.groupBy("edge").agg(F.min("doc").alias("edge_doc"), F.max("doc").alias("last_doc"))
    shared = (
        cut.join(first.where("edge_doc < last_doc"), "edge")
        .where("edge_doc < doc")
        .select("trigger", "content", "offset", F.lit(1).alias("length"))
    )

    def remove(text: bytes, starts: np.ndarray, windows: np.ndarray) -> tuple:
        own = text.split()
        kept = compress(own, ~covered(len(own), starts, windows, width)) if len(starts) else own
        kept = list(kept)
        left = b" ".join(kept)
        return len(own), len(own) - len(kept), sha256(left).hexdigest(), left.decode() if len(starts) else None

    schema = "n_words long, n_removed long, kept_sha256 string, kept string"
    left = without(texts, spans(found, words, shared), remove, schema)
    return left.withColumn("doc_id", F.nullif("doc", F.lit(LAST))).select("doc_id", *left.columns[1:])
