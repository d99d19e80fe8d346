"""Find text that an earlier document already holds, by phrases.

Two units of work keep this small.  The *parse* is every document as a row
of phrases (see ``windows``).  The *dictionary* is each distinct phrase once.
Almost all phrases are met once and leave after one aggregation.  A phrase
that repeats is settled as a whole, whatever the number of its copies.  Only
dictionary phrases whose trigger also stands in other contexts have to be
compared window by window, and those only once each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashcatalog.functions.joins import filtered_joins
from hashcatalog.llm.texts import stored
from hashcatalog.llm.windows import phrases

PARSE = "doc long, twin int, start int, windows int, trigger long, content long"
ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def parse(docs: DataFrame, units: Callable[[Iterator[bytes]], Iterator[np.ndarray]], width: int, seed: int) -> DataFrame:
    """The phrases of every text, as rows of ``PARSE``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            doc, twin = batch.column("doc").to_numpy(), batch.column("twin").to_numpy()
            for found in phrases(enumerate(units(x or b"" for x in texts)), width, seed):
                row = found["row"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc[row]),
                        pa.array(twin[row]),
                        pa.array(found["start"].astype(np.int32)),
                        pa.array(found["windows"].astype(np.int32)),
                        pa.array(found["trigger"]),
                        pa.array(found["content"]),
                    ],
                    names=["doc", "twin", "start", "windows", "trigger", "content"],
                )

    return docs.mapInArrow(run, PARSE)


def repeated(parsed: DataFrame) -> DataFrame:
    """The phrases whose trigger stands in two documents or more.

    Adds ``first_doc``, the smallest of these, and ``branching``: whether the
    trigger stands in phrases of different content.
    """
    seen = parsed.groupBy("trigger").agg(
        F.min("doc").alias("first_doc"),
        F.max("doc").alias("last_doc"),
        (F.min("content") != F.max("content")).alias("branching"),
    )
    seen = stored(seen.where("first_doc < last_doc"), "repeated_triggers")
    with filtered_joins(parsed.sparkSession):
        return stored(
            parsed.join(seen.where("last_doc > first_doc").drop("last_doc"), "trigger"), "repeated_phrases"
        )


def dictionary(found: DataFrame) -> DataFrame:
    """Each distinct branching phrase once, with its first document and a place there."""
    place = F.shiftleft(F.col("twin").cast("long"), 32) + F.col("start")
    words = (
        found.where("branching")
        .groupBy("trigger", "content")
        .agg(F.min("doc").alias("doc"), F.min_by(place, "doc").alias("place"), F.max("windows").alias("windows"))
        .select(
            "trigger", "content", "doc", "windows",
            F.shiftright("place", 32).cast("int").alias("twin"),
            F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("start"),
        )
    )
    return stored(words, "dictionary")


def cut_phrases(docs: DataFrame, words: DataFrame, cut: Callable, schema: str) -> DataFrame:
    """Go back to the texts for the dictionary's phrases: ``cut(text, phrases)`` gives rows."""
    wanted = words.groupBy("doc", "twin").agg(
        F.collect_list(F.struct("trigger", "content", "start", "windows")).alias("phrases")
    )
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            lists = batch.column("phrases")
            for i, doc in enumerate(batch.column("doc").to_pylist()):
                flat = lists[i].values
                columns = {name: flat.field(name).to_numpy() for name in ("trigger", "content", "start", "windows")}
                for rows in cut(texts[i].as_py(), doc, columns):
                    yield pa.RecordBatch.from_arrays(rows, names=names)

    with filtered_joins(docs.sparkSession):
        return stored(
            docs.join(stored(wanted, "phrase_places").where(F.size("phrases") > 0), ["doc", "twin"]).mapInArrow(run, schema),
            "phrase_contents",
        )


def spans(found: DataFrame, words: DataFrame, shared: DataFrame) -> DataFrame:
    """(doc, twin, spans) of every document with windows that an earlier one holds.

    ``shared`` lists runs of windows (trigger, content, offset, length) that a
    document before the phrase's first one holds inside another phrase.
    """
    whole = found.where("not branching and doc > first_doc").select("doc", "twin", "start", "windows")
    # One join for both verdicts: Spark can then split a phrase that a third of the texts hold.
    inside = shared.groupBy("trigger", "content").agg(F.collect_list(F.struct("offset", "length")).alias("inside"))
    settled = words.select("trigger", "content", F.col("doc").alias("phrase_doc")).join(inside, ["trigger", "content"], "left")
    placed = found.where("branching").join(stored(settled, "settled_phrases"), ["trigger", "content"])
    later = F.array(F.struct("start", "windows"))
    own = F.transform("inside", lambda x: F.struct((F.col("start") + x["offset"]).alias("start"), x["length"].alias("windows")))
    runs = F.when(F.col("doc") > F.col("phrase_doc"), later).otherwise(own)
    parts = placed.select("doc", "twin", F.explode(runs).alias("run")).select("doc", "twin", "run.start", "run.windows")
    return whole.unionByName(parts).groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def without(docs: DataFrame, found: DataFrame, remove: Callable, schema: str) -> DataFrame:
    """Apply ``remove(text, starts, windows)`` to every document; return its rows.

    Only documents that lose something are joined with their spans.  The
    others are handled where they are read, so their text is never shuffled;
    for them ``remove`` should give null for the text left.
    """
    names = ["doc", "twin", *[part.split()[0] for part in schema.split(", ")]]
    kinds = [ARROW[part.split()[1]] for part in schema.split(", ")]
    schema = f"doc long, twin int, {schema}"
    none = np.zeros(0, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            rows = []
            for i in range(batch.num_rows):
                starts = windows = none
                if "spans" in batch.schema.names:
                    flat = batch.column("spans")[i].values
                    starts, windows = (flat.field(x).to_numpy().astype(np.int64) for x in ("start", "windows"))
                rows.append(remove(texts[i].as_py() or b"", starts, windows))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("twin"), *columns], names=names)

    found = stored(found, "repeated_spans").where(F.size("spans") > 0)
    with filtered_joins(docs.sparkSession):
        changed = stored(docs.join(found, ["doc", "twin"]).mapInArrow(run, schema), "changed_texts")
    kept = docs.mapInArrow(run, schema)
    other = changed.dropDuplicates(["doc", "twin"]).withColumn("changed", F.lit(True))
    joined = kept.alias("k").join(other.alias("c"), ["doc", "twin"], "left")
    return joined.select(
        "doc", *[F.when(F.col("c.changed"), F.col(f"c.{x}")).otherwise(F.col(f"k.{x}")).alias(x) for x in names[2:]]
    )
