"""Link embeddings that point the same way, by an epsilon grid order join.

Unit vectors with a high cosine lie within a small distance, epsilon.  The
vectors are projected on their leading principal dimensions, put into grid
cells of that width and sorted by cell.  Stretches of the sorted sequence are
joined recursively: two intervals whose boxes are further apart than epsilon
can hold no pair and are skipped, others are halved until they are small
enough to compare all their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from hashcatalog.llm.components import components
from hashcatalog.llm.texts import LAST, extended, stored

COSINE = 0.93
#: Principal dimensions that order the vectors.
LEADING = 4
#: Vectors that the principal dimensions are fitted on, at most about so many.  They only steer the order.
FITTED = 10_000
#: Vectors in a stretch of the sequence, and in an interval that is compared as a whole.
STRETCH, LEAF = 512, 64
BLOCK = "block long, label string, first long, last long, low array<double>, high array<double>, ids binary, weights binary, vectors binary"


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow for very long vectors
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def principal_dimensions(groups: DataFrame, total: int) -> dict[int, np.ndarray]:
    """For each length of vectors, the directions in which a sample of them spreads most."""
    share = min(1_000_000, 1 + 1_000_000 * FITTED // max(total, 1))
    sample = groups.where(F.pmod("node", F.lit(1_000_000)) < share).select("embedding").toPandas()["embedding"]
    out = {}
    for size in {len(x) for x in sample}:
        own = unit(np.array([x for x in sample if len(x) == size], dtype=np.float64))
        own -= own.mean(axis=0)
        out[size] = np.linalg.eigh(own.T @ own)[1][:, ::-1][:, :LEADING]
    return out


def join_intervals(a: np.ndarray, b: np.ndarray, places: tuple, vectors: tuple, epsilon: float, same: bool, cosine: float) -> Iterator[tuple]:
    """Index pairs of vectors in two intervals of the sequence that reach ``cosine``."""
    near = (places[0][a].min(axis=0) <= places[1][b].max(axis=0) + epsilon) & (
        places[1][b].min(axis=0) <= places[0][a].max(axis=0) + epsilon
    )
    if not near.all():
        return
    if max(len(a), len(b)) <= LEAF:
        i, j = np.nonzero(vectors[0][a] @ vectors[1][b].T >= cosine)
        i, j = a[i], b[j]
        keep = i < j if same else slice(None)
        yield i[keep], j[keep]
        return
    for x in np.array_split(a, 2) if len(a) > LEAF else [a]:
        for y in np.array_split(b, 2) if len(b) > LEAF else [b]:
            if not same or x[0] <= y[-1]:
                yield from join_intervals(x, y, places, vectors, epsilon, same, cosine)


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per vector: vec_id, n_links, component_id and kept.

    Only vectors with equal, non-null labels are compared, by cosine in
    double precision.  ``n_links`` counts the other vectors at ``cosine`` or
    above, ``component_id`` is the smallest vec_id reachable by links, whose
    vector is ``kept``.  A vector that is null or zero, or holds a null or
    non-finite component, is linked with nothing.  Equal vectors are joined
    once for all.  Rows that repeat a vec_id count as vectors of their own; a
    null vec_id sorts last.
    """
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("embedding", good) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(LAST)).alias("vec"),
        F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    ).withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding")))
    groups = rows.where("node is not null").groupBy("node", "label", "embedding").agg(F.count(F.lit(1)).alias("weight"))
    groups = stored(groups, "distinct_vectors")
    leading = principal_dimensions(groups, groups.count())
    epsilon = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for x in batch.column("embedding").to_pylist():
                axes = leading.get(len(x))
                cells.append([len(x), *(np.floor(unit(np.array([x])) @ axes / epsilon)[0].astype(int) if axes is not None else [])])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], names=[*batch.schema.names, "cells"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []

        def block() -> pa.RecordBatch:
            ids = np.array([x["node"] for x in held], dtype=np.int64)
            table = np.array([x["embedding"] for x in held], dtype=np.float64)
            axes = leading.get(table.shape[1], np.zeros((table.shape[1], 1)))
            places = unit(table) @ axes
            low, high = places.min(axis=0), places.max(axis=0)
            values = [
                int(ids[0]), f"{held[0]['label']}\n{table.shape[1]}", int(np.floor(low[0] / epsilon)), int(np.floor(high[0] / epsilon)),
                low.tolist(), high.tolist(), ids.tobytes(), np.array([x["weight"] for x in held], dtype=np.int64).tobytes(), table.tobytes(),
            ]
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in values], names=[x.split()[0] for x in BLOCK.split(", ")])

        for batch in batches:
            for row in batch.to_pylist():
                if held and (len(held) >= STRETCH or row["label"] != held[0]["label"] or len(row["embedding"]) != len(held[0]["embedding"])):
                    yield block()
                    held = []
                held.append(row)
        if held:
            yield block()

    placed = groups.mapInArrow(place, extended(groups.schema, cells=ArrayType(IntegerType())))
    spread = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = placed.repartitionByRange(spread, "label", "cells", "node").sortWithinPartitions("label", "cells", "node")
    blocks = stored(blocks.drop("cells").mapInArrow(cut, BLOCK), "vector_blocks")

    # Blocks meet by the cells of the first dimension; the boxes rule out most of the rest.
    box = ["block", "label", "low", "high"]
    left = blocks.select(*box, F.explode(F.sequence("first", "last")).alias("cell"))
    right = blocks.select(*[F.col(x).alias(f"{x}_b") for x in box], F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)).alias("cell_b"))
    near = F.forall(F.zip_with("low", "high_b", lambda x, y: x <= y + epsilon), lambda x: x) & F.forall(
        F.zip_with("low_b", "high", lambda x, y: x <= y + epsilon), lambda x: x
    )
    pairs = left.join(right, (F.col("label") == F.col("label_b")) & (F.col("cell") == F.col("cell_b"))).where(
        (F.col("block") <= F.col("block_b")) & near
    )
    data = blocks.select("block", "ids", "weights", "vectors")
    pairs = (
        pairs.select("block", "block_b").distinct()
        .join(data, "block")
        .join(data.select(*[F.col(x).alias(f"{x}_b") for x in data.columns]), "block_b")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                same = row["block"] == row["block_b"]
                ids, weights = ([np.frombuffer(row[x + y], dtype=np.int64) for y in ("", "_b")] for x in ("ids", "weights"))
                tables = [unit(np.frombuffer(row[f"vectors{y}"]).reshape(len(ids[k]), -1)) for k, y in enumerate(("", "_b"))]
                axes = leading.get(tables[0].shape[1], np.zeros((tables[0].shape[1], 1)))
                found = list(
                    join_intervals(np.arange(len(ids[0])), np.arange(len(ids[1])), tuple(x @ axes for x in tables), tuple(tables), epsilon, same, cosine)
                )
                if not found:
                    continue
                i, j = (np.concatenate([x[k] for x in found]) for k in (0, 1))
                if not len(i):
                    continue
                nodes, ends = np.unique(np.concatenate((ids[0][i], ids[1][j])), return_inverse=True)
                a, b = ends[: len(i)], ends[len(i) :]
                count = np.bincount(a, weights[1][j], len(nodes)) + np.bincount(b, weights[0][i], len(nodes))
                root, before = np.arange(len(nodes)), None
                while before is None or (root != before).any():  # what these links connect, as a star
                    before = root.copy()
                    least = np.minimum(root[a], root[b])
                    np.minimum.at(root, a, least)
                    np.minimum.at(root, b, least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), pa.array(nodes[root]), pa.array(count.astype(np.int64))], names=["a", "b", "links"]
                )

    links = stored(pairs.mapInArrow(compare, "a long, b long, links long"), "vector_links")
    joined = components(links.where("a != b").select("a", "b"))
    counted = links.groupBy("a").agg(F.sum("links").alias("links"))
    nodes = (
        groups.select("node", "weight")
        .join(joined.withColumnRenamed("id", "node"), "node", "left")
        .join(counted.withColumnRenamed("a", "node"), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    )
    linked = stored(rows.select("vec", "node").join(nodes, "node", "left"), "linked_vectors")
    least = linked.where("component is not null").groupBy("component").agg(F.min("vec").alias("first"))
    named = linked.join(least, "component", "left").withColumn("component_id", F.coalesce("first", "vec"))
    return named.select(
        F.nullif("vec", F.lit(LAST)).alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.nullif("component_id", F.lit(LAST)).alias("component_id"), (F.col("vec") == F.col("component_id")).alias("kept"),
    )
