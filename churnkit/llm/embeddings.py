"""Near-duplicate embeddings by cells around random directions.

Vectors are scaled to length 1. Each one joins the cells of the few random directions
that are nearest to it; near vectors nearly always share one. Vectors in the same cell
are compared exactly, and a pair links if its cosine reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from churnkit.llm.components import connected_components
from churnkit.llm.shared import table, written

MIN_COSINE = 0.9
#: The chance wanted for a pair right at the threshold to be compared.
RECALL = 0.995
#: Vectors for each cell. One joins several cells, so that they hold more.
BUCKET = 250
#: Cells that a vector joins at most; where that is too few, there are fewer cells.
MAX_JOINED = 16
#: Vectors compared at once; larger cells are cut into blocks that meet pair by pair.
BLOCK = 8192
#: Rows of a block multiplied at once, which bounds memory.
STRIP = 256


def _directions(size: int, cells: int) -> np.ndarray:
    """Random directions, one in each column; every direction and its opposite is a cell."""
    found = np.random.default_rng(7).standard_normal((size, cells // 2))
    return found / np.linalg.norm(found, axis=0)


def _nearest(units: np.ndarray, directions: np.ndarray, joined: int) -> np.ndarray:
    """The ``joined`` cells nearest to each vector, nearest first."""
    out = np.empty((len(units), joined), dtype=np.int32)
    for at in range(0, len(units), STRIP):
        near = units[at:at + STRIP] @ directions
        near = np.concatenate([near, -near], axis=1)
        best = np.argpartition(-near, joined - 1, axis=1)[:, :joined]
        out[at:at + STRIP] = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1), 1)
    return out


def plan(n_vectors: int, size: int, min_cosine: float = MIN_COSINE) -> tuple[int, int]:
    """Number of cells, and how many each vector joins so that random pairs at the threshold share one as often as RECALL."""
    draw = np.random.default_rng(11)
    one, other = draw.standard_normal((2, 4000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-9)
    other = min_cosine * one + np.sqrt(1 - min_cosine ** 2) * other
    cells = 2 * max(1, n_vectors // (2 * BUCKET))
    while True:
        most = min(MAX_JOINED, cells)
        a, b = (_nearest(v, _directions(size, cells), most) for v in (one, other))
        for joined in range(1, most + 1):
            if (a[:, :joined, None] == b[:, None, :joined]).any(axis=(1, 2)).mean() >= RECALL:
                return cells, joined
        cells = 2 * max(1, cells // 4)


def _units(vectors: pa.Array, size: int) -> np.ndarray:
    found = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, size)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _placed(vectors: DataFrame, size: int, cells: int, joined: int) -> DataFrame:
    """(class_id, copies, v, cells): each vector with the cells that it joins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = _directions(size, cells)
        for batch in batches:
            if batch.num_rows:
                own = _nearest(_units(batch.column(2), size), directions, joined)
                yield pa.record_batch([*batch.columns, pa.FixedSizeListArray.from_arrays(pa.array(own.ravel()), joined).cast(pa.list_(pa.int32()))],
                                      ["class_id", "copies", "v", "cells"])

    return vectors.mapInArrow(run, f"class_id long, copies long, v {vectors.schema['v'].dataType.simpleString()}, cells array<int>")


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest number reachable from each of n numbers over the links (a, b)."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _compare(left: dict, right: dict | None, cell: int, min_cosine: float) -> tuple[np.ndarray, ...] | None:
    """class_id, links and another member of its component, for the linked vectors of one or two blocks.

    A pair that shares several cells is counted in the lowest one.
    """
    other = right or left
    shift = 0 if right is None else len(left["class_id"])
    ids, copies = (left[n] if right is None else np.concatenate([left[n], right[n]]) for n in ("class_id", "copies"))
    links, root = np.zeros(len(ids)), np.arange(len(ids))
    for at in range(0, len(left["unit"]), STRIP):
        a, b = np.nonzero(left["unit"][at:at + STRIP] @ other["unit"].T >= min_cosine)
        a += at
        if right is None:
            a, b = a[a < b], b[a < b]
        counted = np.zeros(len(a), dtype=bool)
        for own in left["cells"].T:
            counted |= (own[a] < cell) & (other["cells"][b] == own[a, None]).any(axis=1)
        a, b = a[~counted], b[~counted] + shift
        if len(a):
            links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            root = _forest(root[a], root[b], len(ids))[root]
    own = np.flatnonzero(links)
    return (ids[own], links[own].astype(np.int64), ids[root[own]]) if len(own) else None


def _blocks(rows: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, dict, dict | None]]:
    """The cell and the two blocks (or the one) of every meeting, from rows sorted by meeting and side."""
    names = ("cell", "low", "high")
    held: list[pa.RecordBatch] = []

    def cut(held: pa.Table) -> Iterator[tuple[int, dict, dict | None]]:
        keys = np.stack([held[n].to_numpy() for n in names], axis=1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        arrays = {"class_id": held["class_id"].to_numpy(), "copies": held["copies"].to_numpy(), "unit": _units(held["v"].combine_chunks(), size),
                  "cells": held["cells"].combine_chunks().flatten().to_numpy().reshape(len(keys), -1)}
        side = held["side"].to_numpy()
        for start, end in zip(edges, edges[1:]):
            middle = start + int((side[start:end] == 0).sum())
            part = lambda a, b: {n: c[a:b] for n, c in arrays.items()}
            yield int(keys[start][0]), part(start, middle), part(middle, end) if keys[start][1] != keys[start][2] else None

    for batch in rows:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(n).to_numpy() for n in names], axis=1)
        changed = np.flatnonzero((keys != keys[-1]).any(axis=1))
        ended = changed[-1] + 1 if len(changed) else 0
        if held and (ended or [held[-1].column(n)[-1].as_py() for n in names] != keys[0].tolist()):
            yield from cut(pa.Table.from_batches([*held, batch.slice(0, ended)]))
            held = []
        elif ended:
            yield from cut(pa.Table.from_batches([batch.slice(0, ended)]))
        held.append(batch.slice(ended))
    if held:
        yield from cut(pa.Table.from_batches(held))


def near_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding, ...).

    - n_links: other vectors at ``min_cosine`` or more to it, among the pairs compared;
    - component_id: smallest vec_id reachable over links, its own included;
    - kept: whether that is its own.

    Vectors that are equal at length 1 are compared as one; they are told by 128 bits of
    hashes. Null and zero vectors, and those with null or non-finite components, link with
    nothing, nor do vectors of different lengths link. A null vec_id takes part in links
    but never names a component; without links its component_id is null, and it is kept
    only then. Other columns are ignored.
    """
    exact = embeddings.schema["embedding"].dataType.elementType in (FloatType(), DoubleType())
    number = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(number, F.lit(0.0), lambda s, x: s + x * x))

    def once(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use(value)`` with the value computed once in a row, however often it is used."""
        return F.transform(F.array(value), use)[0]

    # Adding zero makes both zeros one.
    unit = once(norm, lambda n: F.when((n > 0) & (n < float("inf")), F.transform(number, lambda x: x / n + F.lit(0.0))))
    # Vectors that link with nothing have no key.
    key = once(unit, lambda u: F.when(u.isNotNull(), F.struct(F.xxhash64(F.lit(1), u).alias("a"), F.xxhash64(F.lit(2), u).alias("b"))))
    rows = embeddings.select(F.col("vec_id").cast("long"), (F.col("embedding") if exact else number).alias("v"), key.alias("key"))
    classes = written(rows.where("key is not null").groupBy("key")
                      .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.any_value("v").alias("v"))
                      .withColumn("class_id", F.monotonically_increasing_id()))
    linked = embeddings.sparkSession.createDataFrame([], "class_id long, links long, other long")
    for size, n in sorted((r.size, r.n) for r in classes.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n")).collect()):
        linked = linked.union(_linked(classes.where(F.size("v") == size).select("class_id", "copies", "v"), size, n, min_cosine))
    linked = written(linked)
    roots = connected_components(linked.select(F.col("class_id").alias("a"), F.col("other").alias("b")))
    links = linked.groupBy("class_id").agg(F.sum("links").alias("links"))
    by_class = (classes.join(roots, classes.class_id == roots.node, "left").join(links, "class_id", "left")
                .select("key", "least", "copies", "links", F.coalesce("root", "class_id").alias("root")))
    named = by_class.groupBy("root").agg(F.min("least").alias("component"))
    by_class = by_class.join(named, "root").select("key", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    out = rows.drop("v").join(by_class, "key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _linked(vectors: DataFrame, size: int, n: int, min_cosine: float) -> DataFrame:
    """(class_id, links, other): partial sums of links, and an edge to another member of the component."""
    cells, joined = plan(n, size, min_cosine)
    placed = written(_placed(vectors, size, cells, joined))
    every = placed.select("*", F.explode("cells").alias("cell"))
    # One row for each cell.
    full = every.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("class_id"), F.col("n_blocks")).cast("int")
    meetings = (every.join(F.broadcast(full), "cell")
                .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("met"))
                .select("cell", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"),
                        (F.col("own") > F.col("met")).cast("int").alias("side"), "class_id", "copies", "v", "cells"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, left, right in _blocks(batches, size):
            if (links := _compare(left, right, cell, min_cosine)) is not None:
                yield pa.record_batch([pa.array(c) for c in links], ["class_id", "links", "other"])

    return (meetings.repartition("cell", "low", "high")
            .sortWithinPartitions("cell", "low", "high", "side")
            .mapInArrow(run, "class_id long, links long, other long"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole embeddings table."""
    return near_duplicates(table(spark, data_dir, "embeddings"))
