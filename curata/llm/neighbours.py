"""Approximate nearest neighbours by cosine with cross-polytope hashing.

Each of several tables turns all unit vectors by its own pseudo-random rotation (three
rounds of sign flips and a fast Hadamard transform) and puts a vector into the cell of
the signed axis nearest to it.  A query looks into the cells of its nearest axes in every
table.  What it finds there is ranked by exact cosine in double precision.

Cells are dealt in blocks of bounded size, and of equal vectors only as many take part as
a result can hold, so that a vector that occurs very often does not fill a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.session import materialize

TABLES = 12
PROBES = 8
BLOCK = 8192


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, whose length is a power of two."""
    n = rows.shape[1]
    step = 1
    while step < n:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(rows), n)
        step *= 2
    return rows / np.sqrt(n)


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each vector in a table, nearest first."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(1000 + table).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        turned = hadamard(turned * flip)
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _cells(tables: int, probes: int):
    """Rows of ``cell`` for the nearest axes of each vector in each table."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                lengths = part.column(1).value_lengths().to_numpy()
                for length in np.unique(lengths).tolist():
                    same = part.take(pa.array(np.flatnonzero(lengths == length)))
                    vectors = _matrix(same.column(1))
                    for table in range(tables):
                        axes = nearest_axes(vectors, table, probes)
                        cell = (length * tables + table) * (1 << 20) + axes
                        which = pa.array(np.repeat(np.arange(len(vectors)), axes.shape[1]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(cell.ravel()), same.column(0).take(which), same.column(1).take(which)],
                            ["cell", "vec_id", "vector"],
                        )

    return run


def _search(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = ([], [], [])
        if queries.num_rows and candidates.num_rows:
            own, ids = (t["vec_id"].to_numpy() for t in (queries, candidates))
            left, right = (_matrix(t["vector"].combine_chunks()) for t in (queries, candidates))
            left_norm, right_norm = np.sqrt((left**2).sum(axis=1)), np.sqrt((right**2).sum(axis=1))
            unit = (right / right_norm[:, None]).T
            by_id = np.argsort(ids, kind="stable")
            first = np.flatnonzero(np.diff(ids[by_id], prepend=ids[by_id[0]] - 1))  # each id's first vector
            for at in range(0, len(left), 512):
                rough = left[at : at + 512] / left_norm[at : at + 512, None] @ unit
                rough[own[at : at + 512, None] == ids] = -np.inf
                each = rough if len(first) == len(ids) else np.maximum.reduceat(rough[:, by_id], first, axis=1)
                last = np.partition(each, -k, axis=1)[:, -k] if each.shape[1] > k else np.full(len(rough), -2.0)
                for q, row in enumerate(rough, at):
                    near = np.flatnonzero(row >= max(last[q - at], -2.0) - 1e-9)
                    score = (right[near] * left[q]).sum(axis=1) / (left_norm[q] * right_norm[near])
                    best = np.lexsort((ids[near], -score))
                    best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])[:k]]  # an id counts once
                    found[0].append(np.full(len(best), own[q]))
                    found[1].append(ids[near][best])
                    found[2].append(score[best])
        one, two, score = (np.concatenate(x) if x else np.zeros(0) for x in found)
        return pa.table({"query_id": one.astype(np.int64), "vec_id": two.astype(np.int64), "score": score.astype(np.float64)})

    return run


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
) -> DataFrame:
    """The ``k`` nearest rows to each row where ``is_query`` holds, itself excluded.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (cosine); ties go to
    the smaller id.  A query that finds fewer than ``k`` in its cells looks into all cells
    of one table, which hold every vector, so it only gets fewer if there are no more.

    Vectors that are null, empty, zero or hold a null or non-finite component take no
    part, nor do null ids.  Vectors of different length never meet.  Rows that share an
    id count as one, with the better score.  Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    valid = vectors.where(F.col(id_col).isNotNull() & finite & (length > 0) & (length < float("inf")))
    columns = [F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")]
    kind = valid.select(*columns).schema["vector"].dataType.simpleString()
    schema = f"cell long, vec_id long, vector {kind}"
    same = Window.partitionBy("vector").orderBy("vec_id")
    kept = valid.select(*columns).distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n")
    index = materialize(kept.mapInArrow(_cells(tables, 1), schema), "cells")
    queries = materialize(valid.where(is_query).select(*columns), "queries")

    def look(asked: DataFrame) -> DataFrame:
        """The best ``k`` of each asked cell's blocks; cells are as many as tables have axes."""
        pieces = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
        both = materialize(pieces(index, "blocks").join(pieces(asked, "parts"), "cell"), "blocks")
        own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        left = asked.join(both, "cell").withColumn("part", own("parts")).withColumn("block", every("blocks"))
        right = index.join(both, "cell").withColumn("block", own("blocks")).withColumn("part", every("parts"))
        key = ["cell", "block", "part"]
        pick = lambda rows: rows.select(*key, "vec_id", "vector").groupBy(*key)
        return pick(left).cogroup(pick(right)).applyInArrow(_search(k), "query_id long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        single = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return single.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = materialize(best(look(queries.mapInArrow(_cells(tables, probes), schema))), "found")
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(enough, "vec_id", "left_anti")
    if not short.isEmpty():
        first = index.select("cell", F.expr(f"(cell >> 20) div {tables}").cast("int").alias("length"))
        first = first.where(F.expr(f"(cell >> 20) % {tables} = 0")).distinct()
        asked = materialize(short.withColumn("length", F.size("vector")).join(first, "length"), "asked")
        found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(
            materialize(best(look(asked.select("cell", "vec_id", "vector"))), "found")
        )
    return found.select("query_id", "rank", "vec_id", "score")
