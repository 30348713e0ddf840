"""Nearest neighbours by cosine, over partitions that a classifier has learnt from a neighbour graph.

The neighbour graph of a sample is cut into equally large parts with few edges
between them, and a linear softmax learns to which part a vector belongs. It
puts every row of the table into its most probable part, and sends a query to
the several parts that are most probable for it. There all rows are compared
exactly. How many parts a query needs is measured on the sample.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.llm.frames import settled

#: Vectors on which graph, partitions and classifier are fitted.
SAMPLE = 8192
PARTITIONS = 32
#: Rows of a partition that one task compares at a time.
BLOCK = 8192
#: About as many queries are compared with them at a time.
QUERY_BLOCK = 32768


def _neighbours(unit: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest rows of each row, nearest first, itself excluded."""
    found = []
    for at in range(0, len(unit), 1024):
        near = unit[at : at + 1024] @ unit.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        few = np.argpartition(-near, k, axis=1)[:, :k]
        found.append(np.take_along_axis(few, np.argsort(-np.take_along_axis(near, few, 1), axis=1), 1))
    return np.concatenate(found)


def partition_graph(unit: np.ndarray, near: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Parts of nearly equal size that keep neighbours together.

    Starts with halves along the direction of most spread, halved again and
    again; then vectors move to where most of their neighbours are, the surest
    first, as long as there is room.
    """
    owner = np.zeros(len(unit), int)
    cells = [np.arange(len(unit))]
    while len(cells) < parts:
        cells.sort(key=len)
        cell = cells.pop()
        spread = unit[cell] - unit[cell].mean(0)
        side = np.argsort(spread @ np.linalg.eigh(spread.T @ spread)[1][:, -1], kind="stable")
        cells += [cell[side[: len(cell) // 2]], cell[side[len(cell) // 2 :]]]
    for i, cell in enumerate(cells):
        owner[cell] = i
    room = int(np.ceil(len(unit) / parts * 1.05))
    for _ in range(rounds):
        votes = np.zeros((len(unit), parts))
        np.add.at(votes, (np.arange(len(unit))[:, None], owner[near]), 1)
        best, size = votes.argmax(1), np.bincount(owner, minlength=parts)
        gain = votes.max(1) - votes[np.arange(len(unit)), owner]
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if size[best[i]] < room:
                size[owner[i]] -= 1
                size[best[i]] += 1
                owner[i] = best[i]
    return owner


@dataclass
class Router:
    """The classifier (``weights``: one column per part, last row the bias) and how many parts a query visits."""

    weights: np.ndarray
    visits: int

    @classmethod
    def fit(cls, vectors: np.ndarray, parts: int = PARTITIONS, recall: float = 0.96, k: int = 10, steps: int = 300) -> Router:
        unit = _unit(vectors)
        parts = max(1, min(parts, len(unit) // 32))
        if parts == 1:
            return cls(np.zeros((vectors.shape[1] + 1, 1)), 1)
        near = _neighbours(unit, k)
        owner = partition_graph(unit, near, parts)
        rows = np.column_stack([unit, np.ones(len(unit))])
        goal = np.zeros((len(unit), parts))
        goal[np.arange(len(unit)), owner] = 1
        weights, first, second = (np.zeros((rows.shape[1], parts)) for _ in range(3))
        for step in range(1, steps + 1):  # Adam over the whole sample
            odds = np.exp((z := rows @ weights) - z.max(1, keepdims=True))
            slope = rows.T @ (odds / odds.sum(1, keepdims=True) - goal) / len(rows)
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            weights -= 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        order = np.argsort(-(rows @ weights), axis=1)
        # In which place of a row's list its neighbours' parts stand.
        place = np.argsort(order, axis=1)[np.arange(len(unit))[:, None], order[near[:, :5], 0]]
        return cls(weights, int(np.quantile(place, recall)) + 1)

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """The parts of each vector, most probable first."""
        return np.argsort(-(_unit(vectors) @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")

    def visited(self, vectors: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """The parts that each query visits: ``visits`` of them, and more until they hold ``least`` rows."""
        order = self.order(vectors)
        needed = (np.cumsum(sizes[order], axis=1) < least).sum(1) + 1
        return [parts[:n] for parts, n in zip(order.astype(np.int32), np.maximum(needed, self.visits))]


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; first scaled, so that no square leaves the range of numbers."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows with the largest cosine for each query, ties to the smaller id, its own id excluded."""
    order = np.argsort(ids, kind="stable")
    ids, rows, queries, out = ids[order], _unit(rows[order]), _unit(queries), []
    for at in range(0, len(queries), 256):
        # Rounded, since a product may add up equal vectors in different orders.
        near = np.round(queries[at : at + 256] @ rows.T, 12)
        near[query_ids[at : at + 256, None] == ids] = -np.inf
        least = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        for i, scores in enumerate(near):
            some = np.flatnonzero((scores >= least[i]) & (scores > -np.inf))
            some = some[np.argsort(-scores[some], kind="stable")[:k]]
            exact = np.clip((queries[at + i] * rows[some]).sum(1), -1, 1)
            out.append((np.full(len(some), query_ids[at + i]), ids[some], exact))
    columns = map(np.concatenate, zip(*out)) if out else ([], [], [])
    return pd.DataFrame(dict(zip(("query_id", "found_id", "score"), columns)))


def nearest_neighbours(
    queries: DataFrame, rows: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
    sample: int = SAMPLE, partitions: int = PARTITIONS,
) -> DataFrame:
    """(``query_id``, ``rank`` from 1, ``vec_id``, ``score``): the ``k`` nearest rows found for each query.

    Vectors that are null, zero, or hold a null or a number that is not finite
    take no part, nor do rows without an id or vectors of another length than
    most. Rows that repeat an id count once. Ids are integers.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector)
        fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        return (
            df.where(F.col(vec_id).isNotNull() & F.forall(v, fine) & F.exists(v, lambda x: x != 0))
            .select(F.col(vec_id).cast("long").alias("id"), v.cast("array<double>").alias("vector"))
        )

    rows = usable(rows)
    some = rows.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    if not len(some):
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = int(some.vector.map(len).mode()[0])
    router = Router.fit(np.stack([v for v in some.vector if len(v) == width]), partitions)

    @F.pandas_udf("array<int>")
    def home(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(router.order(np.stack(vectors))[:, :1].astype(np.int32)))

    def placed(df: DataFrame, parts: Callable[[Column], Column]) -> DataFrame:
        df = df.where(F.size("vector") == width).groupBy("id").agg(F.min("vector").alias("vector"))
        return df.withColumn("part", F.explode(parts(F.col("vector"))))

    indexed = settled(placed(rows, home))
    counts = indexed.groupBy("part").agg(F.count("*").alias("n"))  # one row per part
    held = np.zeros(router.weights.shape[1], np.int64)
    for part, n in counts.collect():
        held[part] = n

    @F.pandas_udf("array<int>")
    def visited(vectors: pd.Series) -> pd.Series:
        return pd.Series(router.visited(np.stack(vectors), held, k + 1))  # a query may find itself

    sizes = counts.select("part", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    # No part is visited by more than all queries, so these blocks are small enough in every part.
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    blocked = (
        indexed.join(F.broadcast(sizes), "part")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    )
    asked = (
        placed(usable(queries), visited).join(F.broadcast(sizes), "part")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
    )

    def compare(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(there):
            return pd.DataFrame({"query_id": [], "found_id": [], "score": []})
        return nearest_in_block(asking.id.to_numpy(), np.stack(asking.vector), there.id.to_numpy(), np.stack(there.vector), k)

    group = ["part", "block", "query_block"]
    found = (
        asked.select(*group, "id", "vector").groupBy(group).cogroup(blocked.select(*group, "id", "vector").groupBy(group))
        .applyInPandas(compare, "query_id long, found_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("found_id").alias("vec_id"), "score")
    )
