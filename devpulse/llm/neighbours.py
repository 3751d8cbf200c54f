"""Nearest neighbours by inner product, from a forest of random-projection trees.

The trees are fitted on a bounded sample; every vector is put in one leaf of each tree. A
query opens the leaves of all trees from one priority queue, nearest splits first, and is
compared exactly with all vectors in them. Leaves are joined in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.staging import staged


@dataclass(frozen=True)
class Forest:
    """``sample`` vectors fit ``trees`` of 2**depth leaves; a query opens ``leaves`` of them all."""

    trees: int = 2
    depth: int = 6
    leaves: int = 64
    sample: int = 8192
    block: int = 16_384


def fit(sample: np.ndarray, options: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Directions and thresholds of each tree's inner nodes; node i has children 2i+1 and 2i+2."""
    random = np.random.default_rng(9)
    inner = (1 << options.depth) - 1
    directions = random.standard_normal((options.trees, inner, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    thresholds = np.zeros((options.trees, inner))
    for tree in range(options.trees):
        members = {0: np.arange(len(sample))}
        for node in range(inner):
            rows = members.pop(node)
            side = sample[rows] @ directions[tree, node]
            thresholds[tree, node] = np.median(side) if len(rows) else 0
            members[2 * node + 1], members[2 * node + 2] = rows[side < thresholds[tree, node]], rows[side >= thresholds[tree, node]]
    return directions, thresholds


def opened(margins: np.ndarray, options: Forest) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs that one query opens; ``margins`` are its distances from all splits."""
    inner = margins.shape[1]
    queue, found = [(0.0, tree, 0) for tree in range(len(margins))], []
    while queue and len(found) < options.leaves:
        cost, tree, node = heapq.heappop(queue)
        while node < inner:
            margin = margins[tree, node]
            near = 2 * node + (2 if margin >= 0 else 1)
            heapq.heappush(queue, (max(cost, abs(margin)), tree, 4 * node + 3 - near))
            node = near
        found.append((tree, node - inner))
    return found


def matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, options: Forest = Forest()) -> DataFrame:
    """query_id, rank from 1, vec_id and score: the ``k`` largest inner products that were found.

    Both inputs have vec_id and embedding. Rows with a null id, and vectors that are null,
    empty, zero or have null or non-finite components, take no part, nor does a query's own
    id. Equal scores are ranked by vec_id. An id's repeated rows count once, with its best score.
    All vectors need one length. Opening all leaves makes the search exact.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return df.where(F.col("vec_id").isNotNull()).select("vec_id", v.alias("v")).where(finite)

    rows, asked = usable(vectors), usable(queries)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(options.sample).collect()
    spark = vectors.sparkSession
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ids, points = np.array([r["vec_id"] for r in sample]), np.array([r["v"] for r in sample])
    shared = spark.sparkContext.broadcast((ids, points, *fit(points, options)))
    leaves = 1 << options.depth

    def table(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, directions, thresholds = shared.value
        for batch in batches:
            v = table(batch)
            data = pa.array([x.tobytes() for x in v], pa.binary())
            for tree in range(options.trees):
                above, node = v @ directions[tree].T >= thresholds[tree], np.zeros(len(v), np.int64)
                for _ in range(options.depth):
                    node = 2 * node + 1 + above[np.arange(len(v)), node]
                leaf = pa.array((tree * leaves + node - leaves + 1).astype(np.int32))
                yield pa.RecordBatch.from_arrays([leaf, batch.column("vec_id"), data], ["leaf", "vec_id", "v"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points, directions, thresholds = shared.value
        for big in batches:
            for batch in (big.slice(i, 1024) for i in range(0, big.num_rows, 1024)):
                v, own = table(batch), batch.column("vec_id").to_numpy()
                # The k-th best of the sample: no better neighbour can score less.
                scores = np.where(np.equal.outer(own, ids), -np.inf, v @ points.T)
                different = len(np.unique(ids)) == len(ids) and len(ids) > k
                least = np.partition(scores, -k, axis=1)[:, -k] - 1e-9 if different else np.full(len(v), -np.inf)
                margins = np.einsum("qd,tnd->qtn", v, directions, optimize=True) - thresholds
                found = [opened(m, options) for m in margins]
                at = np.repeat(np.arange(len(v)), [len(f) for f in found])
                leaf = pa.array([tree * leaves + leaf for f in found for tree, leaf in f], pa.int32())
                data = pa.array([x.tobytes() for x in v], pa.binary())
                at = pa.array(at)
                yield pa.RecordBatch.from_arrays(
                    [leaf, batch.column("vec_id").take(at), data.take(at), pa.array(least).take(at)], ["leaf", "query_id", "q", "least"]
                )

    def familiar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of the sample, so that each query has ``k`` rows however few its leaves hold."""
        ids, points, _, _ = shared.value
        ids, first = np.unique(ids, return_index=True)
        for big in batches:
            for batch in (big.slice(i, 1024) for i in range(0, big.num_rows, 1024)):
                scores, own = table(batch) @ points[first].T, batch.column("vec_id").to_numpy()
                scores[np.equal.outer(own, ids)] = -np.inf
                at = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                scores = np.einsum("qkd,qd->qk", points[first][at], table(batch))
                some = (ids[at] != own[:, None]).ravel()
                found = [np.repeat(own, at.shape[1])[some], ids[at].ravel()[some], scores.ravel()[some]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    placed = staged(rows.mapInArrow(place, "leaf int, vec_id long, v binary"), "leaves")
    probes = staged(asked.mapInArrow(ask, "leaf int, query_id long, q binary, least double"), "opened-leaves")

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("leaf").agg(F.ceil(F.count("*") / options.block).cast("int").alias(name))

    # At most trees * 2**depth rows.
    sizes = F.broadcast(blocks(placed, "_rows").join(blocks(probes, "_queries"), "leaf"))

    def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        mine, theirs = F.pmod(F.xxhash64(key), F.col(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return df.join(sizes, "leaf").withColumn(f"{own}_at", mine).withColumn(f"{other}_at", theirs).drop("_rows", "_queries")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            ids, first = np.unique(left.column("vec_id").to_numpy(), return_index=True)
            v, own = matrix(left.column("v"))[first], right.column("query_id").to_numpy()
            least, q = right.column("least").to_numpy(), matrix(right.column("q"))
            for a in range(0, len(q), 512):
                scores = q[a : a + 512] @ v.T
                scores[np.equal.outer(own[a : a + 512], ids)] = -np.inf
                for i, s in enumerate(scores):
                    good = np.flatnonzero((s >= least[a + i]) & (s > -np.inf))
                    good = good[np.lexsort((ids[good], -s[good]))[:k]]
                    out["query_id"].append(np.full(len(good), own[a + i]))
                    out["vec_id"].append(ids[good])
                    out["score"].append(np.einsum("nd,d->n", v[good], q[a + i]))
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({c: pa.array(np.concatenate(x) if x else [], kinds[c]) for c, x in out.items()})

    keys = ["leaf", "_rows_at", "_queries_at"]
    left, right = dealt(placed, "vec_id", "_rows", "_queries"), dealt(probes, "query_id", "_queries", "_rows")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    found = found.unionByName(asked.mapInArrow(familiar, found.schema))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
