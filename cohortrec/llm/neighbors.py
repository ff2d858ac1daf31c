"""Approximate nearest neighbours by largest inner product.

A forest of random-projection trees cuts the space into cells. A query walks all
trees through one priority queue, nearest cell first, until the cells it has seen
hold enough rows, and those of one tree more than are asked for; the rows of those cells are then ranked by their exact inner
product. Vectors get one more component that makes their norms equal, so that the
nearest direction is also the largest product.

The trees are fitted on at most ``SAMPLE_ROWS`` rows; every row is indexed. Of
equal vectors only the smallest ids can be among the nearest, so at most that many
copies enter a cell. Large cells and query sets are compared in blocks.

Defined cases: vectors that are null or zero, hold null or non-finite components,
or have another length than most take no part, neither as query nor as candidate;
a row is no neighbour of its own id; ties go to the smaller id; a repeated id counts
once; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrec.plans.workspace import write_run_table

SAMPLE_ROWS = 20_000
TREES = 4
CELLS = 64
#: Rows in the cells a query visits, over all trees, per indexed row. Vectors without
#: any clusters need this much for nine of ten true neighbours; clustered ones less.
VISIT_SHARE = 1.5
BLOCK_ROWS = 50_000


class Forest:
    """Trees as (normal, offset, left, right) nodes; a leaf is its cell's number."""

    def __init__(self, sample: np.ndarray, radius: float, trees: int, cells: int, seed: int):
        self.radius, self.sizes, self.tree_of = radius, [], []
        points, rng = self.lift(sample), np.random.default_rng(seed)
        self.most = max(1, len(points) // cells)
        self.trees = []
        for tree in range(trees if len(points) else 0):
            self.trees.append(self._split(points, rng))
            self.tree_of += [tree] * (len(self.sizes) - len(self.tree_of))

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.radius**2 - np.einsum("ij,ij->i", vectors, vectors)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    def _split(self, points: np.ndarray, rng: np.random.Generator):
        if len(points) > self.most:
            for _ in range(5):
                a, b = points[rng.choice(len(points), 2, replace=False)]
                normal, offset = a - b, (a - b) @ (a + b) / 2
                right = points @ normal > offset
                if 0.05 < right.mean() < 0.95:
                    length = np.linalg.norm(normal)
                    return (normal / length, offset / length,
                            self._split(points[~right], rng), self._split(points[right], rng))
        self.sizes.append(len(points))
        return len(self.sizes) - 1

    def cells_of(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(cell, rows in it); each row is in one cell of every tree."""
        points = self.lift(vectors)
        todo = [(tree, np.arange(len(points))) for tree in self.trees]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                yield node, rows
            else:
                right = points[rows] @ node[0] > node[1]
                todo += [(node[2], rows[~right]), (node[3], rows[right])]

    def nearest_cells(self, query: np.ndarray, visit_share: float, n: int) -> list[int]:
        """Cells to search for ``n`` neighbours; a tree's cells share no rows, so more
        than ``n`` rows in one tree are the query and ``n`` others."""
        point = np.append(query * (self.radius / np.linalg.norm(query)), 0.0)
        enough = visit_share * sum(self.sizes) / max(1, len(self.trees))
        queue = [(-math.inf, i, tree) for i, tree in enumerate(self.trees)]
        found, rows, pushed, of_tree = [], 0, len(queue), [0] * len(self.trees)
        while queue and (rows < enough or max(of_tree) <= n):
            off, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                found.append(node)
                rows += self.sizes[node]
                of_tree[self.tree_of[node]] += self.sizes[node]
                continue
            side = float(point @ node[0] - node[1])
            heapq.heappush(queue, (max(off, side), pushed, node[2]))
            heapq.heappush(queue, (max(off, -side), pushed + 1, node[3]))
            pushed += 2
        return found


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) rows that can be compared."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.where(F.size("vector") == F.lit(usual))


def fit_forest(rows: DataFrame, trees: int = TREES, cells: int = CELLS, seed: int = 0) -> Forest:
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    radius = math.sqrt(rows.agg(F.max(squares)).first()[0] or 0.0)
    sample = rows.dropDuplicates(["vec_id"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow().to_pandas()
    points = _matrix(sample["vector"]) if len(sample) else np.empty((0, 0))
    return Forest(points, radius, trees, cells, seed)


def nearest_neighbors(
    vectors: DataFrame, is_query, n: int = 20, visit_share: float = VISIT_SHARE,
) -> DataFrame:
    """The ``n`` nearest rows found for every row that ``is_query`` (a condition on
    ``vec_id``) selects: query_id, rank, vec_id, score."""
    usable = write_run_table(usable_vectors(vectors), "vectors")
    forest = usable.sparkSession.sparkContext.broadcast(fit_forest(usable))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    candidates = usable.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= n + 1)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                for cell, rows in forest.value.cells_of(_matrix(batch["vector"])):
                    yield batch.iloc[rows].assign(cell=cell)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = [forest.value.nearest_cells(v, visit_share, n) for v in batch["vector"]]
            yield batch.assign(cell=cells).explode("cell").dropna().astype({"cell": "int64"})

    schema = "vec_id long, vector array<double>, cell long"
    indexed = write_run_table(
        candidates.select("vec_id", "vector").mapInPandas(index, schema), "vector-cells")
    largest = indexed.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    queries = usable.where(is_query)
    row_blocks = math.ceil(largest / BLOCK_ROWS) or 1
    query_blocks = math.ceil(queries.count() / BLOCK_ROWS) or 1

    def blocks(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in one block of its own kind, against every block of the other."""
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    def rank(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            ids, points = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
            order = np.argsort(ids)
            ids, points = ids[order], points[order]
            for start in range(0, len(asked), 256):
                part = asked.iloc[start : start + 256]
                asked_points = _matrix(part["vector"])
                rough = asked_points @ points.T
                for query_id, query, near in zip(part["vec_id"], asked_points, rough):
                    # The matrix product may round equal vectors differently, so it only
                    # preselects; each score is then summed up in the same way everywhere.
                    own = ids == query_id
                    near[own] = -math.inf
                    least = np.partition(near, -n)[-n] if len(near) > n else -math.inf
                    at = np.flatnonzero((near >= least - 1e-9 * (1 + abs(least))) & ~own) if (
                        least > -math.inf) else np.flatnonzero(~own)
                    scores = (points[at] * query).sum(axis=1)
                    best = np.argsort(-scores, kind="stable")[:n]
                    found.append(pd.DataFrame({
                        "query_id": query_id, "vec_id": ids[at[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []})

    keys = ["cell", "rows", "queries"]
    scored = (
        blocks(indexed, "rows", row_blocks, "queries", query_blocks).groupBy(*keys)
        .cogroup(blocks(queries.mapInPandas(visit, schema), "queries", query_blocks, "rows", row_blocks)
                 .groupBy(*keys))
        .applyInPandas(rank, "query_id long, vec_id long, score double")
    )
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= n)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbors(
        spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
