"""Exact top-k search by inner product as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Candidates are augmented with an extra coordinate that gives them all the same norm, and queries are scaled to that
norm. A higher inner product then means a smaller distance, so the triangle inequality can prune the candidates for
each group of queries. Distances are only used for routing; scores are exact integers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.arrays import lengths_to_offsets
from tallyflow.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    store,
    materialize_result,
)

MAX_PIVOTS = 512

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
# Well above the rounding error of a distance on the unit sphere, so ties are never pruned.
_DISTANCE_TOLERANCE = 1e-5
_SCORES_PER_BATCH = 1 << 21
_EXCLUDED_SCORE = np.iinfo(np.int64).min


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_task: int = 2_000,
    task_components: int = 1 << 20,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the smaller id, and
    the candidate with the query's own id is excluded. Shorter vectors are zero-padded. Rows are dropped if their id,
    vector or any component is null, or if the squared norm overflows 64 bits. Duplicate ids keep the
    lexicographically smallest vector. Each task gets about `queries_per_task` queries and `task_components`
    candidate vector components, even when many vectors are identical.
    """
    spark = queries.sparkSession

    def search() -> DataFrame:
        query_df = _prepare_vectors(queries)
        candidate_df = _prepare_vectors(candidates)
        query_count, query_width = query_df.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        count, width, max_sq_norm = candidate_df.agg(
            F.count("*"), F.max(F.size("vector")), F.max("square")
        ).first()
        if not count or not query_count:
            return spark.createDataFrame([], _RESULT_SCHEMA)
        sphere = _SphereProjection(
            max(width, query_width), math.sqrt(max_sq_norm) or 1.0
        )
        sample = (
            candidate_df.orderBy(F.xxhash64("vec_id"))
            .limit(min(math.isqrt(count), MAX_PIVOTS))
            .toArrow()
        )
        pivots = np.unique(
            sphere.points(sample["vector"].combine_chunks(), as_queries=False), axis=0
        )
        query_df = _assign_cells(query_df, sphere, pivots, True)
        candidate_df = _assign_cells(candidate_df, sphere, pivots, False)

        rows_per_task = queries_per_task, task_components // (sphere.width + 1) + 1
        query_routes, candidate_routes = _plan_routes(
            pivots, query_df, candidate_df, k + 1, *rows_per_task
        )
        tiles = _sent(query_df, query_routes, True).unionByName(
            _sent(candidate_df, candidate_routes, False)
        )
        local_top_k = map_groups(
            tiles,
            ["group", "query_slice", "candidate_slice"],
            partial(_top_k_in_tile, sphere.width, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return local_top_k.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    return materialize_result(spark, search)


@dataclass(frozen=True)
class _SphereProjection:
    """Projects vectors of up to `width` components onto the unit sphere, where nearer means a higher inner product."""

    width: int
    longest: float

    def points(self, vectors: pa.ListArray, as_queries: bool) -> np.ndarray:
        matrix = _to_matrix(vectors, self.width).astype(float)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        if as_queries:
            return np.hstack([matrix / np.maximum(norms, 1), np.zeros_like(norms)])
        return np.hstack(
            [
                matrix / self.longest,
                np.sqrt(np.maximum(1 - (norms / self.longest) ** 2, 0)),
            ]
        )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.filter(F.col("vec_id").isNotNull() & (sq_norm < 9.2e18))
    return store(
        valid_df.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("square", sq_norm)
    )


def _assign_cells(
    rows: DataFrame, sphere: _SphereProjection, pivots: np.ndarray, as_queries: bool
) -> DataFrame:
    """Assign each row to the Voronoi `cell` of its nearest pivot and add the `distance` to that pivot."""

    def assign_batch(batch: pa.RecordBatch) -> Columns:
        distances = _pairwise_distances(
            sphere.points(batch["vector"], as_queries), pivots
        )
        return [
            batch["vec_id"],
            batch["vector"],
            distances.argmin(axis=1),
            distances.min(axis=1),
        ]

    schema = "vec_id bigint, vector array<bigint>, cell bigint, distance double"
    return store(map_partitions(rows, partial(map, assign_batch), schema))


def _compute_cell_stats(
    rows: DataFrame, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's row count and radius (the maximum distance to its pivot)."""
    counts = np.zeros(num_cells, np.int64)
    radii = np.zeros(num_cells)
    for cell, count, radius in (
        rows.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _plan_routes(
    pivots: np.ndarray,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_rows: int,
    candidate_rows: int,
) -> tuple[list[tuple], list[tuple]]:
    """Return query and candidate routes as (cell, group, minimum distance, query slices, candidate slices) tuples."""
    pivot_distances = _pairwise_distances(pivots, pivots)
    query_counts, query_radii = _compute_cell_stats(queries, len(pivots))
    counts, radii = _compute_cell_stats(candidates, len(pivots))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        candidates.select("cell", "distance", rank.alias("place"))
        .filter(F.col("place") <= k)
        .toArrow()
    )

    # `knn_bounds` is an upper bound on the distance from any query in a cell to its k-th nearest neighbor.
    upper_bounds = (
        pivot_distances[:, nearest["cell"].to_numpy()] + nearest["distance"].to_numpy()
    )
    knn_bounds = (
        query_radii + np.sort(upper_bounds, axis=1)[:, min(k, len(nearest)) - 1]
    )
    lower_bounds = (
        pivot_distances - (query_radii + knn_bounds + _DISTANCE_TOLERANCE)[:, None]
    )

    cell_order = _nearest_neighbor_order(pivot_distances, np.flatnonzero(query_counts))
    groups = lengths_to_offsets(query_counts[cell_order])[:-1] // query_rows
    query_routes, candidate_routes = [], []
    for group in np.unique(groups).tolist():
        cells = cell_order[groups == group]
        min_distances = lower_bounds[cells].min(axis=0)
        needed = np.flatnonzero((radii >= min_distances) & (counts > 0))
        slices = math.ceil(query_counts[cells].sum() / query_rows / 2), math.ceil(
            counts[needed].sum() / candidate_rows
        )
        query_routes += [(cell, group, 0.0, *slices) for cell in cells.tolist()]
        candidate_routes += [
            (cell, group, float(min_distances[cell]), *slices)
            for cell in needed.tolist()
        ]
    return query_routes, candidate_routes


def _nearest_neighbor_order(
    pivot_distances: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Order cells greedily so that each is followed by its nearest unvisited neighbor."""
    order, unvisited = [cells[0]], list(cells[1:])
    while unvisited:
        order.append(unvisited.pop(pivot_distances[order[-1], unvisited].argmin()))
    return np.array(order)


def _sent(rows: DataFrame, routes: list[tuple], is_query: bool) -> DataFrame:
    """Route rows to groups, hashing each to a slice of its own side and replicating it per slice of the other side."""
    side, other_side = ("query", "candidate") if is_query else ("candidate", "query")
    schema = "cell bigint, group bigint, least double, query_slices int, candidate_slices int"
    routed_df = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(routes, schema)), "cell"
    )
    return routed_df.filter(F.col("distance") >= F.col("least")).select(
        "group",
        F.pmod(F.hash("vec_id"), F.col(f"{side}_slices")).alias(f"{side}_slice"),
        F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)).alias(
            f"{other_side}_slice"
        ),
        F.lit(is_query).alias("is_query"),
        "vec_id",
        "vector",
    )


def _top_k_in_tile(width: int, k: int, tile: pa.Table) -> Columns:
    """Return the top `k` candidates for each query within a single tile."""
    tile = tile.sort_by("vec_id")
    is_query = tile["is_query"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    if is_query.all() or not is_query.any():
        return [[], [], []]
    vectors = _to_matrix(tile["vector"].combine_chunks(), width)
    if width * float(np.abs(vectors).max(initial=0)) ** 2 < 2**53:
        # These sums are exact in float64, and NumPy only has fast matrix multiplication for floats.
        vectors = vectors.astype(float)
    query_ids = ids[is_query]
    queries = vectors[is_query]
    candidate_ids = ids[~is_query]
    candidates = vectors[~is_query]
    k = min(k, len(candidates))
    batch_size = _SCORES_PER_BATCH // len(candidates) + 1
    results = []
    for start in range(0, len(queries), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        scores = (queries[start : start + batch_size] @ candidates.T).astype(np.int64)
        scores[batch_ids[:, None] == candidate_ids] = _EXCLUDED_SCORE
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        is_higher = scores > kth_score
        is_tied = scores == kth_score
        is_tied &= is_tied.cumsum(axis=1, dtype=np.int32) <= k - is_higher.sum(
            axis=1, keepdims=True
        )
        rows, columns = np.nonzero((is_higher | is_tied) & (scores != _EXCLUDED_SCORE))
        results.append((batch_ids[rows], candidate_ids[columns], scores[rows, columns]))
    return [np.concatenate(column) for column in zip(*results)]
