"""Exact nearest-neighbour search by inner product, using a block matrix join on int8 codes.

Queries and candidates are packed into tiles and quantised once. Multiplying two tiles of codes
estimates every score, and the quantisation errors bound the error of each estimate. Only pairs
whose upper bound could reach a query's top ``k`` are rescored from the original vectors and pushed
to that query's heap. The bounds always hold, so pruning never drops a true neighbour.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchload.llm.tasks import Columns, map_batches
from batchload.llm.vectors import inner_products, to_matrix, prepare_vectors
from batchload.storage import checkpoint, attach_observation

# Number of queries scored against a tile at once. Limits the size of the estimate matrices.
_ROWS_PER_CHUNK = 256
# Up to this many dimensions, inner products of codes are integers that float32 represents exactly.
_MAX_FLOAT32_DIMENSIONS = 2**24 // 127**2
_ROUNDING_TOLERANCE = 1e-12


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 20, tile_rows: int = 4096
) -> DataFrame:
    """Return the ``k`` nearest candidates for each query.

    The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the
    inner product in double precision, and ties go to the smaller id. Self-matches are excluded, and
    a query gets fewer than ``k`` results if there are too few candidates. Invalid vectors (see
    ``vectors``) are ignored, duplicate ids count once, and an empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_tiles, n_query_tiles = _build_tiles(queries, tile_rows)
    candidate_tiles, n_candidate_tiles = _build_tiles(candidates, tile_rows)
    # Each task keeps the heaps for one query tile and streams through one shard of the candidates.
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = min(n_candidate_tiles, -(-2 * parallelism // n_query_tiles))
    left = query_tiles.selectExpr(
        "dimensions",
        "content AS queries",
        f"explode(sequence(tile * {n_shards}, tile * {n_shards} + {n_shards - 1})) AS cell",
    )
    right = candidate_tiles.selectExpr(
        "dimensions",
        "content AS candidates",
        f"explode(sequence(tile % {n_shards}, {n_query_tiles * n_shards - 1}, {n_shards})) AS cell",
    )
    n_partitions = n_query_tiles * n_shards
    join_keys = ["cell", "dimensions"]
    tile_pairs = left.repartition(n_partitions, *join_keys).join(
        right.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for _, shard_rows in groupby(
            rows, lambda row: [row[name].as_py() for name in join_keys]
        ):
            top_k = None
            for row in shard_rows:
                top_k = top_k or _TopKHeaps(_Tile.unpack(row["queries"]), k)
                top_k.offer(_Tile.unpack(row["candidates"]))
            yield top_k.columns()

    schema = "query_id bigint, best array<struct<score double, id bigint>>"
    sorted_neighbours_sql = """
        array_sort(flatten(collect_list(best)), (a, b) ->
            CASE WHEN a.score > b.score THEN -1 WHEN a.score < b.score THEN 1
                 WHEN a.id < b.id THEN -1 WHEN a.id > b.id THEN 1 ELSE 0 END)
    """
    return (
        map_batches(tile_pairs, search_partition, schema)
        .groupBy("query_id")
        .agg(F.slice(F.expr(sorted_neighbours_sql), 1, k).alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "found"))
        .selectExpr(
            "query_id", "place + 1 AS rank", "found.id AS vec_id", "found.score"
        )
    )


def _build_tiles(df: DataFrame, tile_rows: int) -> tuple[DataFrame, int]:
    """Hash-partition valid vectors by id into quantised tiles. Return the tiles and tile count."""
    observed_df, observation = attach_observation(
        prepare_vectors(df).filter("vector IS NOT NULL")
    )
    valid_df = checkpoint(observed_df)
    n_tiles = observation.get["rows"] // tile_rows + 1
    tile_id = F.pmod(F.xxhash64("id"), F.lit(n_tiles))
    packed = valid_df.groupBy(
        F.size("vector").alias("dimensions"), tile_id.alias("tile")
    ).agg(F.collect_list(F.struct("id", "vector")).alias("rows"))

    def quantise_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            codes, scales, errors = zip(
                *(_quantise(rows.values) for rows in batch["rows"])
            )
            new_columns = {
                "codes": list(codes),
                "scales": list(scales),
                "errors": list(errors),
            }
            yield dict(zip(batch.column_names, batch.columns)) | new_columns

    schema = (
        packed.schema.toDDL()
        + ", codes binary, scales array<double>, errors array<double>"
    )
    tiles = map_batches(packed, quantise_tiles, schema)
    content = F.struct("rows", "codes", "scales", "errors")
    return tiles.select("dimensions", "tile", content.alias("content")), n_tiles


def _quantise(rows: pa.StructArray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the int8 codes, plus each vector's scale and the L2 norm of its quantisation error."""
    vectors = to_matrix(rows.field("vector"))
    scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(np.float64).tiny)
    scaled = vectors / scales[:, None]
    codes = np.rint(scaled)
    return (
        codes.astype(np.int8).tobytes(),
        scales,
        np.linalg.norm(scaled - codes, axis=1) * scales,
    )


@dataclass(frozen=True)
class _Tile:
    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    lengths: np.ndarray

    @classmethod
    def unpack(cls, content: pa.StructScalar) -> _Tile:
        rows = content["rows"].values
        vectors = to_matrix(rows.field("vector"))
        # BLAS only supports floats, so cast the codes to a float type that keeps products exact.
        dtype = (
            np.float32 if vectors.shape[1] <= _MAX_FLOAT32_DIMENSIONS else np.float64
        )
        codes = (
            np.frombuffer(content["codes"].as_py(), np.int8)
            .reshape(vectors.shape)
            .astype(dtype)
        )
        scales, errors = (
            content[name].values.to_numpy() for name in ("scales", "errors")
        )
        norms = np.sqrt(np.square(codes).sum(axis=1, dtype=np.float64)) * scales
        errors = errors + _ROUNDING_TOLERANCE * norms
        return cls(rows.field("id").to_numpy(), vectors, codes, scales, errors, norms)


class _TopKHeaps:
    """One min-heap per query in a tile, holding its top ``k`` candidates so far."""

    def __init__(self, queries: _Tile, k: int):
        self._queries, self._k = queries, k
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]

    def offer(self, tile: _Tile) -> None:
        for start in range(0, len(self._heaps), _ROWS_PER_CHUNK):
            query_idx, candidate_idx = np.nonzero(
                self._survivors(slice(start, start + _ROWS_PER_CHUNK), tile)
            )
            query_idx += start
            scores = inner_products(
                self._queries.vectors, query_idx, tile.vectors, candidate_idx
            )
            # Ties can leave many pairs unpruned, but only a query's top k can enter its heap.
            order = np.lexsort((tile.ids[candidate_idx], -scores, query_idx))
            order = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < self._k
            ]
            top_k_columns = (
                values[order].tolist()
                for values in (query_idx, scores, tile.ids[candidate_idx])
            )
            for heap_idx, score, vec_id in zip(*top_k_columns):
                heap = self._heaps[heap_idx]
                push = heapq.heappush if len(heap) < self._k else heapq.heappushpop
                push(heap, (score, -vec_id))

    def columns(self) -> Columns:
        top_k = [
            [(score, -negated_id) for score, negated_id in heap] for heap in self._heaps
        ]
        return {"query_id": self._queries.ids, "best": top_k}

    def _survivors(self, chunk: slice, tile: _Tile) -> np.ndarray:
        """Return a mask of the query-candidate pairs that cannot be pruned.

        A pair's upper bound must reach both the minimum score of a full heap and the k-th largest
        lower bound in the tile.
        """
        queries, k = self._queries, self._k
        estimates = (queries.codes[chunk] @ tile.codes.T) * np.outer(
            queries.scales[chunk], tile.scales
        )
        error_bounds = np.outer(queries.errors[chunk], tile.lengths + tile.errors)
        error_bounds += np.outer(queries.lengths[chunk], tile.errors)
        is_not_self = queries.ids[chunk, None] != tile.ids
        thresholds = np.array(
            [heap[0][0] if len(heap) == k else -np.inf for heap in self._heaps[chunk]]
        )
        if len(tile.ids) >= k and np.isinf(thresholds).any():
            lower_bounds = np.where(is_not_self, estimates - error_bounds, -np.inf)
            thresholds = np.fmax(
                thresholds, np.partition(lower_bounds, -k, axis=1)[:, -k]
            )
        return is_not_self & ~(estimates + error_bounds < thresholds[:, None])
