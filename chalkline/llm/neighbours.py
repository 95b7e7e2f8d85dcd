"""Approximate nearest neighbour search by Euclidean distance, using multi-probe LSH.

Buckets are sharded by key. Each row is replicated to the shards of its buckets, and each query to the shards
of its probes. There the candidates from all tables are merged and ranked by exact distance, and each task
emits only the top k per query. Shards are split into tiles of bounded size, so a skewed bucket is searched in
full across many tasks.
"""

import math
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    lit,
    mode,
    row_number,
    size,
    xxhash64,
)

from chalkline.checkpoints import checkpoint_df
from chalkline.llm.batches import to_list_array, list_sizes, concat_ranges, iter_slices
from chalkline.llm.frames import split_into_tiles
from chalkline.llm.multiprobe import HashTables

TILE_VALUES = 1 << 20
_VECTORS_PER_SLICE = 256
_BUCKET_WIDTH_GROWTH = 1.15


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    *,
    target_recall: float = 0.98,
    tables: int = 4,
    hashes: int = 10,
    max_probes: int = 512,
    trial_rows: int = 128,
    tile_values: int = TILE_VALUES,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding the query itself.

    The result has ``query_id``, ``rank``, ``vec_id`` and ``distance``. Distances are exact, in double
    precision, and ties go to the smaller id. The slot width and the number of probes are the smallest that
    reach ``target_recall`` against brute force on a random sample of ``trial_rows`` rows. A query with fewer
    than ``k`` candidates falls back to brute force.

    Rows are dropped if their id is null, or their vector is null, all zeros, has a null or non-finite value,
    or differs from the most common dimension. For duplicate ids, the smallest vector is used.
    """
    valid_vectors = _select_valid_vectors(vectors, is_query, id_column, vector_column)
    queries = valid_vectors.filter("is_query")
    corpus = _limit_duplicate_vectors(valid_vectors, k)
    tuning_sample = checkpoint_df(
        valid_vectors.orderBy(xxhash64("id", lit(seed))).limit(trial_rows)
    )
    ground_truth = (
        _search_neighbours(tuning_sample, corpus, k, None, tile_values)
        .join(corpus.selectExpr("id AS vec_id", "vector AS neighbour"), "vec_id")
        .join(
            broadcast(tuning_sample.selectExpr("id AS query_id", "vector")), "query_id"
        )
        .toArrow()
    )
    index = (
        _tune_index(ground_truth, target_recall, tables, hashes, max_probes, seed)
        if len(ground_truth)
        else None
    )
    neighbours = checkpoint_df(
        _search_neighbours(queries, corpus, k, index, tile_values)
    )
    complete_query_ids = neighbours.filter(col("rank") == k).select("query_id")
    incomplete_queries = checkpoint_df(
        queries.join(complete_query_ids.toDF("id"), "id", "anti")
    )
    if incomplete_queries.isEmpty():
        return neighbours
    return neighbours.join(complete_query_ids, "query_id", "semi").union(
        _search_neighbours(incomplete_queries, corpus, k, None, tile_values)
    )


def find_exact_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    *,
    tile_values: int = TILE_VALUES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the exact result that ``find_nearest_neighbours`` approximates, using tiled brute force."""
    valid_vectors = _select_valid_vectors(vectors, is_query, id_column, vector_column)
    return _search_neighbours(
        valid_vectors.filter("is_query"),
        _limit_duplicate_vectors(valid_vectors, k),
        k,
        None,
        tile_values,
    )


def compute_recall(neighbours: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of the true neighbours that were found, or 1 if the ground truth is empty."""
    joined = ground_truth.join(
        neighbours.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.selectExpr("coalesce(try_divide(count(hit), count(*)), 1D)").first()[
        0
    ]


def _select_valid_vectors(
    vectors: DataFrame, is_query: Column, id_column: str, vector_column: str
) -> DataFrame:
    """Return the ``id``, ``vector``, ``size`` and ``is_query`` of the valid rows, deduplicated by id."""
    filtered = (
        vectors.select(col(id_column).cast("long"), col(vector_column), is_query)
        .toDF("id", "vector", "is_query")
        .filter(
            "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
        )
    )
    dimension = filtered.agg(mode(size("vector"), deterministic=True)).first()[0] or 0
    return checkpoint_df(
        filtered.filter(size("vector") == dimension)
        .groupBy("id")
        .agg(
            F.min("vector").alias("vector"),
            lit(dimension).alias("size"),
            bool_or("is_query").alias("is_query"),
        )
    )


def _limit_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector. They win all ties, so no other makes the top k."""
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    return checkpoint_df(
        df.withColumn("copy", duplicate_rank).filter(col("copy") <= k + 1).drop("copy")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _tune_index(
    ground_truth: pa.Table,
    target_recall: float,
    tables: int,
    hashes: int,
    max_probes: int,
    seed: int,
) -> HashTables:
    """Increase the slot width until ``target_recall`` is reached, then minimize the number of probes."""
    _, first_indices, query_indices = np.unique(
        ground_truth["query_id"].to_numpy(), return_index=True, return_inverse=True
    )
    queries = _to_matrix(ground_truth["vector"])[first_indices]
    neighbours = _to_matrix(ground_truth["neighbour"])
    distances = ground_truth["distance"].to_numpy()
    width = (
        np.median(distances[distances > 0]) / 2
        if distances.any()
        else np.abs(queries).mean()
    )
    index = HashTables.random(
        queries.shape[1], tables, hashes, float(width), max_probes, seed
    )
    while True:
        probed_buckets = index.probe_order(queries)[query_indices]
        neighbour_buckets = index.buckets(neighbours)
        is_hit = (probed_buckets[:, :, None] == neighbour_buckets[:, None]).any(axis=-1)
        meets_target = np.logical_or.accumulate(is_hit, axis=1).mean(axis=0) >= min(
            target_recall, 1
        )
        if meets_target.any():
            return replace(index, probes=max(tables, int(meets_target.argmax()) + 1))
        index = replace(index, width=index.width * _BUCKET_WIDTH_GROWTH)


def _search_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    index: HashTables | None,
    tile_values: int,
) -> DataFrame:
    """Return the ``k`` nearest rows that share a bucket with each query. Without an index, use brute force."""
    if index is None:
        columns = ("id", "size", "vector", "bigint(size) AS cell", "array(0L) AS keys")
        sharded_queries = queries.selectExpr(*columns)
        sharded_corpus = corpus.selectExpr(*columns)
    else:
        n_values = corpus.count() * len(index.directions) * len(index.shifts)
        n_shards = math.ceil(2 * n_values / tile_values)
        sharded_queries = _replicate_to_shards(queries, index.probe_order, n_shards)
        sharded_corpus = _replicate_to_shards(corpus, index.buckets, n_shards)

    def search_tile(tile: pa.Table) -> pa.Table:
        return _select_top_k(
            tile.filter(tile["is_seeker"]), tile.filter(pc.invert(tile["is_seeker"])), k
        )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return (
        split_into_tiles(sharded_queries, sharded_corpus, tile_values)
        .groupBy("cell", "band", "part")
        .applyInArrow(search_tile, "query_id long, vec_id long, distance double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("distance").alias("distance"))
        .select("query_id", rank.alias("rank"), "vec_id", "distance")
        .filter(col("rank") <= k)
    )


def _replicate_to_shards(
    df: DataFrame, key_func: Callable[[np.ndarray], np.ndarray], n_shards: int
) -> DataFrame:
    """Replicate each row to every shard (``cell``) that contains any of its bucket ``keys``."""

    def assign_shards(batches):
        for batch in batches:
            for row_slice in iter_slices(
                np.ones(len(batch), np.int64), _VECTORS_PER_SLICE
            ):
                keys = key_func(_to_matrix(batch["vector"][row_slice]))
                row_shard_ids = (
                    np.arange(len(keys))[:, None] * n_shards + (keys >> 16) % n_shards
                ).ravel()
                unique_ids, counts = np.unique(row_shard_ids, return_counts=True)
                key_lists = to_list_array(
                    keys.ravel()[np.argsort(row_shard_ids, kind="stable")], counts
                )
                replicated = batch[row_slice].take(unique_ids // n_shards)
                sharded = replicated.append_column(
                    "cell", pa.array(unique_ids % n_shards)
                )
                yield sharded.append_column("keys", key_lists)

    df = df.select("id", "size", "vector")
    return df.mapInArrow(
        assign_shards, f"{df.schema.toDDL()}, cell long, keys array<long>"
    )


def _select_top_k(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """Merge the candidates from each query's buckets, and keep the ``k`` nearest."""
    corpus = corpus.sort_by("id")
    ids = corpus["id"].to_numpy()
    results = [(ids[:0], ids[:0], np.empty(0))]
    if len(queries) and len(corpus):
        vectors, keys = (
            _to_matrix(corpus["vector"]),
            pc.list_flatten(corpus["keys"]).to_numpy(),
        )
        key_order = np.argsort(keys)
        keys, row_indices = (
            keys[key_order],
            np.repeat(np.arange(len(corpus)), list_sizes(corpus["keys"]))[key_order],
        )
        for query_id, vector, probes in zip(
            queries["id"].to_numpy(),
            _to_matrix(queries["vector"]),
            queries["keys"],
            strict=True,
        ):
            starts, ends = (
                np.searchsorted(keys, probes.values.to_numpy(), side)
                for side in ("left", "right")
            )
            candidates = np.flatnonzero(
                np.bincount(row_indices[concat_ranges(starts, ends - starts)])
            )
            candidates = candidates[ids[candidates] != query_id]
            distances = np.sqrt(np.square(vectors[candidates] - vector).sum(axis=1))
            top_indices = np.argsort(distances, kind="stable")[:k]
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    ids[candidates[top_indices]],
                    distances[top_indices],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["query_id", "vec_id", "distance"],
    )
