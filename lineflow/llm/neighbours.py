"""Exact nearest-neighbour search by inner product, using a block matrix join on 8-bit codes.

Every vector is quantised once. Query and candidate codes are hash-partitioned into blocks, and each
task compares a query block with a candidate block. Inner products of the codes estimate all scores,
and the quantisation errors bound the error of each estimate. A pair is shortlisted if its upper
bound reaches the query's k-th best lower bound, so no true neighbour is missed. Only then are the
float vectors shuffled: each query is sent to the blocks containing its shortlisted candidates,
these are rescored in double precision, and the per-block results are merged with a heap.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from math import ceil, inf
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lineflow.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    offsets_to_row_indices,
    sum_rows,
    to_binary_array,
)
from lineflow.llm.frames import (
    Materializer,
    broadcast_if_small,
    scratch_tables,
    expand_struct,
)
from lineflow.session import materialize, repartition_by_keys

# A query's shortlist for a block is stored as null if it exceeds this multiple of k.
SHORTLIST_THRESHOLD = 8

_TILE_CELLS = 1 << 19
_QUANTIZED_COLUMNS = ("id", "dimensions", "codes", "peak", "norm", "error")
_FLOATS = pa.list_(pa.float64())
_IDS = pa.list_(pa.int64())
_SHORTLIST_FIELDS = {
    "query_id": pa.int64(),
    "candidate_block": pa.int32(),
    "vec_ids": _IDS,
}
_SHORTLIST_SCHEMA = pa.schema(_SHORTLIST_FIELDS)
_BOUNDS_SCHEMA = pa.schema(
    {**_SHORTLIST_FIELDS, "uppers": _FLOATS, "top": pa.float64(), "lowers": _FLOATS}
)
_TOP_K_SCHEMA = pa.schema({"query_id": pa.int64(), "vec_ids": _IDS, "scores": _FLOATS})


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_values: int = 1 << 22
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact ``score``. Ties are broken by the
    smaller id, and a query never matches its own id. Each block holds about ``block_values``
    vector components.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Only vectors of the same dimension are compared. If either input is empty, so is the
    result.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour")
    with scratch_tables(queries.sparkSession, "neighbours") as store:
        queries, num_query_blocks = _assign_blocks(
            _filter_valid_vectors(queries), "query_block", block_values, store
        )
        candidates = _limit_duplicate_vectors(_filter_valid_vectors(candidates), k)
        candidates, num_candidate_blocks = _assign_blocks(
            candidates, "candidate_block", block_values, store
        )
        bounds = _compute_tile_bounds(
            queries, num_query_blocks, candidates, num_candidate_blocks, k
        )
        shortlists = store(
            _reduce_by_query(
                bounds,
                lambda rows: _prune_candidate_blocks(rows, k),
                _SHORTLIST_SCHEMA,
                "top",
            )
        )
        block_top_k = _exact_lists(shortlists, queries, candidates, k, block_values)
        return materialize(
            _reduce_by_query(
                block_top_k, lambda rows: _merge_top_k(rows, k), _TOP_K_SCHEMA
            )
            .selectExpr("query_id", "posexplode(arrays_zip(vec_ids, scores))")
            .selectExpr("query_id", "pos + 1", "col.vec_ids", "col.scores")
            .toDF("query_id", "rank", "vec_id", "score")
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    return (
        df.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
        .where(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _limit_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids of each distinct vector.

    Duplicates tie for every query, so only the first ``k`` other than the query itself can be
    returned. Spark applies this limit in each task before the shuffle, so heavily duplicated
    vectors do not cause skew.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        candidates.withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
        .drop("copy")
    )


def _assign_blocks(
    df: DataFrame, name: str, block_values: int, store: Materializer
) -> tuple[DataFrame, int]:
    """Return the quantised rows with their block id in column ``name``, and the block count."""
    quantise_udf = F.arrow_udf(
        _quantise, "codes binary, peak double, norm double, error double"
    )
    quantised = store(
        expand_struct(df, quantise_udf("vector")).withColumn(
            "dimensions", F.size("vector")
        )
    )
    num_blocks = ceil(
        (quantised.select(F.sum("dimensions")).first()[0] or 1) / block_values
    )
    return (
        quantised.withColumn(
            name, F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def _quantise(vectors: pa.Array) -> pa.Array:
    """Quantise each vector to int8 by scaling its largest absolute value to 127 and rounding.

    Returns the codes, that absolute value, and the norms of the codes and of the rounding error.
    """
    offsets = sizes_to_offsets(vectors.value_lengths().to_numpy())
    values = vectors.flatten().cast(pa.float64()).to_numpy()
    peaks = np.maximum.reduceat(np.abs(values), offsets[:-1])
    scaled = values / peaks[offsets_to_row_indices(offsets)] * 127
    codes = np.rint(scaled)
    norms, errors = (
        np.sqrt(sum_rows(part**2, offsets)) for part in (codes, scaled - codes)
    )
    # Pad the error bound to allow for floating-point rounding.
    fields = [
        to_binary_array(codes.astype(np.int8), offsets),
        peaks,
        norms,
        errors + 1e-9 * norms,
    ]
    return pa.StructArray.from_arrays(fields, ["codes", "peak", "norm", "error"])


def _compute_tile_bounds(
    queries: DataFrame,
    num_query_blocks: int,
    candidates: DataFrame,
    num_candidate_blocks: int,
    k: int,
) -> DataFrame:
    """Compute score bounds from the codes for every pair of query and candidate blocks."""
    group_keys = ["query_block", "candidate_block", "dimensions"]

    def replicate_and_group(df: DataFrame, name: str, blocks: int) -> GroupedData:
        replicated = df.withColumn(
            name, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        )
        return repartition_by_keys(replicated, *group_keys).groupBy(*group_keys)

    # Normalise by the largest peak so that the bounds cannot overflow.
    max_peak = candidates.select(F.max("peak")).first()[0] or 1.0
    scaled_candidates = candidates.select(
        "candidate_block", *_QUANTIZED_COLUMNS
    ).withColumn("peak", F.col("peak") / max_peak)
    return (
        replicate_and_group(
            queries.select("query_block", *_QUANTIZED_COLUMNS),
            "candidate_block",
            num_candidate_blocks,
        )
        .cogroup(
            replicate_and_group(scaled_candidates, "query_block", num_query_blocks)
        )
        .applyInArrow(
            lambda left, right: _to_arrow_table(
                _survivors(left, right, k), _BOUNDS_SCHEMA
            ),
            from_arrow_schema(_BOUNDS_SCHEMA),
        )
    )


def _survivors(queries: pa.Table, candidates: pa.Table, k: int) -> Iterator[tuple]:
    """Yield each query's shortlist for this block, along with its ``k`` best lower bounds."""
    if not len(queries) or not len(candidates):
        return
    block_id, dimensions = (
        candidates[name][0].as_py() for name in ("candidate_block", "dimensions")
    )
    # Inner products of codes are integers, so pick a float type that represents them exactly.
    dtype = np.float32 if dimensions * 127**2 < 2**24 else np.float64
    query_codes, candidate_codes = (
        from_binary_array(table["codes"], np.int8)[0]
        .reshape(-1, dimensions)
        .astype(dtype)
        for table in (queries, candidates)
    )
    query_ids, *query_norms = (
        queries[name].to_numpy() for name in ("id", "norm", "error")
    )
    ids, peaks, norms, errors = (
        candidates[name].to_numpy() for name in ("id", *_QUANTIZED_COLUMNS[3:])
    )
    # With codes a, b and rounding errors r, s: |(a + r)(b + s) - ab| <= |a||s| + |r|(|b| + |s|).
    query_norms = np.column_stack(query_norms)
    error_terms = np.stack([errors, norms + errors]) * peaks

    num_tiles = min(len(query_ids), ceil(len(query_ids) * len(ids) / _TILE_CELLS))
    for tile in np.array_split(np.arange(len(query_ids)), num_tiles):
        estimates = (query_codes[tile] @ candidate_codes.T) * peaks
        margins = query_norms[tile] @ error_terms
        for query_id, lowers, uppers in zip(
            query_ids[tile], estimates - margins, estimates + margins
        ):
            indices = _top_k_candidate_mask(lowers, uppers, k)
            indices = indices[ids[indices] != query_id]
            if len(indices):
                shortlist = (
                    (ids[indices], uppers[indices])
                    if len(indices) <= SHORTLIST_THRESHOLD * k
                    else (None, None)
                )
                top_lowers = np.sort(lowers[indices])[-k:].copy()
                yield query_id, block_id, *shortlist, uppers[indices].max(), top_lowers


def _top_k_candidate_mask(lowers: np.ndarray, uppers: np.ndarray, k: int) -> np.ndarray:
    """Return the indices that may rank in the top ``k + 1``; the extra one allows a self-match."""
    cutoff_index = max(len(lowers) - k - 1, 0)
    return np.flatnonzero(uppers >= np.partition(lowers, cutoff_index)[cutoff_index])


def _prune_candidate_blocks(blocks: Iterator[dict], k: int) -> Iterator[tuple]:
    """Prune one query's blocks and shortlists against its global k-th best lower bound.

    ``blocks`` must be sorted by ``top`` in descending order.
    """
    top_lowers, retained_blocks = [-inf] * k, []
    for block in blocks:
        if block["top"] < top_lowers[0]:
            break
        retained_blocks.append(block)
        for lower in block.pop("lowers"):
            heapq.heappushpop(top_lowers, lower)
    for block in retained_blocks:
        if block["top"] >= top_lowers[0]:
            ids = block["vec_ids"]
            ids = ids and [
                vec_id
                for vec_id, upper in zip(ids, block["uppers"])
                if upper >= top_lowers[0]
            ]
            yield block["candidate_block"], ids


def _exact_lists(
    visits: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_values: int,
) -> DataFrame:
    """Compute exact scores for the shortlists in ``visits`` and return the top ``k`` per block.

    Queries are salted into groups of about ``block_values`` components, and each candidate block's
    float vectors are replicated once per group.
    """
    block_keys = ["candidate_block", "dimensions"]
    salted_keys = ["candidate_block", "dimensions", "turn"]
    visits = visits.join(
        queries.selectExpr("id AS query_id", "dimensions", "vector"), "query_id"
    )
    salt_counts = visits.groupBy(*block_keys).agg(
        F.ceil(F.sum("dimensions") / block_values).alias("turns")
    )
    salt_counts = broadcast_if_small(materialize(salt_counts))
    visits = visits.join(salt_counts, block_keys).withColumn(
        "turn", F.pmod(F.hash("query_id"), "turns")
    )
    replicated_candidates = candidates.join(salt_counts, block_keys).selectExpr(
        *block_keys, "id", "vector", "explode(sequence(0, turns - 1)) AS turn"
    )
    return (
        repartition_by_keys(visits, *salted_keys)
        .groupBy(*salted_keys)
        .cogroup(
            repartition_by_keys(replicated_candidates, *salted_keys).groupBy(
                *salted_keys
            )
        )
        .applyInArrow(
            lambda left, right: _to_arrow_table(
                _rescore_candidates(left, right, k), _TOP_K_SCHEMA
            ),
            from_arrow_schema(_TOP_K_SCHEMA),
        )
    )


def _rescore_candidates(
    visits: pa.Table, candidates: pa.Table, k: int
) -> Iterator[tuple]:
    """Yield the top ``k`` of each query's shortlist by exact score.

    A null (oversized) shortlist is first rebuilt from float inner products over the whole block.
    """
    if not len(visits):
        return
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    vectors = _to_float_matrix(candidates)
    rounding_errors = np.abs(vectors).sum(axis=1) * (
        2 * vectors.shape[1] * np.finfo(float).eps
    )
    for query_id, query, shortlist in zip(
        visits["query_id"].to_numpy(), _to_float_matrix(visits), visits["vec_ids"]
    ):
        if shortlist.is_valid:
            indices = np.searchsorted(ids, shortlist.values.to_numpy())
        else:
            estimates = vectors @ query
            margins = rounding_errors * np.abs(query).max()
            indices = _top_k_candidate_mask(estimates - margins, estimates + margins, k)
            indices = indices[ids[indices] != query_id]
        # Sum left to right so that identical vectors get identical scores regardless of position.
        scores = np.cumsum(vectors[indices] * query, axis=1)[:, -1]
        top_k = np.lexsort((ids[indices], -scores))[:k]
        yield query_id, ids[indices[top_k]], scores[top_k]


def _to_float_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().cast(pa.float64()).to_numpy()
    return values.reshape(len(table), -1)


def _merge_top_k(lists: Iterator[dict], k: int) -> Iterator[tuple]:
    """Merge one query's per-block results, keeping only ``k`` neighbours in memory at a time."""
    scored_ids = (pair for row in lists for pair in zip(row["scores"], row["vec_ids"]))
    top_k = heapq.nsmallest(k, scored_ids, key=lambda pair: (-pair[0], pair[1]))
    yield [vec_id for _, vec_id in top_k], [score for score, _ in top_k]


def _reduce_by_query(
    df: DataFrame,
    reducer: Callable[[Iterator[dict]], Iterator[tuple]],
    schema: pa.Schema,
    *descending_cols: str,
) -> DataFrame:
    """Stream each query's rows through ``reducer``, sorted by ``descending_cols``."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(records, itemgetter("query_id"))
        results = (
            (query_id, *result)
            for query_id, group in groups
            for result in reducer(group)
        )
        for chunk in batched(results, 1024):
            yield from _to_arrow_table(chunk, schema).to_batches()

    sorted_df = df.repartition("query_id").sortWithinPartitions(
        "query_id", *map(F.desc, descending_cols)
    )
    return sorted_df.mapInArrow(reduce_partition, from_arrow_schema(schema))


def _to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    columns = [list(column) for column in zip(*rows)]
    return pa.table(columns, schema=schema) if columns else schema.empty_table()
