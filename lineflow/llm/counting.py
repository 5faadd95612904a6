"""Compute corpus-wide frequencies of hashed features for lookup during document processing.

Joining one row per occurrence to a count table would shuffle many times the size of the corpus.
Instead, documents are hash-partitioned into blocks of a few megabytes. Each block requests the
counts of its distinct features, at four bytes per key, and the response includes only those that
occur more than once. Even a hot key is requested only once per block, and nothing is broadcast.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    offsets_to_row_indices,
    find_run_starts,
    sum_rows,
    to_binary_array,
)

BLOCK_BYTES = 3 << 20
BLOCKS_PER_TASK = 16
_ROW_BYTES = 64
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MESSAGE_SCHEMA = "block long, shard long, keys binary, counts binary"

FrequencyLookup = Callable[[np.ndarray], np.ndarray]


@contextmanager
def map_with_frequencies(
    texts: DataFrame,
    features: Callable[[pa.Table], np.ndarray],
    use: Callable[[pa.Table, FrequencyLookup], pa.Table],
    schema: str,
) -> Iterator[DataFrame]:
    """Count ``features`` over the distinct rows of ``texts``, then apply ``use`` to each block.

    ``texts`` must have a ``text`` column. Both callbacks receive one block of rows at a time.
    ``features`` returns 64-bit hashes. ``use`` also receives a function that maps these hashes to
    their frequencies, and returns rows matching ``schema``. Frequencies are never underestimated.
    Fewer than one in a thousand is overestimated because of a hash collision.

    Materialize the result inside the ``with`` block. Each task buffers its blocks on the heap, so
    the shuffle partition count is temporarily raised to leave only a few blocks per task.
    """
    total_bytes = (
        texts.select(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    )
    num_blocks = max(
        ceil(total_bytes / BLOCK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    # collect_set deduplicates map-side, so a heavily duplicated row cannot skew its block.
    blocks = (
        texts.groupBy(
            F.pmod(F.xxhash64(*texts.columns), F.lit(num_blocks)).alias("block")
        )
        .agg(F.collect_set(F.struct(*texts.columns)).alias("rows"))
        .select("block", F.inline_outer("rows"))
    )

    def to_counter_ids(hashes: np.ndarray) -> np.ndarray:
        """Map hashes to ids with the shard in the upper 32 bits and the key in the lower 32."""
        return ((hashes >> 32) * np.uint64(num_blocks) >> 32 << 32) | (
            hashes & 0xFFFFFFFF
        )

    def build_requests(block: pa.Table) -> pa.Table:
        counter_ids = np.sort(to_counter_ids(features(block)))
        run_starts = find_run_starts(counter_ids)
        counts = np.diff(run_starts, append=len(counter_ids))
        counter_ids = counter_ids[run_starts]
        shard_starts = find_run_starts(counter_ids >> 32)
        block_ids = np.full(len(shard_starts), block["block"][0].as_py())
        return _build_messages(
            block_ids,
            counter_ids[shard_starts] >> 32,
            counter_ids,
            counts,
            np.append(shard_starts, len(counter_ids)),
        )

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys, offsets = from_binary_array(responses["keys"], np.uint32)
        shards = (
            responses["shard"]
            .to_numpy()
            .astype(np.uint64)[offsets_to_row_indices(offsets)]
        )
        repeated_ids = pa.array((shards << 32) | keys)
        totals = np.append(from_binary_array(responses["counts"], np.uint32)[0], 1)

        def lookup_frequencies(hashes: np.ndarray) -> np.ndarray:
            return totals[
                pc.index_in(to_counter_ids(hashes), repeated_ids)
                .fill_null(-1)
                .to_numpy()
            ]

        return use(block, lookup_frequencies)

    requests = blocks.groupBy("block").applyInArrow(build_requests, _MESSAGE_SCHEMA)
    responses = requests.groupBy("shard").applyInArrow(
        _count_repeated_keys, _MESSAGE_SCHEMA
    )
    with _min_shuffle_partitions(
        texts.sparkSession, ceil(num_blocks / BLOCKS_PER_TASK)
    ):
        yield blocks.groupBy("block").cogroup(responses.groupBy("block")).applyInArrow(
            process_block, schema
        )


@contextmanager
def _min_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    conf_key = (
        _INITIAL_PARTITIONS_CONF
        if spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        else "spark.sql.shuffle.partitions"
    )
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, max(int(previous_value), count))
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _count_repeated_keys(questions: pa.Table) -> pa.Table:
    keys, offsets = from_binary_array(questions["keys"], np.uint32)
    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(
        key_indices, from_binary_array(questions["counts"], np.uint32)[0]
    )[key_indices]
    is_repeated = totals > 1
    sizes = sum_rows(is_repeated, offsets)
    return _build_messages(
        questions["block"].to_numpy(),
        questions["shard"].to_numpy(),
        keys[is_repeated],
        np.minimum(totals[is_repeated], 0xFFFFFFFF),
        sizes_to_offsets(sizes),
    ).filter(sizes > 0)


def _build_messages(
    blocks: np.ndarray,
    shards: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "block": blocks,
            "shard": shards.astype(np.int64),
            "keys": to_binary_array(keys.astype(np.uint32), offsets),
            "counts": to_binary_array(counts.astype(np.uint32), offsets),
        }
    )
