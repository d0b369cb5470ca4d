"""Best-fit packing of documents into training sequences, keeping related documents apart.

Following "Fewer Truncations Improve Language Modeling" (Ding et al., 2024), only documents longer
than a sequence are split, and pieces are packed best-fit decreasing: longest first, into the
fullest bin that fits. Here the bin must also have no piece from the same source or duplicate
cluster.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)

from feverline.llm.documents import document_id
from feverline.primitives.ordering import add_row_numbers

CAPACITY = 2048


def pack_sequences(
    documents: DataFrame, capacity: int = CAPACITY, pool_pieces: int = 4096
) -> DataFrame:
    """Pack documents (`doc_id`, `n_tokens`, `source`, `cluster`) into bins of `capacity` tokens.

    Returns one row per piece: the `n_tokens` tokens starting at `token_start` in a document are
    placed at `offset` in bin `bin_id`. Every token is placed exactly once. No two pieces in a bin
    share a source or a cluster. Nulls never conflict, so an all-null column disables that
    constraint.

    Pieces are distributed by hash into fixed-size pools of `pool_pieces`, which are packed
    independently. This spreads a hot source or cluster across all pools. Bin ids are unique but not
    consecutive. Ties are broken by that hash and then by the older bin, so the result does not
    depend on partitioning. Duplicate rows and rows with a null id are packed like any other.
    Documents with a zero or null token count produce no pieces, and empty input returns an empty
    DataFrame.
    """
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("the capacity and the pieces of a pool must be positive")
    n_tokens = col("n_tokens").cast("bigint")
    # A filter on the token count would be pushed down and make Spark encode every text twice.
    starts = explode(when(n_tokens > 0, sequence(lit(0), n_tokens - 1, lit(capacity))))
    pieces = documents.select(
        document_id(), "source", "cluster", starts.alias("token_start"), "n_tokens"
    ).withColumn("n_tokens", least(n_tokens - col("token_start"), lit(capacity)))
    row_hash = xxhash64(*pieces.columns)
    # Salt the sort key so identical rows do not all go to one task. Their order does not matter.
    numbered = add_row_numbers(
        pieces.withColumn("copy", monotonically_increasing_id()),
        [row_hash, "copy"],
        name="draw",
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("n_tokens", "descending"), ("draw", "ascending")])
        local_bin_ids, offsets = best_fit(
            pool["n_tokens"].to_pylist(),
            _encode_as_bitmasks(pool["source"]),
            _encode_as_bitmasks(pool["cluster"]),
            capacity,
        )
        bin_ids = pool["pool"][0].as_py() * pool_pieces + np.array(local_bin_ids)
        packed = pool.drop_columns(["draw", "pool"]).append_column(
            "bin_id", pa.array(bin_ids)
        )
        return packed.append_column("offset", pa.array(offsets))

    pools = numbered.selectExpr(
        *pieces.columns, "draw", f"(draw - 1) DIV {pool_pieces} AS pool"
    )
    output_fields = [*pieces.dtypes, ("bin_id", "bigint"), ("offset", "bigint")]
    return pools.groupBy("pool").applyInArrow(
        pack_pool, ", ".join(map(" ".join, output_fields))
    )


def best_fit(
    sizes: Sequence[int],
    source_bits: Sequence[int],
    cluster_bits: Sequence[int],
    capacity: int,
) -> tuple[list[int], list[int]]:
    """Assign each piece in order to the fullest compatible bin, and return bin ids and offsets.

    Open bins are sorted by remaining capacity, each with bitmasks of its sources and clusters. The
    search starts at the first bin that fits the piece and stops at the first with no conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    bin_ids, offsets, n_bins = [], [], 0
    for size, source_bit, cluster_bit in zip(sizes, source_bits, cluster_bits):
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, sources, clusters = open_bins[index]
            if not (sources & source_bit or clusters & cluster_bit):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = n_bins
            sources = 0
            clusters = 0
            n_bins += 1
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    sources | source_bit,
                    clusters | cluster_bit,
                ),
            )
    return bin_ids, offsets


def _encode_as_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value in a pool as a unique single-bit mask, and null as 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]
