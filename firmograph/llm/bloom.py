"""A Bloom filter over 64-bit hashes, used to prune most rows before an exact join.

The filter is capped at ``MAX_CELLS`` 8-byte cells, so it is safe to broadcast. Exceeding its
capacity raises the false positive rate but never causes false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmograph.operators.grouping import aggregate

MAX_CELLS = 1 << 22

# The upper 32 bits of a hash select the cell; the six bits at each shift select a bit within it.
_BIT_SHIFTS = (8, 14, 20, 26)


def build_bloom_filter(rows: DataFrame, hash_expr: str) -> Broadcast:
    """Build and broadcast a Bloom filter over a bigint expression. ``rows`` is scanned twice."""
    cells = np.zeros(min(1 << (4 * rows.count()).bit_length(), MAX_CELLS), np.int64)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    populated_cells = aggregate(
        rows.selectExpr(f"{hash_expr} AS hash"),
        [f"shiftright(hash, 32) & {len(cells) - 1} AS cell"],
        bits=f"bit_or({bitmask})",
    ).toArrow()
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(cells)


def probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed hashes that the filter might contain."""
    cells = bloom_filter[(hashes >> 32) & (len(bloom_filter) - 1)]
    indices = np.flatnonzero(cells != 0)
    for shift in _BIT_SHIFTS:
        indices = indices[
            (cells[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
        ]
    return indices


def may_hold(bloom_filter: Broadcast, hash_expr: str) -> Column:
    """Check whether the filter might contain a bigint expression's value, which must not be null."""

    def might_contain(hashes: pa.Array) -> pa.Array:
        is_candidate = np.zeros(len(hashes), bool)
        is_candidate[probe_bloom_filter(bloom_filter.value, hashes.to_numpy())] = True
        return pa.array(is_candidate)

    return F.arrow_udf(might_contain, "boolean")(F.expr(hash_expr))
