"""A single-hash Bloom filter for pruning rows with no matching join key before a shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

MAX_FILTER_BYTES = 1 << 25
_BYTES_PER_KEY = 4


def build_membership_filter(
    df: DataFrame, keys: Sequence[str], max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Return a predicate that is true for all rows whose ``keys`` occur in ``df``, with about 3% false positives.

    The keys are broadcast as a bitmap of at most ``max_bytes``. The false positive rate rises once that cap is reached.
    """
    n_words = max(1, min(max_bytes, _BYTES_PER_KEY * df.count()) // 8)
    bit_index = pmod(xxhash64(*keys), lit(64 * n_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    words = df.groupBy(shiftright(bit_index, 6)).agg(bit_or(bit_mask)).toArrow()
    bitmap = np.zeros(n_words, np.int64)
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(bitmap)

    def is_set(bit_indices: pa.Array) -> pa.Array:
        word_index, shift = np.divmod(bit_indices.to_numpy(), 64)
        return pa.array(broadcast_bitmap.value[word_index] >> shift & 1 == 1)

    return arrow_udf(is_set, "boolean")(bit_index)
