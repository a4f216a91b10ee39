"""Bloom filter pre-filtering, so that only the rows relevant to a join or aggregation are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from surveil.sources.scratch import checkpoint

# Number of 64-bit words in the filter (4 MB in total).
_WORDS = 2**19


def _word_index(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, 12) % _WORDS


def _bit_mask(key_hash: Column) -> Column:
    """Return the key's two-bit mask within its word. Shifts use only the low six bits of the shift amount."""
    one = lit(1).cast("long")
    low_bits = key_hash.bitwiseAND(0xFFF).cast("int")
    first_bit, second_bit = (
        call_function("shiftleft", one, shift)
        for shift in (low_bits, shiftright(low_bits, 6))
    )
    return first_bit.bitwiseOR(second_bit)


def _hash_keys(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return df.select(xxhash64(*keys).alias("hash"))


class Sieve:
    """A Bloom filter of keys, backed by a bounded-size DataFrame. Null keys match; key types must agree across inputs.

    It can return false positives but never false negatives, so matching rows still need an exact comparison.
    Tens of millions of keys saturate it: results stay correct, but nearly all rows match and no work is saved.
    """

    def __init__(self, hashes_df: DataFrame, keys: Sequence[Column | str]):
        hashes_by_word = hashes_df.groupBy(_word_index(col("hash")).alias("_word"))
        self._words = broadcast(
            checkpoint(
                hashes_by_word.agg(bit_or(_bit_mask(col("hash"))).alias("_bits"))
            )
        )
        word_index = _word_index(xxhash64(*keys))
        mask = _bit_mask(xxhash64(*keys))
        self._is_caught = (col("_word") == word_index) & (
            mask.bitwiseAND(bitwise_not("_bits")) == 0
        )

    @classmethod
    def of_all(cls, df: DataFrame, keys: Sequence[Column | str]) -> "Sieve":
        return cls(_hash_keys(df, keys), keys)

    @classmethod
    def of_repeated(cls, df: DataFrame, keys: Sequence[Column | str]) -> "Sieve":
        """Build a filter of the duplicate keys. Only key hashes are shuffled."""
        return cls(
            _hash_keys(df, keys).groupBy("hash").count().filter("count > 1"), keys
        )

    @classmethod
    def of_shared(
        cls, left_df: DataFrame, right_df: DataFrame, keys: Sequence[Column | str]
    ) -> "Sieve":
        """Build a filter of the keys present in both DataFrames. Only key hashes are shuffled."""
        return cls(
            _hash_keys(left_df, keys).join(
                _hash_keys(right_df, keys).hint("merge"), "hash", "left_semi"
            ),
            keys,
        )

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return df.join(self._words, self._is_caught, "left_semi")

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(self._words, self._is_caught, "left_anti")
