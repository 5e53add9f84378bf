"""Pre-filter a scan with a Bloom filter on the join key, to avoid shuffling the text of rows that cannot match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import materialize

# Maximum number of 64-bit words in the bitmap. This caps the broadcast size regardless of the number of keys.
WORDS = 1 << 20
# All of a key's bits are in the same word, so each probe is a single lookup.
BITS_PER_KEY = 3


class BloomFilter:
    """A blocked Bloom filter over the rows of ``keys``, built and probed using only DataFrame functions.

    There are no false negatives. The false positive rate is one in two thousand at a million keys, one in twenty at
    ten million and nearly 100% at a hundred million, so an exact check must follow. A saturated filter affects
    performance but not correctness.
    """

    def __init__(self, keys: DataFrame):
        hashed = keys.select(F.xxhash64(*keys.columns).alias("_hash"))
        self._bitmap = materialize(
            hashed.groupBy(_word().alias("_word")).agg(
                F.bit_or(_bit_mask()).alias("_bits")
            )
        )

    def flag(self, rows: DataFrame, *key: Column | str) -> DataFrame:
        """Add a ``caught`` column that is true if the filter might contain the row's ``key``."""
        hashed = rows.withColumn("_hash", F.xxhash64(*key))
        probed = hashed.join(
            F.broadcast(self._bitmap), _word() == F.col("_word"), "left"
        )
        might_contain = F.when(
            F.col("_bits").isNotNull(),
            F.col("_bits").bitwiseAND(_bit_mask()) == _bit_mask(),
        ).otherwise(False)
        return probed.withColumn("caught", might_contain).drop(
            "_hash", "_word", "_bits"
        )

    def split(self, rows: DataFrame, *key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those whose ``key`` might be in the filter and those whose key definitely is not."""
        flagged = self.flag(rows, *key)
        return flagged.filter("caught").drop("caught"), flagged.filter(
            "NOT caught"
        ).drop("caught")


def _word() -> Column:
    return F.expr(f"pmod(shiftright(_hash, {6 * BITS_PER_KEY}), {WORDS})")


def _bit_mask() -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * bit}) & 63))"
            for bit in range(BITS_PER_KEY)
        )
    )
