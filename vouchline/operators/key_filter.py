"""Prefilter a large table by a small set of keys without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from vouchline.functions.columns import quote_name, quote_names
from vouchline.workspace import materialize_counted

# Each hash is eight bytes regardless of key length, so this caps the broadcast size.
MAX_BROADCAST_HASHES = 2_000_000
# Number of 64-bit words in the key bitmap, which caps its broadcast size regardless of the number of keys.
BITMAP_WORDS = 2**20


class KeyFilter:
    """Approximate filter that drops rows whose key is definitely not in a set, ahead of an exact join or aggregation.

    False positives are possible: hash collisions are kept, and so is every row if the set is too large to broadcast.
    """

    def __init__(
        self, keys_df: DataFrame, *columns: str, max_hashes: int = MAX_BROADCAST_HASHES
    ):
        """Build a filter for the keys that occur in any of ``columns`` of ``keys_df``."""
        hashes_sql = ", ".join(f"xxhash64({quote_name(name)})" for name in columns)
        key_hashes = keys_df.selectExpr(f"explode(array({hashes_sql})) AS _wanted_hash")
        self._hashes, hash_count = materialize_counted(key_hashes.distinct())
        self._is_small = hash_count <= max_hashes

    def __call__(self, df: DataFrame, key: str) -> DataFrame:
        if not self._is_small:
            return df
        return df.join(
            broadcast(self._hashes),
            expr(f"xxhash64({quote_name(key)}) = _wanted_hash"),
            "semi",
        )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may occur in ``keys_df`` and rows whose keys definitely do not.

    Matching is null-safe, and key types must be the same on both sides. ``df`` is scanned once per output and never
    shuffled. Each key in ``keys_df`` sets one bit of a bitmap, so the false positive rate grows as the bitmap fills.
    """
    key_hash = f"xxhash64({quote_names(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = broadcast(
        keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    is_bit_set = expr(f"{word_index} = _word AND (_bits & {bit_mask}) <> 0")
    return df.join(bitmap, is_bit_set, "left_semi"), df.join(
        bitmap, is_bit_set, "left_anti"
    )
