"""Bloom-style join prefilter that avoids shuffling the full text of rows that cannot match."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 1 << 21


class PrefilterResult(NamedTuple):
    suspected: DataFrame
    cleared: DataFrame


def prefilter_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> PrefilterResult:
    """Split ``df`` into rows whose ``key`` may be in ``keys`` (``suspected``) and all other rows (``cleared``).

    ``keys`` must have a single column, and null counts as a key. The keys are broadcast as a hashed bitmap
    of bounded size. More keys raise the false positive rate, but there are no false negatives, so only the
    ``suspected`` rows need an exact join.
    """
    word_col, bits_col = (
        make_temp_column_name(df) + suffix for suffix in ("word", "bits")
    )

    def hash_to_bit(column: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(column.cast("long"))
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(hashed, F.lit(64)).cast("int")
        )
        return F.pmod(F.shiftright(hashed, 6), F.lit(BITMAP_WORDS)), bit_mask

    (build_word, build_mask), (probe_word, probe_mask) = hash_to_bit(
        keys[0]
    ), hash_to_bit(key)
    bitmap_df = keys.groupBy(build_word.alias(word_col)).agg(
        F.bit_or(build_mask).alias(bits_col)
    )
    probed_df = df.join(F.broadcast(bitmap_df), probe_word == F.col(word_col), "left")
    is_set = F.coalesce(bits_col, F.lit(0)).bitwiseAND(probe_mask) != 0
    return PrefilterResult(
        probed_df.where(is_set).drop(word_col, bits_col),
        probed_df.where(~is_set).drop(word_col, bits_col),
    )


def make_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name, also usable as a prefix, that cannot collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))
