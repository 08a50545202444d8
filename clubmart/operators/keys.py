"""Surrogate key generation without a global counter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

KEY_BUCKETS = 4096

# The bigint key space is divided into 65,536 ranges of this many bits.
KEY_RANGE_BITS = 48


def with_surrogate_keys(
    df: DataFrame, key_col: str, grain: Sequence[str], above: int
) -> DataFrame:
    """Add unique bigint keys greater than ``above``. Rows must be unique on ``grain``.

    Rows are hashed into buckets, and keys within a bucket increase in steps of ``KEY_BUCKETS``.
    Keys therefore have gaps but are deterministic: a retried task generates the same ones.
    """
    grain_sql = ", ".join(grain)
    row_index = f"row_number() OVER (PARTITION BY _lane ORDER BY {grain_sql}) - 1L"
    return (
        df.selectExpr("*", f"pmod(xxhash64({grain_sql}), {KEY_BUCKETS}) AS _lane")
        .selectExpr(
            f"{above}L + 1 + ({row_index}) * {KEY_BUCKETS} + _lane AS {key_col}", "*"
        )
        .drop("_lane")
    )


def find_free_key_offset(df: DataFrame, key_col: str) -> int:
    """Return an offset followed by a large range of keys that are unused in ``df``.

    This is the maximum existing key, unless it is so large that new keys could overflow.
    """
    max_key = df.selectExpr(f"coalesce(max({key_col}), 0)").first()[0]
    if max_key < 1 << 62:
        return max_key
    used_ranges = set(
        df.selectExpr(f"collect_set({key_col} >> {KEY_RANGE_BITS})").first()[0]
    )
    return min(set(range(len(used_ranges) + 1)) - used_ranges) << KEY_RANGE_BITS
