"""Skew-resistant joins and join prefilters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from clubmart.session import checkpoint_dataframe, get_shuffle_partitions, written

# Maximum rows in a broadcast key filter. Fits about 20 million keys at a 5% false positive rate.
FILTER_WORDS = 1 << 21


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits skewed partitions only when both sides of a join read
    directly from a shuffle. A plain join to an aggregate reuses the aggregate's partitioning, so
    it is never split. Null-safe keys hash differently, which forces dedicated shuffles.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    joined_df = df.join(lookup_df.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df``, without shuffling it, using a Bloom filter of the keys in ``keys_df``.

    All matching rows are kept, along with some false positives. The filter is a table of at most
    ``FILTER_WORDS`` rows, so it can be broadcast regardless of key cardinality. Each key sets
    three bits of one word.
    """
    word = f"pmod(xxhash64({key}), {FILTER_WORDS})"
    mask = " | ".join(
        f"(1L << int(xxhash64({key}) >>> {shift} & 63))" for shift in (46, 52, 58)
    )
    bloom_df = keys_df.groupBy(expr(f"{word} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return df.join(
        broadcast(bloom_df), expr(f"_word = {word} AND (~_bits & ({mask})) = 0"), "semi"
    )


def bitmap_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Like ``bloom_prefilter``, but much cheaper for sequential integer keys.

    Each key sets one bit, and adjacent keys share a word. False positives occur only for keys
    that differ by a multiple of ``64 * FILTER_WORDS``.
    """
    word = f"(({key} >> 6) & {FILTER_WORDS - 1})"
    bitmap_df = keys_df.groupBy(expr(f"{word} AS _word")).agg(
        expr(f"bit_or({_bit_mask(key)}) AS _bits")
    )
    is_bit_set = f"_word = {word} AND (_bits & {_bit_mask(key)}) != 0"
    return df.join(broadcast(bitmap_df), expr(is_bit_set), "semi")


def pack_key_bitmaps(labels: DataFrame, key: str, label: str) -> DataFrame:
    """Pack the integer keys of each ``label`` into bitmaps of up to 64 adjacent keys per row."""
    grouped = labels.groupBy(expr(f"{key} >> 6 AS _word"), label)
    return grouped.agg(expr(f"bit_or({_bit_mask(key)}) AS _bits"))


def join_key_bitmaps(df: DataFrame, bitmap_df: DataFrame, key: str) -> DataFrame:
    """Add labels to ``df`` with an exact inner join to the output of ``pack_key_bitmaps``.

    ``bitmap_df`` is counted before the join, so it should be cached. It is broadcast only if it
    has at most ``FILTER_WORDS`` rows.
    """
    if bitmap_df.count() <= FILTER_WORDS:
        bitmap_df = broadcast(bitmap_df)
    is_bit_set = f"_word = {key} >> 6 AND (_bits & {_bit_mask(key)}) != 0"
    return df.join(bitmap_df, expr(is_bit_set)).drop("_word", "_bits")


def _bit_mask(key: str) -> str:
    return f"(1L << int({key} & 63))"


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], tile_rows: int = 500
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys on both sides.

    A key with many rows on both sides has a small input but a large output, which AQE cannot
    detect. Its matches are split into independent tiles of about ``tile_rows`` rows per side.
    """
    left_df = checkpoint_dataframe(left_df)
    right_df = checkpoint_dataframe(right_df)
    tile_counts_df = written(
        left_df.selectExpr(*keys, "true AS is_left")
        .union(right_df.selectExpr(*keys, "false"))
        .groupBy(*keys)
        .agg(
            expr(f"ceil(count_if(is_left) / {tile_rows}) AS _rows"),
            expr(f"ceil(count_if(NOT is_left) / {tile_rows}) AS _columns"),
        )
        .filter("_rows * _columns > 1")
    )
    salted_keys = [*keys, "_row", "_column"]

    def add_salt(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        """Hash each row to one ``hash_col`` salt and replicate it for every ``replica_col`` salt."""
        salted_df = join_lookup(df, tile_counts_df, keys).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({hash_col}s, 1)) AS {hash_col}",
            f"explode(sequence(0, coalesce({replica_col}s, 1) - 1)) AS {replica_col}",
        )
        return salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *salted_keys
        )

    joined_df = add_salt(left_df, "_row", "_column").join(
        add_salt(right_df, "_column", "_row"), salted_keys
    )
    return joined_df.drop("_row", "_column")


def asof_join(
    df: DataFrame, events_df: DataFrame, key: str, day: str, event_day: str, days: int
) -> DataFrame:
    """Left as-of join: add the columns of the key's latest event 0 to ``days`` before ``day``.

    ``events_df`` must have one row per ``key`` and ``event_day``. Events are grouped into date
    bins as wide as the lookback window, so each row joins to one short array regardless of how
    many events its key has.
    """
    event_cols = [
        event_day,
        *(name for name in events_df.columns if name not in (key, event_day)),
    ]
    row_bin, event_bin = (
        f"floor(unix_date({name}) / {days + 1})" for name in (day, event_day)
    )
    binned_df = (
        events_df.filter(f"{key} IS NOT NULL")
        .selectExpr("*", f"explode(array({event_bin}, {event_bin} + 1)) AS _band")
        .groupBy(key, "_band")
        .agg(expr(f"collect_list(struct({', '.join(event_cols)})) AS _marks"))
    )
    in_lookback = f"datediff({day}, mark.{event_day}) BETWEEN 0 AND {days}"
    return (
        join_lookup(
            df.selectExpr("*", f"{row_bin} AS _band"), binned_df, [key, "_band"]
        )
        .selectExpr(
            *df.columns, f"array_max(filter(_marks, mark -> {in_lookback})) AS _mark"
        )
        .selectExpr(*df.columns, "_mark.*")
    )


def flag_followed_within(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    day: str,
    event_day: str,
    days: int,
    flag: str,
) -> DataFrame:
    """Add a non-null ``flag`` indicating whether the key has an event 0 to ``days`` after ``day``.

    Each event sets one bit for every day in its lookback window, using 64-day bitmap words. The
    words are partially aggregated before the shuffle, and each row tests only the bit for its day.
    """
    lowest_bit = f"greatest(_day - {days} - _word * 64, 0)"
    highest_bit = "least(_day - _word * 64, 63)"
    bitmap_df = (
        events_df.filter(f"{key} IS NOT NULL")
        .selectExpr(key, f"unix_date({event_day}) AS _day")
        .selectExpr("*", f"explode(sequence((_day - {days}) >> 6, _day >> 6)) AS _word")
        .groupBy(key, "_word")
        .agg(
            expr(
                f"bit_or((-1L << {lowest_bit}) & (-1L >>> (63 - {highest_bit}))) AS _bits"
            )
        )
    )
    indexed_df = df.selectExpr("*", f"unix_date({day}) >> 6 AS _word")
    return join_lookup(indexed_df, bitmap_df, [key, "_word"]).selectExpr(
        *df.columns, f"getbit(_bits, unix_date({day}) & 63) <=> 1 AS {flag}"
    )
