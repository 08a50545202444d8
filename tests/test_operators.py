"""Tests comparing the generic operators with brute-force implementations on skewed data."""

import random
from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from clubmart.operators import joins
from clubmart.operators.components import connected_components
from clubmart.operators.joins import (
    flag_followed_within,
    asof_join,
    join_lookup,
    bloom_prefilter,
    tiled_join,
)
from clubmart.operators.keys import find_free_key_offset, with_surrogate_keys
from clubmart.operators.markov import absorption_probabilities
from clubmart.operators.sequences import BLOCK, Sequences, forward_fill, running_sum
from clubmart.session import overridden
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


def make_dataframe(spark, rows, schema):
    columns = [pa.array(column) for column in zip(*rows, strict=True)]
    column_names = [field.split()[0] for field in schema.split(",")]
    return spark.createDataFrame(pa.table(columns, names=column_names), schema)


@pytest.fixture
def skewed(spark):
    return spark.range(4000).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 41, 0)) AS key",
        "nullif(hash(id), hash(0L)) AS place",
        "if(id % 701 < 2, id, NULL) AS rare",
        "id",
    )


def test_sequences_match_native_window_functions(skewed):
    increase_count = running_sum("if(id > before, 1, 0)")
    actual_df = (
        Sequences.of(skewed, "key", ["place"])
        .scan(
            {"before": "id", "rare_before": "rare"},
            running={"number": running_sum("1")},
        )
        .scan(running={"rises": increase_count, "seen": forward_fill("rare")})
        .rows
    )
    over_clause = "OVER (PARTITION BY key ORDER BY place)"
    expected_df = skewed.selectExpr(
        "*",
        f"lag(id) {over_clause} AS before",
        f"lag(rare) {over_clause} AS rare_before",
        f"row_number() {over_clause} AS number",
    ).selectExpr(
        "*",
        f"count_if(id > before) {over_clause} AS rises",
        f"last(rare, true) {over_clause} AS seen",
    )
    assert actual_df.columns == expected_df.columns
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_sequences_split_hot_key_across_blocks(skewed):
    block_sizes = collect_sorted_rows(
        Sequences.of(skewed, "key", ["place"]).blocks.groupBy("key", BLOCK).count()
    )
    assert max(size for _, _, size in block_sizes) < 4000 / 5


def test_join_lookup_allows_aqe_to_split_skewed_partition(spark):
    df = spark.range(200_000).selectExpr("if(id % 2 = 0, 1, id) AS key", "id")
    lookup_df = df.groupBy(expr("nullif(id, -1) AS key")).agg(expr("max(id) AS value"))
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with overridden(spark, skew_join_settings):
        joined_df = join_lookup(df, lookup_df, ["key"]).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy("task").agg(expr("count(id + value)"))
            )
        ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 200_000 / 4


def test_tiled_join_matches_native_join_and_reduces_skew(spark):
    left_df = spark.range(600).selectExpr(
        "if(id < 300, 1, nullif(id % 50, 0)) AS key", "id % 99 AS a"
    )
    right_df = spark.range(400).selectExpr(
        "if(id < 200, 1, nullif(id % 70, 0)) AS key", "id AS b"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=25)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(expr("spark_partition_id()")).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def generate_keyed_dates(seed, count):
    rng = random.Random(seed)
    dates = (date(1969, 6, 1) + timedelta(rng.randrange(600)) for _ in range(count))
    return [(rng.choice([1, 1, 2, 3, None]), day) for day in dates]


@pytest.mark.parametrize("days", [0, 1, 30])
def test_asof_join_matches_brute_force(spark, days):
    left_rows = [*generate_keyed_dates(1, 600), (1, None), (9, date(1970, 1, 1))]
    event_tags = {event: tag for tag, event in enumerate(generate_keyed_dates(2, 60))}
    expected = []
    for key, day in left_rows:
        lookback_dates = (
            [day - timedelta(offset) for offset in range(days + 1)]
            if key and day
            else []
        )
        matched_date = next(
            (
                candidate
                for candidate in lookback_dates
                if (key, candidate) in event_tags
            ),
            None,
        )
        expected.append((key, day, matched_date, event_tags.get((key, matched_date))))
    right_rows = [(*event, tag) for event, tag in event_tags.items()]
    left_df = make_dataframe(spark, left_rows, "key bigint, day date")
    right_df = make_dataframe(spark, right_rows, "key bigint, at date, tag bigint")
    assert_same_rows(
        collect_sorted_rows(asof_join(left_df, right_df, "key", "day", "at", days)),
        expected,
    )


@pytest.mark.parametrize("days", [0, 30, 63, 150])
def test_flag_followed_within_matches_brute_force(spark, days):
    rows = generate_keyed_dates(1, 2000)
    events = generate_keyed_dates(2, 20) * 2
    expected = [
        (
            key,
            day,
            any(
                key and key == event_key and 0 <= (event_date - day).days <= days
                for event_key, event_date in events
            ),
        )
        for key, day in rows
    ]
    left_df = make_dataframe(spark, [*rows, (1, None)], "key bigint, day date")
    right_df = make_dataframe(spark, [*events, (1, None)], "key bigint, at date")
    result_df = flag_followed_within(
        left_df, right_df, "key", "day", "at", days, "flag"
    )
    assert_same_rows(collect_sorted_rows(result_df), [*expected, (1, None, False)])


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(20_000)
    keyed_rows = collect_sorted_rows(with_surrogate_keys(df, "key", ["id"], above=50))
    assert len({key for key, _ in keyed_rows}) == 20_000
    assert keyed_rows[0][0] > 50
    assert keyed_rows == collect_sorted_rows(
        with_surrogate_keys(df.repartition(3), "key", ["id"], above=50)
    )


def test_find_free_key_offset_handles_max_bigint_key(spark):
    existing_df = make_dataframe(
        spark, [(5,), (2**48 + 1,), (2**63 - 1,)], "key bigint"
    )
    assert find_free_key_offset(existing_df.filter("key < 9"), "key") == 5
    assert find_free_key_offset(existing_df, "key") == 2 * 2**48


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, capsys
):
    filtered_df = bloom_prefilter(
        spark.range(200_000), spark.range(0, 200_000, 4), "id"
    )
    assert filtered_df.filter("id % 4 = 0").count() == 50_000
    assert filtered_df.count() < 50_100
    filtered_df.explain()
    assert "Exchange hashpartitioning(id" not in capsys.readouterr().out


EDGE_CASE_KEYS = [
    None,
    -(2**63),
    -65,
    -64,
    -1,
    0,
    1,
    63,
    64,
    64 * joins.FILTER_WORDS + 1,
    2**63 - 1,
]


def test_bitmap_prefilter_keeps_matches_once_and_collides_only_on_distant_keys(spark):
    df = make_dataframe(
        spark, [(key,) for key in [*EDGE_CASE_KEYS, 2, 65, -2]], "key bigint"
    )
    keys_df = make_dataframe(
        spark, [(key,) for key in EDGE_CASE_KEYS * 2], "key bigint"
    )
    assert collect_sorted_rows(joins.bitmap_prefilter(df, keys_df, "key")) == [
        (key,) for key in EDGE_CASE_KEYS[1:]
    ]
    colliding_df = joins.bitmap_prefilter(df, keys_df.filter("key = 1"), "key")
    assert collect_sorted_rows(colliding_df) == [(1,), (64 * joins.FILTER_WORDS + 1,)]


@pytest.mark.parametrize("most_words", [1, joins.FILTER_WORDS])
def test_bitmap_join_is_exact_and_broadcasts_only_small_bitmaps(
    spark, monkeypatch, capsys, most_words
):
    labeled_keys = [(key, "ab"[i % 2]) for i, key in enumerate(EDGE_CASE_KEYS)] + [
        (0, "a")
    ]
    bitmaps_df = joins.pack_key_bitmaps(
        make_dataframe(spark, labeled_keys, "key bigint, label string"), "key", "label"
    )
    df = make_dataframe(
        spark, [(key,) for key in [*EDGE_CASE_KEYS, 2, 65, -2] * 2], "key bigint"
    )
    monkeypatch.setattr(joins, "FILTER_WORDS", most_words)
    joined_df = joins.join_key_bitmaps(df, bitmaps_df, "key")
    assert_same_rows(collect_sorted_rows(joined_df), labeled_keys[1:] * 2)
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (most_words > 1)


@pytest.mark.parametrize("batch_rows", ["20", "10000"])
def test_connected_components_on_chain_star_and_ring_graphs(spark, batch_rows):
    chain = random.Random(1).sample(range(-20_000, 100), 20_000)
    star = list(range(1000, 1100))
    ring = [2000, 2001, 2002, 2**63 - 1]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[-1], node) for node in star),
        *zip(ring, ring[1:] + ring[:1], strict=True),
        (2001, 2000),
    ]
    random.Random(2).shuffle(edges)
    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        labels_df = connected_components(
            make_dataframe(spark, edges, "a bigint, b bigint")
        )
    components_df = labels_df.groupBy("component").agg(
        expr("sort_array(collect_list(node)) AS nodes")
    )
    assert collect_sorted_rows(components_df, "nodes") == [
        (sorted(chain),),
        (star,),
        (ring,),
    ]


def test_absorption_probabilities_match_analytical_solution(spark):
    transitions_df = make_dataframe(
        spark,
        [
            (1, 1, False, 1),
            (1, None, True, 33),
            (1, None, False, 66),
            (2, 1, True, 3),
            (2, None, True, 1),
            (3, None, False, 2),
        ],
        "state int, next_state int, succeeds boolean, steps bigint",
    )
    result_df = absorption_probabilities(transitions_df)
    assert_same_rows(
        collect_sorted_rows(result_df), [(1, 100, 1 / 3), (2, 4, 0.5), (3, 2, 0.0)]
    )
