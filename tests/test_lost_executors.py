"""Tests that results are unchanged when lost shuffle output is recomputed."""

import pytest

from clubmart import journeys, measures, retention
from clubmart.operators.keys import with_surrogate_keys
from clubmart.session import overridden
from tests.support import LARGE_DATA_SETTINGS, assert_survives_lost_shuffles


def rekeyed(spark, data_dir):
    spine_df = measures.club_month_spine(spark, data_dir).repartition(5, "last_day")
    return with_surrogate_keys(
        spine_df, "mart_key", ["location_key", "first_day"], 0
    ).repartition("last_day")


@pytest.mark.parametrize(
    "query",
    [
        measures.sale_renewal_flags,
        retention.renewal_chains,
        journeys.no_show_streaks,
        rekeyed,
    ],
)
def test_results_are_unchanged_after_partial_shuffle_file_loss(spark, messy_dir, query):
    with overridden(spark, LARGE_DATA_SETTINGS):
        assert_survives_lost_shuffles(spark, lambda: query(spark, messy_dir))
