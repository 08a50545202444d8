"""Tests for model accuracy on holdout periods and for leakage of future data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from clubmart import Warehouse, journeys, models
from clubmart.expected import expected_sql
from clubmart.models.agreements import (
    CANCELLATION_MODEL,
    RENEWAL_MODEL,
    cancellation_cases,
    renewal_cases,
)
from clubmart.models.consultations import conversion_cases, show_cases
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    get_expected_rows,
    collect_sorted_rows,
)

PROPENSITY_MODELS = [
    (models.consultation_show_model, "show_outcomes", "showed"),
    (models.consultation_conversion_model, "conversion_outcomes", "bought"),
    (models.early_cancellation_model, "cancellation_outcomes", "cancelled"),
    (models.renewal_model, "renewal_outcomes", "followed"),
]


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(("query", "statement", "label"), PROPENSITY_MODELS)
def test_every_example_in_scoring_period_gets_probability(
    spark, messy_dir, query, statement, label
):
    scored_df = query(spark, messy_dir)
    examples_sql = f"""SELECT * EXCLUDE (trait, is_learned, is_scored)
                FROM ({expected_sql(statement)}) WHERE is_scored"""
    assert assert_matches_sql(scored_df, messy_dir, examples_sql) > 0
    assert all(
        0 <= probability <= 1
        for _, probability in collect_sorted_rows(scored_df, label, "probability")
    )


@pytest.mark.parametrize(("query", "statement", "label"), PROPENSITY_MODELS)
def test_holdout_auc_meets_group_rate_baseline_within_tolerance(
    spark, medium_dir, query, statement, label
):
    columns, rows = run_duckdb_query(medium_dir, expected_sql(statement))
    examples_pdf = pd.DataFrame(rows, columns=columns).astype({"trait": str})
    train_pdf = examples_pdf[examples_pdf.is_learned]
    scored_pdf = query(spark, medium_dir).toArrow().to_pandas().merge(examples_pdf)
    baseline_scores = scored_pdf.trait.map(
        train_pdf.groupby("trait")[label].mean()
    ).fillna(train_pdf[label].mean())
    assert len(scored_pdf) == examples_pdf.is_scored.sum()
    assert (
        roc_auc(scored_pdf[label], scored_pdf.probability)
        >= roc_auc(scored_pdf[label], baseline_scores) - 0.02
    )


def test_latest_saved_model_reproduces_fitted_model_scores(
    spark, empty_dir, messy_dir, tmp_path
):
    for data_dir in (empty_dir, messy_dir):
        scored_df = models.early_cancellation_model(
            spark, data_dir, work_dir=str(tmp_path)
        )
    loaded_model = CANCELLATION_MODEL.load(spark, str(tmp_path))
    rescored_df = CANCELLATION_MODEL.score(
        loaded_model, cancellation_cases(Warehouse(spark, messy_dir))
    )
    assert set(collect_sorted_rows(scored_df)) <= set(collect_sorted_rows(rescored_df))


def test_show_features_do_not_leak_same_day_or_future_statuses(spark, messy_dir):
    warehouse = Warehouse(spark, messy_dir)
    event_dates_df = warehouse.table("club_events").select(
        "event_key", "start_time_key"
    )
    modified_activities_df = (
        warehouse.table("activities")
        .join(event_dates_df, "event_key")
        .selectExpr(
            "event_key",
            "customer_key",
            "if(start_time_key >= 20231130, 7, current_status_key) AS current_status_key",
        )
    )
    expected, actual = (
        collect_sorted_rows(
            show_cases(source).where("day <= '2023-11-30'").drop("showed")
        )
        for source in (
            warehouse,
            warehouse.with_tables(activities=modified_activities_df),
        )
    )
    assert expected == actual


def test_conversion_features_do_not_leak_same_day_or_future_sales(spark, messy_dir):
    warehouse = Warehouse(spark, messy_dir)
    prior_agreements_df = warehouse.table("agreements").where(
        "sale_date_key < 20231130"
    )
    expected, actual = (
        collect_sorted_rows(
            conversion_cases(source).where("day <= '2023-11-30'").drop("bought")
        )
        for source in (warehouse, warehouse.with_tables(agreements=prior_agreements_df))
    )
    assert expected == actual


def collect_model_inputs(model, examples_df):
    return collect_sorted_rows(
        examples_df, *model.key, *model.categories, *model.numbers
    )


def test_cancellation_features_do_not_leak_invoices_or_amendments(spark, tables):
    agreement = {"renew_type": 2, "billing_cycle": 14}
    amendment = {
        "agreement_key": 2,
        "renew_type": 1,
        "billing_cycle": 30,
        "end_date_key": 20260101,
    }
    cancellation_invoice = {
        "invoice_type": "Cancellation",
        "response_time": "2024-01-20 10:00:00",
    }
    before_df, after_df = (
        cancellation_cases(Warehouse(spark, data_dir))
        for data_dir in (
            tables(agreements=[agreement]),
            tables(
                agreements=[agreement, amendment],
                invoice_details=[cancellation_invoice],
            ),
        )
    )
    assert collect_sorted_rows(before_df, "cancelled") + collect_sorted_rows(
        after_df, "cancelled"
    ) == [(False,), (True,)]
    assert collect_model_inputs(CANCELLATION_MODEL, before_df) == collect_model_inputs(
        CANCELLATION_MODEL, after_df
    )


def test_renewal_features_do_not_leak_later_purchases_or_invoices(spark, tables):
    first_agreement = {
        "sale_date_key": 20230110,
        "start_date_key": 20230110,
        "end_date_key": 20230410,
    }
    second_agreement = {
        "agreement_key": 2,
        "agreement_id": 2,
        "sale_date_key": 20230301,
        "renew_type": 1,
    }
    updated_tables = {
        "agreements": [first_agreement, second_agreement],
        "relationships": [{}, {"agreement_key": 2}],
        "invoice_details": [{"response_time": "2023-05-01 10:00:00"}],
    }
    before_df, after_df = (
        renewal_cases(Warehouse(spark, data_dir)).where("agreement_id = 1")
        for data_dir in (
            tables(agreements=[first_agreement], relationships=[{}]),
            tables(**updated_tables),
        )
    )
    assert collect_sorted_rows(before_df, "followed") + collect_sorted_rows(
        after_df, "followed"
    ) == [(False,), (True,)]
    assert collect_model_inputs(RENEWAL_MODEL, before_df) == collect_model_inputs(
        RENEWAL_MODEL, after_df
    )


def test_forecast_outperforms_naive_baseline(spark, medium_dir):
    forecast_pdf = (
        models.consultation_demand_forecast(spark, medium_dir).toArrow().to_pandas()
    )
    assert np.isfinite(forecast_pdf.forecast).all()
    assert (forecast_pdf.forecast >= 0).all()
    mae = (
        forecast_pdf[["forecast", "naive"]]
        .sub(forecast_pdf.actual, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast < mae.naive


def test_forecast_ignores_missing_and_future_months(spark, tables):
    constant_series = [(1, date(2023, month, 1), 4) for month in (1, 2, 3, 5, 7, 8)]
    short_series = [(2, day, 4) for _, day, _ in constant_series[:5]] + [
        (2, date(2023, 9, 1), None)
    ]
    history = [
        (1, date(2023, 8, 1), 99),
        *constant_series,
        *short_series,
        (1, date(2023, 12, 1), 500),
    ]
    mart_rows = [
        {
            "mart_key": key,
            "location_key": club,
            "first_day": month,
            "scheduled": scheduled,
        }
        for key, (club, month, scheduled) in enumerate(history)
    ]
    assert collect_sorted_rows(
        models.consultation_demand_forecast(spark, tables(stored_mart=mart_rows))
    ) == [
        (1, date(2023, 11, 1), 4.0, 4, None),
        (1, date(2023, 12, 1), 4.0, 4, 500),
        (1, date(2024, 1, 1), 4.0, 4, None),
    ]


def test_peer_group_clusters_are_compact_and_converged(spark, medium_dir):
    clubs_pdf = models.club_peer_groups(spark, medium_dir).toArrow().to_pandas()
    features = clubs_pdf[["volume", "show_rate", "close_rate", "ppv_share"]]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(clubs_pdf.peer_group).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == clubs_pdf.peer_group).mean() >= 0.95
    assert (
        squared_distances[clubs_pdf.index, clubs_pdf.peer_group].sum()
        <= 0.7 * (scaled_features**2).to_numpy().sum()
    )


def test_single_club_gets_features_and_peer_group(spark, tables):
    mart_rows = [
        {"showed_ppv": None},
        {"mart_key": 2, "location_key": 2, "showed": 0, "showed_ppv": 0},
    ]
    peer_groups_df = models.club_peer_groups(spark, tables(stored_mart=mart_rows))
    assert_same_rows(
        collect_sorted_rows(peer_groups_df), [(1, np.log(11), 0.5, 2.0, 0.5, 0)]
    )


def test_uplift_recovers_known_effect_despite_confounder(spark, tables):
    # Type 2 members have higher purchase and consultation rates; uplift within each type is 20 percentage points.
    groups = [(1, 8, 10, 3), (1, 2, 90, 9), (2, 8, 90, 63), (2, 2, 10, 5)]
    members, activities, buyers = [], [], []
    for member_type, event_key, group_size, buyer_count in groups:
        for i in range(group_size):
            customer = {"customer_key": len(members)}
            members.append(customer | {"current_type_key": member_type})
            activities += [customer | {"event_key": event_key}] * 2
            buyers += [customer] * (i < buyer_count)
    data_dir = tables(
        club_members=members,
        club_events=[
            {"event_key": event_type, "event_type_key": event_type}
            for event_type in (2, 8)
        ],
        activities=[*activities, {"customer_key": None, "event_key": 8}],
        agreements=[{}],
        relationships=buyers,
    )
    (row,) = models.consultation_uplift(spark, data_dir).collect()
    assert (row.consulted, row.matched, row.buyers) == (100, 100, 66)
    assert (row.uplift, row.extra_buyers) == pytest.approx((0.2, 20))
    treatment_variance = 10 * 0.3 * 0.7 + 90 * 0.7 * 0.3
    control_variance = 90 * 0.1 * 0.9 / 9**2 + 10 * 0.5 * 0.5 * 9**2
    margin = 1.96 * np.sqrt(treatment_variance + control_variance) / 100
    assert (row.uplift_low, row.uplift_high) == pytest.approx(
        (0.2 - margin, 0.2 + margin)
    )


@pytest.mark.parametrize("folder", ["messy_dir", "medium_dir"])
def test_purchase_probabilities_match_fixed_point_iteration(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    transitions_pdf = pd.DataFrame(
        get_expected_rows(data_dir, "journey_transitions"), columns=["at", "to", "n"]
    )
    state_totals = transitions_pdf.groupby("at").n.sum()
    probs = state_totals * 0.0
    for _ in range(3000):
        next_state_probs = transitions_pdf.to.map(
            {"buy": 1.0, "stop": 0.0} | probs.rename(str).to_dict()
        )
        probs = (transitions_pdf.n * next_state_probs).groupby(
            transitions_pdf["at"]
        ).sum() / state_totals
    result_df = journeys.journey_purchase_probability(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(result_df),
        list(zip(state_totals.index, state_totals, probs, strict=True)),
    )
