"""Propensity, forecasting, clustering and uplift models."""

from clubmart.models.agreements import early_cancellation_model, renewal_model
from clubmart.models.clubs import club_peer_groups, consultation_demand_forecast
from clubmart.models.consultations import (
    consultation_conversion_model,
    consultation_show_model,
)
from clubmart.models.uplift import consultation_uplift

__all__ = [
    "club_peer_groups",
    "consultation_conversion_model",
    "consultation_demand_forecast",
    "consultation_show_model",
    "consultation_uplift",
    "early_cancellation_model",
    "renewal_model",
]
