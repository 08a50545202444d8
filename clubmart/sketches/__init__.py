"""Approximate aggregations using mergeable sketches with bounded memory."""

from clubmart.sketches.distributions import (
    approx_dominant_accounts,
    approx_sale_value_quantiles,
)
from clubmart.sketches.reach import approx_consulted_members, approx_rolling_reach

__all__ = [
    "approx_consulted_members",
    "approx_dominant_accounts",
    "approx_rolling_reach",
    "approx_sale_value_quantiles",
]
