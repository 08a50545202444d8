"""Member journey analytics, from consultation to training sale."""

from clubmart.journeys.conversion import (
    consultation_funnel,
    cross_club_sales,
    last_touch_attribution,
    unconverted_consultations,
)
from clubmart.journeys.households import member_households
from clubmart.journeys.no_shows import no_show_streaks
from clubmart.journeys.paths import journey_purchase_probability

__all__ = [
    "consultation_funnel",
    "cross_club_sales",
    "journey_purchase_probability",
    "last_touch_attribution",
    "member_households",
    "no_show_streaks",
    "unconverted_consultations",
]
