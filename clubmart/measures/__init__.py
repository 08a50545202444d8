"""Data mart measures and the datasets they are aggregated from."""

from clubmart.measures.attribution import (
    agreements_from_consultation,
    agreements_not_from_consultation,
    total_training_agreements,
)
from clubmart.measures.consultations import (
    consultation_attendance,
    consultations_scheduled_showed,
)
from clubmart.measures.members import member_segments
from clubmart.measures.payments import agreement_expiration, agreement_payment_dates
from clubmart.measures.periods import club_month_spine, settled_month
from clubmart.measures.renewals import renewed_agreements, sale_renewal_flags
from clubmart.measures.sales import training_sales

__all__ = [
    "agreement_expiration",
    "agreement_payment_dates",
    "agreements_from_consultation",
    "agreements_not_from_consultation",
    "club_month_spine",
    "consultation_attendance",
    "consultations_scheduled_showed",
    "member_segments",
    "renewed_agreements",
    "sale_renewal_flags",
    "settled_month",
    "total_training_agreements",
    "training_sales",
]
