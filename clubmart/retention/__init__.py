"""How long training members stay: coverage, renewals, payments and cancellations."""

from clubmart.retention.billing import (
    cancellation_survival,
    payment_cohort_retention,
    payment_recovery,
)
from clubmart.retention.coverage import active_training_members, coverage_spells
from clubmart.retention.renewals import (
    expiring_agreements,
    renewal_chains,
    renewal_rate_by_expiry,
)
from clubmart.retention.revenue import training_revenue_schedule, unpaid_billing_cycles

__all__ = [
    "active_training_members",
    "cancellation_survival",
    "coverage_spells",
    "expiring_agreements",
    "payment_cohort_retention",
    "payment_recovery",
    "renewal_chains",
    "renewal_rate_by_expiry",
    "training_revenue_schedule",
    "unpaid_billing_cycles",
]
