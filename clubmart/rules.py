"""Business rule configuration for the mart's measures."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Rules:
    """Dates, codes and names used by every job.

    Attributes:
        run_date: The logical date of the run. No measure reads the system clock, so runs are
            reproducible.
        history_start: The first month that the mart reports.
        billing_start: Cohort reports treat payments before this date as invalid.
        settlement_days: Days after month end before a month is eligible for loading.
        grace_months: A sale renews an agreement if it is made by the end of this many months
            after the month in which that agreement expires.
        strict_renewals: Prevent an agreement from counting as its own renewal, which otherwise
            happens when it is amended or sold at two clubs.
        conversion_days: Attribution window, in days, for crediting a sale to a prior consultation.
        loose_text: Ignore ASCII case and trailing spaces when comparing names, like a database
            with a case-insensitive collation.
        shared_accounts: Member accounts used by many people, such as the front desk account for
            walk-in guests. Streaming jobs shard their state across tasks; results are unaffected.
    """

    run_date: date = date(2024, 2, 15)
    history_start: date = date(2019, 1, 1)
    billing_start: date = date(2018, 1, 1)
    settlement_days: int = 10
    grace_months: int = 2
    strict_renewals: bool = False
    conversion_days: int = 30
    loose_text: bool = False

    # Codes and names as they appear in the booking and billing source systems.
    consultation_type: int = 8
    showed_status: int = 7
    pay_per_visit_type: int = 5
    paid_status: int = 1
    declined_status: int = 2
    training_type: str = "Training Contract"
    cancellation_type: str = "Cancellation"
    reported_brand: str = "Main"
    reported_foreign_countries: tuple[str, ...] = ("CYM",)
    sales_countries: tuple[str, ...] = ("USA", "CAN")
    shared_accounts: tuple[int, ...] = (1,)

    def months_ago(self, months: int) -> date:
        """Return the first day of the month that is ``months`` months before the run date."""
        year, month = divmod(
            self.run_date.year * 12 + self.run_date.month - 1 - months, 12
        )
        return date(year, month + 1, 1)

    def days_ago(self, days: int) -> date:
        """Return the date ``days`` days before the run date."""
        return self.run_date - timedelta(days=days)

    @property
    def settled_through(self) -> date:
        """The settlement cutoff: months that end on or before this date are settled."""
        return self.days_ago(self.settlement_days)


DEFAULT_RULES = Rules()
