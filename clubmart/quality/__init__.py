"""Data quality audits for the mart, its sources and its counting rules."""

from clubmart.quality.counting import (
    attribution_overlap,
    collation_impact,
    consultation_double_counts,
    self_renewal_audit,
)
from clubmart.quality.exclusions import (
    consultation_exclusion_reasons,
    sale_exclusion_reasons,
)
from clubmart.quality.feeds import late_arrival_profile, source_orphan_keys
from clubmart.quality.mart import (
    mart_integrity_check,
    mart_missing_months,
    mart_provenance_audit,
)

__all__ = [
    "attribution_overlap",
    "collation_impact",
    "consultation_double_counts",
    "consultation_exclusion_reasons",
    "late_arrival_profile",
    "mart_integrity_check",
    "mart_missing_months",
    "mart_provenance_audit",
    "sale_exclusion_reasons",
    "self_renewal_audit",
    "source_orphan_keys",
]
