"""Jobs that write the mart: loads, backfills, refreshes, deployment and export."""

from clubmart.plans.backfill import mart_backfill, mart_gap_fill, mart_month_reload
from clubmart.plans.cycle import mart_reporting_cycle
from clubmart.plans.detail import mart_drill_through
from clubmart.plans.load import (
    load_run_audit,
    mart_catch_up_loads,
    mart_load_restart,
    monthly_mart_load,
)
from clubmart.plans.refresh import (
    mart_incremental_refresh,
    mart_measure_refresh,
    mart_period_replace,
)
from clubmart.plans.restatement import mart_restatement
from clubmart.plans.serving import mart_deploy, mart_long_export, mart_report_view

__all__ = [
    "load_run_audit",
    "mart_backfill",
    "mart_catch_up_loads",
    "mart_deploy",
    "mart_drill_through",
    "mart_gap_fill",
    "mart_incremental_refresh",
    "mart_load_restart",
    "mart_long_export",
    "mart_measure_refresh",
    "mart_month_reload",
    "mart_period_replace",
    "mart_report_view",
    "mart_reporting_cycle",
    "mart_restatement",
    "monthly_mart_load",
]
