"""Reports built on the published mart."""

from clubmart.reports.kpis import (
    club_kpi_trends,
    club_leaderboard,
    club_month_anomalies,
    kpi_rollup,
)

__all__ = ["club_kpi_trends", "club_leaderboard", "club_month_anomalies", "kpi_rollup"]
