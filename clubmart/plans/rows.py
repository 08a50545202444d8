"""DataFrame transformations that the mart jobs use to build and refresh mart rows."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clubmart.functions.dates import truncate_to_month
from clubmart.functions.text import is_in, literal
from clubmart.measures.attribution import AGREEMENT_MEASURES, count_new_agreements
from clubmart.measures.consultations import (
    all_bookings,
    consultations,
    count_consultations,
    in_reporting_period,
)
from clubmart.measures.members import counted_members
from clubmart.measures.periods import latest_settled_month, spine
from clubmart.measures.renewals import count_renewals, flag_renewals
from clubmart.measures.sales import SALE_COLUMNS, sales_with_terms
from clubmart.operators.joins import (
    join_key_bitmaps,
    join_lookup,
    bitmap_prefilter,
    pack_key_bitmaps,
)
from clubmart.operators.keys import find_free_key_offset, with_surrogate_keys
from clubmart.plans.errors import BadDateKeyError
from clubmart.rules import Rules
from clubmart.session import cached, overridden
from clubmart.sources.schemas import MEASURE_COLUMNS
from clubmart.sources.warehouse import Warehouse

CLUB_MONTH = ("location_key", "first_day")

# Column name suffix for each segment.
SEGMENT_SUFFIXES = {"std": "", "ppv": "_ppv"}

# Measures aggregated from the source tables; the two totals are derived from them.
COUNTED_COLUMNS = tuple(
    name for name in MEASURE_COLUMNS if not name.startswith("total_")
)

_VISIT_COLUMNS = (
    "segment",
    "customer_key",
    "location_key",
    "location_id",
    "event_id",
    "start_time_key",
    "day",
    "first_day",
    "live",
    "showed",
)

# Visits and sales are mostly high-cardinality keys. Compressing the cache costs more than computing
# the rows, and the groups overflow the first-level hash map that Spark would probe for every row.
_COUNTING_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def parse_measure_column(column: str) -> tuple[str, str]:
    """Parse a column name into (segment, measure), e.g. ``showed_ppv`` -> ``("ppv", "showed")``."""
    measure = column.removesuffix(SEGMENT_SUFFIXES["ppv"])
    return ("std" if measure == column else "ppv"), measure


def pivot_by_club_month(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot per-segment counts into ``fresh_<column>`` columns, null where no count exists."""
    agg_exprs = []
    for column in columns:
        segment, measure = parse_measure_column(column)
        agg_exprs.append(
            f"int(max(if(segment = '{segment}', {measure}, NULL))) AS fresh_{column}"
        )
    return counts.groupBy(*CLUB_MONTH).agg(*map(expr, agg_exprs))


@contextmanager
def fresh_measures(
    warehouse: Warehouse,
    check_dates: bool = False,
    months: Sequence[date] | None = None,
) -> Iterator[DataFrame]:
    """Yield all counted measures per club and month, for use inside a ``with`` block.

    Visits and sales each feed several measures, so they are cached until the block exits. With
    ``check_dates``, a sale whose start or end key is non-null but not a valid date raises
    ``BadDateKeyError``; otherwise such keys are treated as null.

    ``months`` restricts the output to those months. Visits and sales from other months still
    affect the results, and date validation still covers all months.
    """
    with (
        overridden(warehouse.spark, _COUNTING_SETTINGS),
        cached(_sales_with_bad_keys(warehouse)) as checked_sales,
    ):
        if check_dates:
            _validate_sale_date_keys(checked_sales)
        with _cached_visits(warehouse) as visits_df:
            counts = _compute_measure_counts(
                visits_df, checked_sales.drop("bad_key"), warehouse.rules, months
            )
            yield pivot_by_club_month(counts, COUNTED_COLUMNS)


def get_stored_months(warehouse: Warehouse, mart: DataFrame) -> list[date]:
    """Return the sorted months that exist in both ``mart`` and the calendar table."""
    calendar = warehouse.table("calendar_days").selectExpr(
        "first_day_of_month AS first_day"
    )
    matched_df = mart.join(calendar, "first_day", "semi")
    return sorted(matched_df.selectExpr("collect_set(first_day)").first()[0])


def _compute_measure_counts(
    visits_df: DataFrame,
    sales_df: DataFrame,
    rules: Rules,
    months: Sequence[date] | None,
) -> DataFrame:
    def build_month_filter(month_expr: str) -> str:
        return "true" if months is None else is_in(month_expr, months)

    # Classifying a sale requires the buyer's full history, but no other member's.
    target_sales = sales_df.filter(build_month_filter(truncate_to_month("sale_date")))
    buyer_visits = bitmap_prefilter(visits_df, target_sales, "customer_key")
    buyer_sales = (
        sales_df
        if months is None
        else bitmap_prefilter(sales_df, target_sales, "customer_key")
    )
    flagged_sales = flag_renewals(buyer_sales, rules).filter(
        build_month_filter("first_day")
    )
    return (
        count_consultations(
            visits_df.filter(in_reporting_period(rules)).filter(
                build_month_filter("first_day")
            )
        )
        .unionByName(
            count_new_agreements(buyer_visits, target_sales), allowMissingColumns=True
        )
        .unionByName(count_renewals(flagged_sales), allowMissingColumns=True)
    )


@contextmanager
def _cached_visits(warehouse: Warehouse) -> Iterator[DataFrame]:
    """Yield the ``all_visits`` rows, cached, filtering out other activities before the shuffle."""
    with cached(
        pack_key_bitmaps(counted_members(warehouse), "customer_key", "segment")
    ) as member_bitmaps:
        bookings = bitmap_prefilter(
            warehouse.table("activities"), consultations(warehouse), "event_key"
        )
        filtered_warehouse = warehouse.with_tables(
            activities=join_key_bitmaps(bookings, member_bitmaps, "customer_key")
        )
        with cached(
            all_bookings(filtered_warehouse).selectExpr(*_VISIT_COLUMNS)
        ) as visits_df:
            yield visits_df


def _sales_with_bad_keys(warehouse: Warehouse) -> DataFrame:
    bad_key_expr = """coalesce(if(start_date IS NULL, start_date_key, NULL),
                          if(end_date IS NULL, end_date_key, NULL))"""
    sales_df = sales_with_terms(warehouse)
    return sales_df.groupBy(*SALE_COLUMNS).agg(expr(f"min({bad_key_expr}) AS bad_key"))


def _validate_sale_date_keys(sales_df: DataFrame) -> None:
    invalid_count, example_key = sales_df.selectExpr(
        "count(bad_key)", "min(bad_key)"
    ).first()
    if invalid_count:
        raise BadDateKeyError(
            f"{invalid_count} training sales have a start or end key that is no date, such as {example_key}"
        )


def build_blank_rows(
    club_months: DataFrame, run_key: int, run_date: date, mart: DataFrame
) -> DataFrame:
    """Build ``club_months`` rows with zero measures, audit columns and keys unused in ``mart``."""
    key_offset = find_free_key_offset(mart, "mart_key")
    return with_surrogate_keys(
        club_months, "mart_key", CLUB_MONTH, key_offset
    ).selectExpr(
        "*",
        *(f"0 AS {column}" for column in MEASURE_COLUMNS),
        f"timestamp({literal(run_date)}) AS created_date",
        f"{run_key:d}L AS created_by",
    )


def build_blank_settled_month(
    warehouse: Warehouse, mart: DataFrame, run_key: int
) -> tuple[DataFrame, str]:
    """Return blank rows for the latest settled month, if any, and a predicate that selects it."""
    month = latest_settled_month(warehouse)
    if month is None:
        return mart.filter("false"), "false"
    blank_df = build_blank_rows(
        spine(warehouse, month, month), run_key, warehouse.rules.run_date, mart
    )
    return blank_df, is_in("first_day", [month])


def select_with_overrides(
    mart: DataFrame, columns: Sequence[str], overrides: Mapping[str, str]
) -> DataFrame:
    """Select ``columns``, substituting the SQL expression from ``overrides`` where one is given."""
    return mart.selectExpr(
        *(f"{overrides.get(name, name)} AS {name}" for name in columns)
    )


def with_totals(mart: DataFrame) -> DataFrame:
    """Recompute both totals for every row. A total is null if any of its components is null."""
    totals = {
        f"total_agreements{suffix}": expr(
            " + ".join(name + suffix for name in AGREEMENT_MEASURES)
        )
        for suffix in SEGMENT_SUFFIXES.values()
    }
    return mart.withColumns(totals)


def refreshed(mart: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge ``fresh`` measures into ``mart``, keeping existing values where no new count exists."""
    overrides = {name: f"coalesce(fresh_{name}, {name})" for name in COUNTED_COLUMNS}
    return with_totals(
        select_with_overrides(
            join_lookup(mart, fresh, CLUB_MONTH), mart.columns, overrides
        )
    )
