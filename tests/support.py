"""Helpers for building small test warehouses and comparing query results."""

import math
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from clubmart.expected import expected_sql
from clubmart.sources.schemas import MEASURE_COLUMNS, SCHEMAS

# Force large-data execution paths on small inputs: shuffle joins and keys split across blocks.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "decimal": pa.decimal128(12, 2),
}

DEFAULT_LOADED_AT = datetime(2023, 1, 1)

# Default column values per table, so tests only need to specify overrides.
DEFAULT_COLUMN_VALUES = {
    "clubs": {
        "location_key": 1,
        "location_id": "C1",
        "country": "USA",
        "is_domestic": 1,
        "brand": "Main",
        "is_test_club": 0,
    },
    "club_members": {"customer_key": 1, "current_type_key": 1},
    "club_events": {
        "event_key": 1,
        "event_id": 1,
        "event_type_key": 8,
        "start_time_key": 20240110,
        "location_key": 1,
        "loaded_at": DEFAULT_LOADED_AT,
    },
    "activities": {
        "event_key": 1,
        "customer_key": 1,
        "current_status_key": 7,
        "loaded_at": DEFAULT_LOADED_AT,
    },
    "agreements": {
        "agreement_key": 1,
        "agreement_id": 1,
        "agreement_type_key": 1,
        "current_status_key": 1,
        "sale_date_key": 20240110,
        "start_date_key": 20240110,
        "end_date_key": 20240410,
        "renew_type": 0,
        "loaded_at": DEFAULT_LOADED_AT,
    },
    "relationships": {
        "agreement_key": 1,
        "customer_key": 1,
        "location_key": 1,
        "relationship_value": 100,
        "loaded_at": DEFAULT_LOADED_AT,
    },
    "invoice_details": {
        "agreement_id": 1,
        "invoice_type": "Billing",
        "invoice_status": 1,
        "loaded_at": DEFAULT_LOADED_AT,
    },
    "stored_mart": {
        "mart_key": 1,
        "location_key": 1,
        "club_number": "C1",
        "first_day": date(2023, 12, 1),
        "last_day": date(2023, 12, 31),
        **dict.fromkeys(MEASURE_COLUMNS, 5),
    },
}

# Nine standard members and three clubs. The first two clubs share a club number (location_id).
MULTI_ROW_DIMENSIONS = {
    "club_members": [{"customer_key": key} for key in range(1, 10)],
    "clubs": [{}, {"location_key": 2}, {"location_key": 3, "location_id": "C3"}],
}


def to_date_key(day):
    return day.year * 10000 + day.month * 100 + day.day


def month_end(day):
    return (day.replace(day=28) + timedelta(days=4)).replace(day=1) - timedelta(days=1)


def make_sales_tables(*sales):
    """Build sales tables from (member, start date key, end date key, optional overrides) tuples."""
    agreements, relationships = [], []
    for key, (customer_key, start_key, end_key, *overrides) in enumerate(
        sales, start=1
    ):
        columns = dict(*overrides)
        relationship = {
            name: columns.pop(name)
            for name in DEFAULT_COLUMN_VALUES["relationships"]
            if name in columns
        }
        dates = {
            "sale_date_key": start_key,
            "start_date_key": start_key,
            "end_date_key": end_key,
        }
        agreements.append({"agreement_key": key, "agreement_id": key} | dates | columns)
        relationships.append(
            {"agreement_key": key, "customer_key": customer_key} | relationship
        )
    return MULTI_ROW_DIMENSIONS | {
        "agreements": agreements,
        "relationships": relationships,
    }


def make_consultation_tables(*consultations):
    """Build consultation tables from (member, date key, status, optional event overrides) tuples."""
    events, activities = [], []
    for key, (customer_key, date_key, status, *overrides) in enumerate(
        consultations, start=1
    ):
        events.append(
            {"event_key": key, "event_id": key, "start_time_key": date_key}
            | dict(*overrides)
        )
        activities.append(
            {
                "event_key": key,
                "customer_key": customer_key,
                "current_status_key": status,
            }
        )
    return MULTI_ROW_DIMENSIONS | {"club_events": events, "activities": activities}


def make_invoice_rows(*rows):
    """Build invoice rows from (agreement ID, response time, invoice status or type) tuples."""
    return [
        {"agreement_id": agreement_id, "response_time": response_time}
        | (
            {"invoice_status": status_or_type}
            if isinstance(status_or_type, int)
            else {"invoice_type": status_or_type}
        )
        for agreement_id, response_time, status_or_type in rows
    ]


def make_mart_rows(*rows):
    """Build stored mart rows, defaulting ``mart_key`` to a sequence starting at 1."""
    return [{"mart_key": key} | row for key, row in enumerate(rows, start=1)]


def _make_calendar_rows():
    days = (date(2018, 1, 1) + timedelta(days=offset) for offset in range(2922))
    return [
        {
            "date_id": to_date_key(day),
            "calendar_date": day,
            "first_day_of_month": day.replace(day=1),
            "last_day_of_month": month_end(day),
            "month_number": day.month,
            "year_number": day.year,
        }
        for day in days
    ]


_AGREEMENT_TYPES = {
    1: "Training Contract",
    2: "Membership",
    3: "training contract ",
    4: None,
}

_DEFAULT_TABLE_ROWS = {
    "clubs": [{}],
    "club_members": [{}],
    "calendar_days": _make_calendar_rows(),
    "agreement_types": [
        {"agreement_type_key": key, "agreement_type": name}
        for key, name in _AGREEMENT_TYPES.items()
    ],
    "agreement_statuses": [
        {"agreement_status_key": key, "agreement_type": name}
        for key, name in _AGREEMENT_TYPES.items()
    ],
    "load_runs": [
        {
            "log_key": 6,
            "load_status": "Completed",
            "rows_inserted": 3,
            "error_message": "|",
        },
        {
            "log_key": 7,
            "load_status": "Running",
            "start_time": datetime(2024, 2, 15, 20),
        },
    ],
}


def write_table(path, table_name, rows):
    """Write rows of a warehouse table as one Parquet file."""
    columns = re.findall(r"(\w+) (\w+)", SCHEMAS[table_name])
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    assert all(set(row) <= set(schema.names) for row in rows)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    rows_with_defaults = [
        DEFAULT_COLUMN_VALUES.get(table_name, {}) | row for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(rows_with_defaults, schema), path)


def write_warehouse(data_dir, **rows_by_table):
    """Write all tables. Omitted tables default to one club, one member, lookup rows, or empty."""
    assert set(rows_by_table) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_table(
            f"{data_dir}/{name}.parquet",
            name,
            rows_by_table.get(name, _DEFAULT_TABLE_ROWS.get(name, [])),
        )
    return str(data_dir)


def load_into_duckdb(data_dir):
    """Copy the warehouse tables into an in-memory DuckDB database and return the connection."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_duckdb_query(data_dir, sql):
    """Run SQL against a warehouse with DuckDB and return the column names and rows."""
    with load_into_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_expected_rows(data_dir, query_name):
    """Return the rows produced by the named query's reference SQL."""
    return run_duckdb_query(data_dir, expected_sql(query_name))[1]


def _sort_rows(rows):
    def nulls_first_key(row):
        return [(value is not None, value) for value in row]

    return sorted(rows, key=nulls_first_key)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls first and timezone-naive UTC timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    arrays = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return _sort_rows(zip(*(column.to_pylist() for column in arrays), strict=True))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert all(
            values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` matches ``sql`` on the columns the SQL selects; return the row count."""
    columns, expected = run_duckdb_query(data_dir, sql)
    assert_same_rows(collect_sorted_rows(df, *columns), expected)
    return len(expected)


def assert_survives_lost_shuffles(spark, build_df):
    """Assert that the result of ``build_df`` is unchanged after losing half its shuffle outputs."""
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    block_manager = context.env().blockManager()
    first_shuffle_id = context.newShuffleId()
    result_df = build_df()
    baseline_rows = result_df.collect()
    candidate_ids = range(first_shuffle_id, context.newShuffleId())
    shuffle_ids = [
        candidate_id
        for candidate_id in candidate_ids
        if tracker.containsShuffle(candidate_id)
    ]
    for shuffle_id in shuffle_ids:
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(
                shuffle_id, map_index, block_manager.blockManagerId()
            )
    remaining_outputs = sum(map(tracker.getNumAvailableOutputs, shuffle_ids))
    assert_same_rows(result_df.collect(), baseline_rows)
    assert sum(map(tracker.getNumAvailableOutputs, shuffle_ids)) > remaining_outputs > 0
