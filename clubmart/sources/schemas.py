"""Explicit schemas for the warehouse tables. Schema inference is never used."""

# The mart's measures in table order; those ending in _ppv count pay-per-visit members.
MEASURE_COLUMNS = (
    "scheduled",
    "showed",
    "new_not_from_fc",
    "new_from_fc",
    "members_from_fc",
    "renewed",
    "total_agreements",
    "scheduled_ppv",
    "showed_ppv",
    "new_not_from_fc_ppv",
    "new_from_fc_ppv",
    "renewed_ppv",
    "total_agreements_ppv",
)

MAX_CLUB_NUMBER_LENGTH = 263


def build_mart_schema(measure_type: str = "int") -> str:
    """Build the mart's DDL schema string, using ``measure_type`` for each measure column."""
    measures_ddl = ", ".join(f"{column} {measure_type}" for column in MEASURE_COLUMNS)
    return f"""
        mart_key bigint, location_key bigint, club_number string, first_day date, last_day date,
        {measures_ddl}, created_date timestamp, created_by bigint"""


SCHEMAS = {
    "clubs": """
        location_key bigint, location_id string, country string, is_domestic int, brand string,
        is_test_club int, close_date date""",
    "club_members": "customer_key bigint, is_test_member int, current_type_key int",
    "club_events": """
        event_key bigint, event_id bigint, event_type_key int, start_time_key bigint,
        location_key bigint, deleted_at timestamp, notes string, loaded_at timestamp""",
    "activities": """
        event_key bigint, customer_key bigint, current_status_key int, loaded_at timestamp""",
    "agreements": """
        agreement_key bigint, agreement_id bigint, agreement_type_key bigint,
        current_status_key bigint, sale_date_key bigint, start_date_key bigint,
        end_date_key bigint, renew_type int, renewal_cycle int, billing_cycle int,
        loaded_at timestamp""",
    "relationships": """
        agreement_key bigint, customer_key bigint, location_key bigint,
        relationship_value decimal(12,2), loaded_at timestamp""",
    "invoice_details": """
        agreement_id bigint, invoice_type string, invoice_status int, response_time string,
        loaded_at timestamp""",
    "stored_mart": build_mart_schema(),
    "calendar_days": """
        date_id bigint, calendar_date date, first_day_of_month date, last_day_of_month date,
        month_number int, year_number int""",
    "agreement_types": "agreement_type_key bigint, agreement_type string",
    "agreement_statuses": "agreement_status_key bigint, agreement_type string",
    "load_runs": """
        log_key bigint, start_time timestamp, end_time timestamp, rows_from_source int,
        rows_inserted int, rows_failed int, load_status string, error_message string""",
}
