"""SQL expressions for date keys, timestamp parsing and month arithmetic."""

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Unix timestamps of the first second of year 1 and the last second of year 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

SECONDS_PER_DAY = 86_400


def key_to_date(date_key: str) -> str:
    """Convert a yyyymmdd integer to a date, or null if it is not a valid eight-digit date."""
    # Arithmetic is much cheaper than string parsing. Null out invalid parts, or make_date raises.
    year = _int_in_range_or_null(f"{date_key} DIV 10000", 1000, 9999)
    month = _int_in_range_or_null(f"{date_key} DIV 100 % 100", 1, 12)
    day = _int_in_range_or_null(
        f"{date_key} % 100", 1, f"day(last_day(make_date({year}, {month}, 1)))"
    )
    return f"make_date({year}, {month}, {day})"


def _int_in_range_or_null(value: str, min_value: int, max_value: int | str) -> str:
    return f"int(if({value} >= {min_value} AND {value} <= {max_value}, {value}, NULL))"


def parse_timestamp(text: str) -> str:
    """Parse a strict 'YYYY-MM-DD HH:MM:SS' timestamp, returning null for any other string."""
    return (
        f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP), NULL)"
    )


def plus_days(timestamp_expr: str, days: str) -> str:
    """Add ``days`` to a second-precision timestamp, returning null outside years 1 to 9999."""
    epoch_seconds = (
        f"unix_seconds({timestamp_expr}) + CAST({days} AS BIGINT) * {SECONDS_PER_DAY}"
    )
    return (
        f"if({epoch_seconds} BETWEEN {_MIN_EPOCH_SECONDS} AND {_MAX_EPOCH_SECONDS},"
        f" timestamp_seconds({epoch_seconds}), NULL)"
    )


def truncate_to_month(date_expr: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc({date_expr}, 'MONTH')"


def month_end_after(date_expr: str, months: int) -> str:
    """Add ``months`` to a date or timestamp and return the last day of the resulting month."""
    return f"last_day(add_months({date_expr}, {months}))"


def last_full_month(date_expr: str) -> str:
    """Return the first day of the latest month that ends on or before ``date_expr``."""
    return f"add_months({truncate_to_month(f'date_add({date_expr}, 1)')}, -1)"


def month_index(date_expr: str) -> str:
    """Return the number of months since January 1970, for subtraction and window range frames."""
    return f"((year({date_expr}) - 1970) * 12 + month({date_expr}) - 1)"


def index_to_month(index: str) -> str:
    """Convert a ``month_index`` value to the first day of that month."""
    return f"add_months(DATE '1970-01-01', {index})"
