"""SQL literal formatting and string comparison."""

from collections.abc import Iterable
from datetime import date
from string import ascii_lowercase, ascii_uppercase


def literal(value: str | date) -> str:
    """Format a string or date as a SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_in(column: str, values: Iterable[int | date]) -> str:
    """Build an IN filter on integers or dates that supports predicate pushdown."""
    in_list = ", ".join(
        literal(value) if isinstance(value, date) else f"{value:d}" for value in values
    )
    return f"{column} IN ({in_list})" if in_list else "false"


def matches_any_name(column: str, *names: str, loose: bool = False) -> str:
    """Build a predicate that checks whether ``column`` matches any of ``names``.

    With ``loose=True``, ignore ASCII case and trailing spaces, but not leading spaces or accents.
    """
    if not names:
        return "false"
    operands = [column, *map(literal, names)]
    if loose:
        operands = [
            f"translate(rtrim({operand}), '{ascii_uppercase}', '{ascii_lowercase}')"
            for operand in operands
        ]
    return f"({operands[0]} IN ({', '.join(operands[1:])}))"
