"""Column functions: text cleaning, exact decimal ratios and calendar arithmetic."""

from strata.functions.numeric import (
    as_decimal,
    as_of_date,
    days_between,
    hours_before,
    month_boundaries,
    safe_divide,
)
from strata.functions.text import (
    KEPT_CHARACTERS,
    ODD_CHARACTER,
    clean_text,
    clean_text_columns,
    clean_text_sql,
)

__all__ = [
    "KEPT_CHARACTERS",
    "ODD_CHARACTER",
    "as_decimal",
    "as_of_date",
    "clean_text",
    "clean_text_columns",
    "clean_text_sql",
    "days_between",
    "hours_before",
    "month_boundaries",
    "safe_divide",
]
