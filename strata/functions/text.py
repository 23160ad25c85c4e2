"""Text cleaning: every character outside a small kept set becomes one space, then upper case.

The kept set is ASCII letters and digits, space, tab, line feed, carriage return, form feed and
the marks ``.``, ``!`` and ``?``. Replacement works per Unicode code point (an emoji or a
no-break space gives exactly one space), comes before upper-casing (``straße`` gives
``STRA E``), trims nothing and collapses nothing, so the length in code points is kept. Null
stays null. The regex runs inside the JVM, so cleaning stays in whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters the cleaning rule keeps, as a regex character class body.
KEPT_CHARACTERS = r"A-Za-z0-9 \t\n\r\f.!?"

# Matches one character (code point) that cleaning replaces with a space.
ODD_CHARACTER = f"[^{KEPT_CHARACTERS}]"


def clean_text(col: Column | str) -> Column:
    """Cleaned copy of a string column (see module docstring)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, F.lit(ODD_CHARACTER), F.lit(" ")))


def clean_text_sql(expr: str) -> str:
    """The same rule as a Spark SQL expression, for published view definitions."""
    pattern = ODD_CHARACTER.replace("\\", "\\\\")
    return f"upper(regexp_replace({expr}, '{pattern}', ' '))"


def clean_text_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Clean the chosen text columns of a table in place; other columns pass unchanged."""
    return df.withColumns({name: clean_text(name) for name in columns})
