"""String expressions with explicit null handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, format_string, lit


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return concat(first, lit(" "), last)


def fill_template(template: str, *columns: str) -> Column:
    """Substitute the columns for the template's `%s` placeholders, rendering nulls as empty strings."""
    return format_string(
        template, *(coalesce(col(name).cast("string"), lit("")) for name in columns)
    )
