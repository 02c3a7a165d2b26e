"""Formatting for the text reports: nested tuples and lists, without quoting or escaping."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_value(value: str | Column) -> Column:
    """Cast the value to a string, rendering nulls as ``null``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value.cast("string"), F.lit("null"))


def pair_text(first: str | Column, second: str | Column) -> Column:
    """Format two values as ``(first,second)``."""
    return F.concat(
        F.lit("("), format_value(first), F.lit(","), format_value(second), F.lit(")")
    )


def format_list(values: str | Column) -> Column:
    """Format a string array as ``[a, b, c]``."""
    return F.concat(F.lit("["), F.array_join(values, ", "), F.lit("]"))


def format_labelled_pairs(
    label: str, entries_col: str, first: str, second: str
) -> Column:
    """Format the ``first`` and ``second`` fields of a struct array as ``label: (a,1)(b,2)``."""
    pairs = F.transform(
        entries_col, lambda entry: pair_text(entry[first], entry[second])
    )
    return F.concat(F.lit(f"{label}: "), F.array_join(pairs, ""))


def replace_line_breaks(text: Column) -> Column:
    """Replace each line feed and carriage return with a space."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))
