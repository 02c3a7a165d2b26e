"""Expressions on array columns such as ``genres`` and ``knownfortitles``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON grammar for a string array. Possessive quantifiers avoid stack overflows on long inputs.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"' + _SPACE
_JSON_STRINGS = (
    rf"\A{_SPACE}\[{_SPACE}(?:{_STRING}(?:,{_SPACE}{_STRING})*+)?\]{_SPACE}\z"
)


def empty_if_null(values: str | Column) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(values, F.array())


def distinct_values(values: str | Column) -> Column:
    """Return the distinct non-null elements in ascending order; empty for a null array."""
    return empty_if_null(F.sort_array(F.array_distinct(F.array_compact(values))))


def collect_in_order(order_by: list[str | Column], value: str | Column) -> Column:
    """Collect a group's values, including nulls, into an array sorted by ascending ``order_by``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(*order_by, value.alias("_value"))))[
        "_value"
    ]


def parse_json_string_array(json_col: str) -> Column:
    """Parse a JSON array of strings, returning null for any other input.

    ``from_json`` alone is too lenient: it accepts single quotes, numbers and trailing characters.
    """
    return F.from_json(
        F.when(F.col(json_col).rlike(_JSON_STRINGS), F.col(json_col)), "array<string>"
    )
