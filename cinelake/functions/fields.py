"""Parse dump fields into typed values. Malformed values become null instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    StringType,
)

# The dump format: tab-separated fields without quoting, comma-separated lists, \N for null.
FIELD_SEPARATOR = "\t"
LIST_SEPARATOR = ","
NULL_MARKER = "\\N"

# Valid literals for each type. Spark's casts alone would also accept "1e3" or "yes".
_TYPE_PATTERNS = {
    IntegerType: r"[+-]?[0-9]+",
    DecimalType: r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)",
    BooleanType: r"(?i:0|1|false|true)",
}


def split_fields(line: Column) -> Column:
    """Split a line into an array of string fields."""
    return F.split(line, FIELD_SEPARATOR)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*\z")


def parse_text_field(field: Column) -> Column:
    """Return the untrimmed field, or null if it is missing, empty or the null marker."""
    return F.when(~field.isin("", NULL_MARKER), field)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse the field as a string, string array, int, decimal or boolean."""
    if isinstance(data_type, StringType):
        return parse_text_field(field)
    if isinstance(data_type, ArrayType):
        elements = F.split(parse_text_field(field), LIST_SEPARATOR)
        return F.transform(
            elements, lambda element: F.when(element != NULL_MARKER, element)
        )
    matches_pattern = field.rlike(rf"\A *{_TYPE_PATTERNS[type(data_type)]} *\z")
    return F.when(matches_pattern, F.trim(field).try_cast(data_type))


def can_be_malformed(data_type: DataType) -> bool:
    """Check whether parsing a string as this type can fail."""
    return type(data_type) in _TYPE_PATTERNS


def is_malformed(field: Column, data_type: DataType) -> Column:
    """Check whether the field is populated but cannot be parsed as ``data_type``."""
    return parse_text_field(field).isNotNull() & parse_field(field, data_type).isNull()


def format_field(value: Column, data_type: DataType) -> Column:
    """Serialise a typed value in the dump format; a null value stays null."""
    if isinstance(data_type, ArrayType):
        return F.array_join(value, LIST_SEPARATOR, NULL_MARKER)
    return value.cast("string")
