"""Arithmetic on calendar years, the catalogue's only time granularity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reference year, used as the current year and as the default for missing years. It is fixed
# rather than read from the clock to keep reports reproducible.
AS_OF_YEAR = 2021
# Default cohort for people without a birth year. It is shared with those born from 1900 to 1909.
UNKNOWN_COHORT = 190


def decade(year_col: str = "startyear") -> Column:
    """Truncate a year to its decade: 1994 becomes 1990."""
    return (F.col(year_col) - F.col(year_col) % 10).alias("decade")


def cohort(unknown_cohort: int = UNKNOWN_COHORT) -> Column:
    """Derive the birth cohort by dropping the last digit of ``birthyear``: 1965 becomes 196."""
    return F.coalesce(
        (F.col("birthyear") / 10).cast("int"), F.lit(unknown_cohort)
    ).alias("cohort")


def coalesce_year(year_col: str, as_of_year: int = AS_OF_YEAR) -> Column:
    """Replace a null year with ``as_of_year``."""
    return F.coalesce(F.col(year_col), F.lit(as_of_year))


def age(as_of_year: int = AS_OF_YEAR) -> Column:
    """Compute age at death, or in ``as_of_year`` without a death year; 0 without a birth year.

    Implausible ages are kept. The result is null only on 32-bit overflow.
    """
    age_years = F.try_subtract(
        coalesce_year("deathyear", as_of_year), F.col("birthyear")
    )
    return F.when(F.col("birthyear").isNull(), 0).otherwise(age_years).alias("age")


def years_between(start: str | Column, end: str | Column) -> Column:
    """Compute ``end - start`` as a bigint so that invalid years cannot overflow."""
    start, end = (
        F.col(year) if isinstance(year, str) else year for year in (start, end)
    )
    return end.cast("bigint") - start.cast("bigint")
