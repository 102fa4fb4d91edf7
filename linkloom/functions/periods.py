"""Helpers for period strings. Only four-digit periods are treated as years and have adjacent periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_year(period: Column) -> Column:
    return period.rlike(r"\A[0-9]{4}\z")


def parse_year(period: Column) -> Column:
    """Parse a period as an integer year, or return null if it is not a year."""
    return F.when(is_year(period), period.try_cast("int"))
