"""File name parsing and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_BIGINT = 2**63 - 1


def file_name(path: str) -> Column:
    """Extract the file name from a path."""
    return F.substring_index(path, "/", -1)


def file_number(name: str) -> Column:
    """Extract the copy number that a browser adds to a download, as in ``data (3).csv``, or 0 if there is none."""
    digits = f"regexp_extract({name}, r'\\(([0-9]+)\\)', 1)"
    return F.expr(f"coalesce(try_cast('0' || {digits} AS BIGINT), {_MAX_BIGINT})")


def format_signed(value: str, null_text: str) -> Column:
    """Format a number with a sign and two decimal places, or return ``null_text`` if it is null."""
    formatted = F.expr(f"format_number(if({value} = 0, 0D, {value}), '+0.00;-0.00')")
    return F.when(F.isnull(value), null_text).otherwise(formatted)
