"""Column expressions used across the jobs.

Each function takes and returns a :class:`pyspark.sql.Column` built only from
Spark's own expressions, so it runs inside whole-stage code generation.
"""

from tillroll.functions.dates import (
    as_timestamp,
    format_timestamp_text,
    lookback_cutoff,
    months_before,
    parse_strict_timestamp,
)
from tillroll.functions.numbers import (
    format_two_decimals,
    java_double_text,
    parse_strict_int,
    parse_strict_number,
)

__all__ = [
    "as_timestamp",
    "format_timestamp_text",
    "lookback_cutoff",
    "months_before",
    "parse_strict_timestamp",
    "format_two_decimals",
    "java_double_text",
    "parse_strict_int",
    "parse_strict_number",
]
