"""Column expressions shared by the operators: time parts, volume tiers and
strict text-to-value parsing. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from zonewise.functions.time_parts import DAYPARTS, clock_text, daypart, pickup_hour, wall_date
from zonewise.functions.tiers import volume_tier
from zonewise.functions.parsing import parse_double, parse_int, parse_timestamp, to_number

__all__ = [
    "DAYPARTS",
    "clock_text",
    "daypart",
    "pickup_hour",
    "wall_date",
    "volume_tier",
    "parse_double",
    "parse_int",
    "parse_timestamp",
    "to_number",
]
