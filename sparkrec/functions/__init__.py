"""Column expressions shared by the operators."""

from sparkrec.functions.expressions import (
    clamp,
    encode_flag,
    is_present_id,
    parse_stars,
    reset_outside,
    round9,
    stars_literal_ok,
    trim_space,
    utc_date,
)

__all__ = [
    "clamp",
    "encode_flag",
    "is_present_id",
    "parse_stars",
    "reset_outside",
    "round9",
    "stars_literal_ok",
    "trim_space",
    "utc_date",
]
