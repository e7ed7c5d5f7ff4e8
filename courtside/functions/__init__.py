"""Column-level building blocks."""

from courtside.functions.columns import (
    DECIMAL_NUMERAL,
    EXPECTED_POSITIONS,
    POSITION_RULES,
    extract_digits,
    half_up_mean_of_cents,
    is_decimal_numeral,
    leading_words,
    lenient_double,
    lenient_int,
    primary_position,
    replace_chain,
    rounded_ratio,
    salary_number,
    sentinel_double,
    to_cents,
    year_prefix,
)

__all__ = [
    "DECIMAL_NUMERAL",
    "EXPECTED_POSITIONS",
    "POSITION_RULES",
    "extract_digits",
    "half_up_mean_of_cents",
    "is_decimal_numeral",
    "leading_words",
    "lenient_double",
    "lenient_int",
    "primary_position",
    "replace_chain",
    "rounded_ratio",
    "salary_number",
    "sentinel_double",
    "to_cents",
    "year_prefix",
]
