"""Column helpers: tags, profiles, lenient parsing, percentages and UTC calendar arithmetic."""

from tagmart.functions.parsing import (
    first_element,
    first_field,
    is_finite,
    parse_decimal,
    parse_iso_timestamp,
    pct,
    utc_date,
    utc_hour_start,
    week_start,
)
from tagmart.functions.tags import clean_profile, clean_tags, join_tags, posting_tags, split_tags

__all__ = [
    "clean_profile",
    "clean_tags",
    "first_element",
    "first_field",
    "is_finite",
    "join_tags",
    "parse_decimal",
    "parse_iso_timestamp",
    "pct",
    "posting_tags",
    "split_tags",
    "utc_date",
    "utc_hour_start",
    "week_start",
]
