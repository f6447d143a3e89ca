"""Column-level helpers: parsing, status rules, calendar keys."""

from servicebay.functions.columns import (
    day_diff,
    month_key,
    months_back,
    norm_status,
    not_cancelled,
    number,
    safe_div,
    title_case,
    whole_number,
)
from servicebay.functions.naming import clean_identifier

__all__ = [
    "clean_identifier",
    "day_diff",
    "month_key",
    "months_back",
    "norm_status",
    "not_cancelled",
    "number",
    "safe_div",
    "title_case",
    "whole_number",
]
