"""Column expressions: pure ``Column -> Column`` functions that stay inside codegen."""

from starmart.functions.casts import whole_number
from starmart.functions.dates import date_parts, sas_days_to_date, stay_days
from starmart.functions.text import (
    normalize_label,
    strip_quotes,
    strip_region_prefix,
    strip_whitespace,
)

__all__ = [
    "date_parts",
    "normalize_label",
    "sas_days_to_date",
    "stay_days",
    "strip_quotes",
    "strip_region_prefix",
    "strip_whitespace",
    "whole_number",
]
