"""Column expressions: text normalisers, parsers and metric arithmetic."""

from storeledger.functions.dates import (
    month_start,
    parse_loose_ymd,
    parse_strict_ymd,
    utc_date,
    week_start,
)
from storeledger.functions.metrics import exact_sum, round_tenth, safe_ratio, to_percent
from storeledger.functions.text import (
    normalize_id,
    normalize_option,
    parse_decimal,
    parse_rep_flag,
    strip_unicode,
)

__all__ = [
    "exact_sum",
    "month_start",
    "normalize_id",
    "normalize_option",
    "parse_decimal",
    "parse_loose_ymd",
    "parse_rep_flag",
    "parse_strict_ymd",
    "round_tenth",
    "safe_ratio",
    "strip_unicode",
    "to_percent",
    "utc_date",
    "week_start",
]
