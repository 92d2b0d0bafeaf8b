"""Column expressions shared by the jobs: code cleaning, dates, key/value lookups.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.
"""

from telpulse.functions.text import (code, trim_upper, code_or_unknown, ebill_flag, postal_prefix,
                                     normalize_text, url_path, url_page, extract_nth)
from telpulse.functions.dates import (month_start, contract_end_date, parse_validity_ts, business_date,
                                      OPEN_END_DATE, BAD_DATE)
from telpulse.functions.kv import kv_value, kv_long_or_zero, kv_double, kv_bad_entries

__all__ = [
    "code", "trim_upper", "code_or_unknown", "ebill_flag", "postal_prefix", "normalize_text",
    "url_path", "url_page", "extract_nth", "month_start", "contract_end_date", "parse_validity_ts", "business_date",
    "OPEN_END_DATE", "BAD_DATE", "kv_value", "kv_long_or_zero", "kv_double", "kv_bad_entries",
]
