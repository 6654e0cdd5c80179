"""Column helpers shared by the operators."""

from querylens.functions.calendar import month_start, utc_date, utc_hour, week_start
from querylens.functions.exact import rounded_ratio, safe_divide
from querylens.functions.text import normalize_text, word_count

__all__ = [
    "month_start", "utc_date", "utc_hour", "week_start",
    "rounded_ratio", "safe_divide", "normalize_text", "word_count",
]
