"""Column -> Column helpers.  All are built-in Spark expressions, so they stay inside codegen."""

from tidewater.functions.dates import epoch_nanos_to_date, months_between_calendar, safe_parse_date, wall_clock_minute, year_month_label
from tidewater.functions.labels import popularity_tier, rating_bucket, threshold_label, years_months
from tidewater.functions.text import shortest_decimal_text, strip_unicode

__all__ = [
    "epoch_nanos_to_date", "months_between_calendar", "safe_parse_date", "year_month_label",
    "popularity_tier", "rating_bucket", "threshold_label", "years_months", "shortest_decimal_text", "strip_unicode",
]
