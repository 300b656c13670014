"""Scalar Column functions used by staging, silver and the reports."""

from marketlake.functions.scalar import (
    as_date, as_double, as_int, as_int_sql, as_text, as_timestamp, date_part_of,
    fold_accents, haversine_km, line_gmv, lower_label, month_start, normalized_label,
    zip_prefix_levels,
)

__all__ = [
    "as_date", "as_double", "as_int", "as_int_sql", "as_text", "as_timestamp", "date_part_of",
    "fold_accents", "haversine_km", "line_gmv", "lower_label", "month_start", "normalized_label",
    "zip_prefix_levels",
]
