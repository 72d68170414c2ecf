"""Column expressions shared by the operators; all built-in, JVM-side functions."""

from revspark.functions.columns import (
    is_missing,
    price_band,
    rating_band,
    with_placeholder,
)
from revspark.functions.product_json import (
    is_complete_json_object,
    parse_product_fields,
    plain_double,
    plain_long,
)
from revspark.functions.time import review_time, utc_day, utc_month

__all__ = [
    "is_complete_json_object",
    "is_missing",
    "parse_product_fields",
    "plain_double",
    "plain_long",
    "price_band",
    "rating_band",
    "review_time",
    "utc_day",
    "utc_month",
    "with_placeholder",
]
