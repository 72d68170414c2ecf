"""Conditionals, bands and rounding used by cleaning and the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the price bands, lowest first; a band's lower edge belongs to it.
PRICE_BANDS = ("Missing or Zero", "Under $10", "$10-$24.99", "$25-$49.99", "$50 and Above")
# Labels of the rating bands: up to 2 stars, up to 4 stars, above 4 stars.
RATING_BANDS = ("Low", "Medium", "High")

UNKNOWN_PRODUCT = "Unknown Product"
UNKNOWN_CATEGORY = "Unknown Category"
UNKNOWN_STORE = "Unknown Store"
NO_REVIEW_TEXT = "No review text"


def is_missing(c: Column) -> Column:
    """NULL or exactly the empty string; nothing is trimmed."""
    return c.isNull() | (c == F.lit(""))


def with_placeholder(c: Column, placeholder: str) -> Column:
    """The value, or ``placeholder`` when it is missing."""
    return F.when(is_missing(c), F.lit(placeholder)).otherwise(c)


def price_band(price: Column) -> Column:
    """Price band label: exactly 0, then under 10, 25, 50, else 50 and above."""
    return (
        F.when(price == 0, F.lit(PRICE_BANDS[0]))
        .when(price < 10, F.lit(PRICE_BANDS[1]))
        .when(price < 25, F.lit(PRICE_BANDS[2]))
        .when(price < 50, F.lit(PRICE_BANDS[3]))
        .otherwise(F.lit(PRICE_BANDS[4]))
    )


def rating_band(rating: Column) -> Column:
    """Rating band label; the upper edge is included, so 4.0 is Medium and 4.5 High."""
    return (
        F.when(rating <= 2, F.lit(RATING_BANDS[0]))
        .when(rating <= 4, F.lit(RATING_BANDS[1]))
        .otherwise(F.lit(RATING_BANDS[2]))
    )


def rounded_mean(c: Column, places: int) -> Column:
    """Mean of the non-NULL values, rounded half up to ``places`` decimals.

    The sum is taken in decimal arithmetic, so the result is exact and does not
    depend on the order in which partitions are added up: a mean of exactly
    3.925 rounds to 3.93 on every run, where a floating-point sum can land on
    either side of the tie. A NaN among the values makes the mean NaN; a value
    or sum too large for the decimals leaves it to floating-point arithmetic.
    """
    too_large = F.max((F.abs(c) >= 1e19).cast("int")) == 1
    exact = F.round(F.try_avg(F.when(~F.isnan(c), c).try_cast("decimal(38,18)")), places).cast("double")
    has_nan = F.max(F.isnan(c).cast("int")) == 1
    plain = F.round(F.avg(c.cast("double")), places)
    return F.when(has_nan, F.lit(float("nan"))).when(too_large, plain).otherwise(F.coalesce(exact, plain))
