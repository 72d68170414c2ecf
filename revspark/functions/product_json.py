"""Field extraction from raw product metadata lines.

Metadata arrives as one JSON object per text line. Lines can repeat keys inside
nested objects (``Color`` beside ``color``) and, rarely, at the top level, so
schema inference and typed ``from_json`` are unsafe: they either fail or keep
the *last* value. ``get_json_object`` walks the line with a streaming parser and
returns the *first non-null* value of a repeated top-level key, and NULL for an
absent key, a JSON null or a line that does not parse, which is the rule the
jobs follow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revspark.schemas import PRODUCT_FIELDS

# Plain decimal text: optional minus, digits, optional fraction, optional exponent.
# Anything else ("n/a", "$12.99", "12,50", "NaN", "Infinity", "12.5d") is not a number.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
# Plain integer text: optional minus and digits only ("1,234" and "12.7" are not).
PLAIN_INTEGER = r"^-?[0-9]+$"


def is_complete_json_object(value: Column) -> Column:
    """True when the text is exactly one JSON object, white space around it aside.

    The key functions stop at the end of the first object. Wrapped between two
    fields of another one, text that goes on after it breaks or adds to these; as
    the only element of an array, it may neither close that array nor add to it.
    """
    wrapped = F.json_object_keys(F.concat(F.lit('{"a":'), value, F.lit(',"b":1}')))
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return (F.json_object_keys(value).isNotNull() & (wrapped == F.array(F.lit("a"), F.lit("b"))) & alone).eqNullSafe(F.lit(True))


def plain_double(text: Column) -> Column:
    """Double from plain numeric text, else NULL (never fails the job)."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(T.DoubleType()))


def plain_long(text: Column) -> Column:
    """Bigint from plain integer text, else NULL (fractions and overflow give NULL)."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast(T.LongType()))


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DoubleType):
        return plain_double(raw)
    if isinstance(dtype, T.LongType):
        return plain_long(raw)
    return raw


def parse_product_fields(value: Column, parse_ok: Column | None = None) -> list[Column]:
    """The seven typed top-level product fields of a metadata line.

    Strings are taken unchanged. A field is NULL when the line is not one
    complete JSON object (``parse_ok`` false), so a truncated line never yields
    a half-parsed product.
    """
    ok = is_complete_json_object(value) if parse_ok is None else parse_ok
    columns = []
    for name, dtype in PRODUCT_FIELDS:
        raw = F.get_json_object(value, f"$.{name}")
        columns.append(F.when(ok, _typed(raw, dtype)).alias(name))
    return columns
