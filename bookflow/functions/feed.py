"""Column functions for decoding feed JSON held as VARIANT.

Variant casts are lenient (the string "12" reads as the integer 12), so every
typed read first checks the value's JSON type with ``schema_of_variant``. Finding the type costs
more than any read, so callers look it up once per value (``json_type``) and pass it on as ``t``.
A missing key reads as SQL NULL, a JSON ``null`` as a variant null, which is
how the checks tell the two apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The keys every order item must carry.
ITEM_KEYS = ["type", "stationID", "id", "volumeEntered", "volume", "minVolume", "buy", "price", "issued", "duration"]

INT_RANGE = (-(2**31), 2**31 - 1)
LONG_RANGE = (-(2**63), 2**63 - 1)

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as VARIANT; SQL NULL when the key is missing."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return v.isNotNull() & F.is_variant_null(v)


def is_object(t: Column) -> Column:
    return t.startswith("OBJECT<")


def is_array(t: Column) -> Column:
    return t.startswith("ARRAY<")


def is_number(t: Column) -> Column:
    return t.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | t.startswith("DECIMAL(")


def is_string(t: Column) -> Column:
    return t == "STRING"


def whole(v: Column, t: Column) -> Column:
    """A JSON number without fraction as a long, else NULL. ``t`` is the JSON type of ``v``."""
    # Only numbers written with a point or an exponent take the slower way.
    dec = F.try_variant_get(v, "$", "decimal(38,6)")
    return F.when(t.isin(*_INTEGRAL), F.try_variant_get(v, "$", "long")).when(
        is_number(t), F.when((dec == F.floor(dec)) & dec.between(*map(F.lit, LONG_RANGE)), dec.cast("long"))
    )


def fits_int(n: Column) -> Column:
    """Whether a whole number is there and is a 32-bit one."""
    return F.coalesce(n.between(*map(F.lit, INT_RANGE)), F.lit(False))


def as_int(n: Column) -> Column:
    return F.when(fits_int(n), n.cast("int"))


def as_double(v: Column, t: Column) -> Column:
    return F.when(is_number(t), F.try_variant_get(v, "$", "double"))


def as_text(v: Column, t: Column) -> Column:
    """A JSON string as is, a number as its decimal text, anything else NULL."""
    return F.when(is_string(t) | is_number(t), F.try_variant_get(v, "$", "string"))


def as_digits(v: Column, t: Column, n: Column) -> Column:
    """An order id as text, whether the feed sent a string or the whole number ``n``."""
    return F.when(is_string(t), F.try_variant_get(v, "$", "string")).otherwise(n.cast("string"))


def truthy(v: Column, t: Column) -> Column:
    """Truthiness of a JSON value: false, null, 0, "", [] and {} are false.

    Every other value is true, the strings "0" and "false" included. A
    missing key gives NULL.
    """
    empty_array = t == "ARRAY<VOID>"
    size = F.when(t.startswith("ARRAY<"), F.size(F.try_variant_get(v, "$", "array<variant>")))
    return (
        F.when(v.isNull(), F.lit(None).cast("boolean"))
        .when(t == "VOID", F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(is_number(t), F.try_variant_get(v, "$", "double") != 0)
        .when(t == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(empty_array, F.lit(False))
        .when(t.startswith("ARRAY<"), size > 0)
        .when(t == "OBJECT<>", F.lit(False))
        .otherwise(F.lit(True))
    )
