"""Strict text-to-number coercion and the money arithmetic of a sales line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import SPACE_CLASS
from tillroll.schemas import AMOUNT_TYPE, PRICE_TYPE

# White space of any kind, then an optional sign, ASCII digits with an optional point and fraction (or a point
# and digits), optional exponent, white space.  Rejects forms a plain cast would accept,
# such as '5d', '0x1p3', 'inf', 'NaN' and '1,000', and every placeholder
# token for a missing value.
NUMBER_PATTERN = rf"^{SPACE_CLASS}*+([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){SPACE_CLASS}*+\z"

_TWO_POW_63 = float(2**63)


def _number_text(c: Column | str) -> Column:
    """The stripped text when it has the shape of a number, else empty or NULL, which no number type takes."""
    return F.regexp_extract(c, NUMBER_PATTERN, 1)


def coerce_number(c: Column | str) -> Column:
    """Text to double; NULL when missing, malformed or infinite ('1e999')."""
    v = _number_text(c).try_cast("double")
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def coerce_quantity(c: Column | str) -> Column:
    """Quantity text to double; NULL also when its magnitude reaches 2^63."""
    v = _number_text(c).try_cast("double")
    return F.when(F.abs(v) < F.lit(_TWO_POW_63), v)


def coerce_price(c: Column | str) -> Column:
    """Price text to decimal(18,2).

    The exact decimal value of the text is rounded half away from zero to two
    places; NULL when malformed or too large for decimal(18,2).
    """
    return _number_text(c).try_cast(PRICE_TYPE)


def coerce_price_value(c: Column | str) -> Column:
    """Price text to double, NULL where coerce_price is NULL."""
    return F.when(coerce_price(c).isNotNull(), _number_text(c).try_cast("double"))


def whole_units(quantity: Column | str) -> Column:
    """Quantity truncated toward zero to a whole number of units."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return q.cast("long")


def line_amount(units: Column | str, price: Column | str) -> Column:
    """Units times catalogue price, exact, as decimal(38,2)."""
    u = F.col(units) if isinstance(units, str) else units
    p = F.col(price) if isinstance(price, str) else price
    return (u.cast("decimal(19,0)") * p).cast(AMOUNT_TYPE)
