"""Reading money and volume text as exact decimals."""

from pyspark.sql import Column, functions as F

from tradeflow.schemas import MONEY

# A number with a negative exponent; the group holds the exponent's digits.
_SMALL = r"^[\x00-\x20]*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)[eE]-0*([0-9]+)[\x00-\x20]*$"


def coerce_numeric(text: Column | str) -> Column:
    """Trade price or amount text as ``DECIMAL(38,8)``, NULL when malformed.

    The text, with surrounding white space ignored, must be a decimal number
    with an optional sign, fraction and exponent. It is rounded half up to
    8 places. ``NaN``, ``Infinity``, empty text, decimal commas and values with
    more than 30 integer digits give NULL instead of failing the job, which a
    plain cast would do under ANSI mode.

    A number whose exponent exceeds its digits by far is 0. It never reaches the
    cast, which takes minutes to round one with millions of places.
    """
    c = F.col(text) if isinstance(text, str) else text
    exponent = F.regexp_extract(c, _SMALL, 1)
    places = F.when(F.length(exponent) < 10, exponent.try_cast("int")).otherwise(F.lit(2**31 - 1))
    tiny = (exponent != "") & (places > F.length(c) + 9)
    small = F.contains(c, F.lit("e-")) | F.contains(c, F.lit("E-"))  # few: the pattern is left out for others
    return F.when(small, F.when(tiny, F.lit("0")).otherwise(c)).otherwise(c).try_cast(MONEY)
