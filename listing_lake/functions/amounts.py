"""Parsers for numeric fields that the listing service returns as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.functions.columns import ColumnOrName, as_column

_DIGITS = r"\A[0-9]{1,12}\z"
_POSITIVE_DIGITS = r"\A(?!0+\z)[0-9]{1,12}\z"

# Brazilian notation: "72,5", "450.000" or "R$ 450.000,00", with an optional unit.
_PLAIN = r"[0-9]++(?:[.,][0-9]{1,2})?"
_GROUPED = r"[0-9]{1,3}(?:\.[0-9]{3})++(?:,[0-9]{1,2})?"
_FORMATTED_AMOUNT = rf"\A *+(?:R\$)? *+({_PLAIN}|{_GROUPED}) *+(?:m²)? *+\z"
_GROUP_SEPARATOR = r"\.(?=[0-9]{3})"


def is_amount(text: ColumnOrName) -> Column:
    """Check whether the text is a positive integer of 1 to 12 ASCII digits."""
    return as_column(text).rlike(_POSITIVE_DIGITS)


def amount(text: ColumnOrName) -> Column:
    """Cast the text to bigint if it passes ``is_amount``; otherwise return null."""
    text = as_column(text)
    return F.when(is_amount(text), text.try_cast("bigint"))


def amount_or_zero(text: ColumnOrName) -> Column:
    """Parse like ``amount`` but accept zero, which is a valid value for fees."""
    text = as_column(text)
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def written_decimal(text: ColumnOrName) -> Column:
    """Parse a price or area in Brazilian notation as decimal(14,2); return null if invalid."""
    number = F.regexp_replace(
        F.regexp_extract(text, _FORMATTED_AMOUNT, 1), _GROUP_SEPARATOR, ""
    )
    return F.translate(number, ",", ".").try_cast("decimal(14,2)")


def postcode(text: ColumnOrName) -> Column:
    """Strip hyphens from a postcode; return null unless the result is exactly eight digits."""
    digits = F.replace(text, F.lit("-"))
    return F.when(digits.rlike(r"\A[0-9]{8}\z"), digits)
