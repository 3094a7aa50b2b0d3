"""Numeric string parsing. Invalid input becomes null instead of raising, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegralType

from tillbook.functions.money import finite_or_null, from_number, is_money

# Stricter than Spark's cast, which also accepts 'NaN', 'Infinity', '1d' and hexadecimal.
_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_PLAIN_NUMBER_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]*)? *\z"


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a finite decimal with optional sign, fraction, exponent and surrounding spaces as ``data_type``.

    Integer types truncate towards zero, so '3.7' becomes 3. Out-of-range values become null.
    """
    if isinstance(data_type, IntegralType):
        # Neither branch converts via double, which would lose precision on long digit strings.
        integer_part = F.substring_index(text, ".", 1).try_cast(data_type)
        truncated = (
            parse_number(text, DecimalType(38, 18)).try_cast("long").try_cast(data_type)
        )
        return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), integer_part).otherwise(
            truncated
        )
    if is_money(data_type):
        is_parseable = parse_number(text, DoubleType()).isNotNull()
        # Totals that overflow a double are serialized as 'Infinity'.
        return F.when(
            is_parseable | text.isin("Infinity", "-Infinity"), from_number(text)
        )
    number = text.cast("double")
    if isinstance(data_type, DecimalType):
        # Guard the decimal cast, which takes minutes on extreme exponents such as 1e-999999999.
        return F.when(
            text.rlike(_NUMBER_PATTERN),
            F.when(number == 0, "0").otherwise(text).try_cast(data_type),
        )
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(number))


def shifted_decimal(number: Column, places: Column, scale: int) -> Column:
    """Multiply a double's shortest decimal form by ``10 ** places`` at ``scale``. Magnitudes >= 10,000 become null."""
    parts = F.split(number.cast("string"), "E")
    exponent = F.coalesce(F.get(parts, 1).cast("int"), F.lit(0)) + places
    return F.concat_ws("E", parts[0], exponent).try_cast(DecimalType(scale + 4, scale))
