"""Money arithmetic that is deterministic regardless of partitioning and never raises.

Prices arrive as doubles but are interpreted as their shortest decimal representation. Summing doubles
would make totals, ties and rounding depend on row order, and no decimal type covers the full double range.
An amount (``MONEY``) is therefore a struct representing ``exact + rest``:

- ``exact`` is a decimal with 18 integer and 18 fractional digits, enough scale for any price of a cent or more;
- ``rest`` is a double residual for values that do not fit, such as a line total of 1e30 or 1e-30, and is normally 0;
- ``nearest`` is their sum as a double. It is the first field, so amounts can be sorted and compared directly.

These functions reference their arguments many times, so pass named columns rather than nesting calls.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillbook.functions import ColumnOrName, as_column, built_once
from tillbook.schemas import MONEY

_EXACT_TYPE = MONEY["exact"].dataType.simpleString()
_DECIMAL_QUANTUM = Decimal("1e-18")
_MICROS_PER_EURO = 1e6
_MICRO = Decimal("0.000001")
# Integers below this bound are exactly representable as doubles.
_MAX_MICROS = 1e15
_SUM_FIELDS = ["euros", "micros", "picos", "attos", "rest", "estimate"]


def is_money(data_type: DataType) -> bool:
    """Return whether the data type is a ``MONEY`` struct."""
    return isinstance(data_type, StructType) and data_type.names == MONEY.names


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < math.inf, number)


def null_to_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def exact_micros(quantity: Column, price: Column) -> Column:
    """Compute ``quantity * price`` in micros (millionths of a euro) as an integer-valued double.

    Null if precision could be lost: a fractional quantity, over six decimal places, or a total of a billion or more.
    """
    price_micros = F.rint(price * _MICROS_PER_EURO)
    micros = price_micros * quantity
    return F.when(
        (price_micros / _MICROS_PER_EURO == price)
        & (F.abs(micros) < _MAX_MICROS)
        & (quantity % 1 == 0),
        micros,
    )


@built_once
def line_total(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "price"
) -> Column:
    """Return the double nearest to ``quantity * price`` (3 x 0.1 is 0.3), or null without a quantity or finite price."""
    quantity = as_column(quantity)
    price = as_column(price)
    candidates = (
        exact_micros(quantity, price) / _MICROS_PER_EURO,
        _decimal_line_total(quantity, price),
        quantity * finite_or_null(price),
    )
    # Adding zero normalizes -0.0 (from a returned free item) to 0.0.
    return F.coalesce(*(candidate.cast("double") for candidate in candidates)) + 0.0


@built_once
def sum_of_lines(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "price"
) -> Column:
    """Aggregate ``quantity * price`` into a struct of partial sums for ``with_amounts`` to combine.

    Casting every price to decimal, or even using a decimal accumulator, costs more than the rest of the
    scan. Decimal multiplication is therefore only a fallback for ``exact_micros``, and lines are summed
    as integers: whole euros and three groups of six decimal digits, which trillions of rows cannot overflow.
    """
    quantity = as_column(quantity)
    price = as_column(price)
    micros = exact_micros(quantity, price).cast("long")
    approx_total = quantity * finite_or_null(price)
    decimal_total = F.when(
        micros.isNull() & approx_total.isNotNull(), _decimal_line_total(quantity, price)
    )
    rest = F.sum(F.when(decimal_total.isNull() & micros.isNull(), approx_total))
    euros = F.try_sum(
        F.coalesce(decimal_total.cast("long"), _div(micros, 10**6), F.lit(0))
    )
    scaled_fraction = (decimal_total % 1).cast("decimal(18,18)") * 10**18
    fraction_digits = F.coalesce(
        scaled_fraction.cast("long"), micros % 10**6 * 10**12, F.lit(0)
    )
    fraction_sums = (
        F.sum(_div(fraction_digits, 10**shift) % 10**6) for shift in (12, 6, 0)
    )
    return F.struct(
        *(
            part.alias(name)
            for name, part in zip(
                _SUM_FIELDS, [euros, *fraction_sums, rest, F.sum(approx_total)]
            )
        )
    )


@built_once
def sum_of_prices(price: ColumnOrName = "price") -> Column:
    """Aggregate finite unit prices into partial sums for ``with_amounts``."""
    return sum_of_lines(F.lit(1), price)


def with_amounts(totals: DataFrame) -> DataFrame:
    """Convert each ``sum_of_lines`` column to an amount, or null if no line had both a quantity and a price."""
    sum_columns = [
        field.name
        for field in totals.schema
        if getattr(field.dataType, "names", None) == _SUM_FIELDS
    ]
    return totals.withColumns({name: _amount_from_sums(name) for name in sum_columns})


@built_once
def total(amount: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum amounts as an aggregate, or as a window function if ``over`` is given. Return null if there are none."""
    nearest, exact, rest = _amount_fields(amount)
    sums = F.try_sum(exact), F.sum(rest), F.sum(nearest)
    return _finalize_amount(*(part.over(over) if over else part for part in sums))


def add_amounts(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two amounts."""
    nearest, exact, rest = (
        a + b for a, b in zip(_amount_fields(left), _amount_fields(right))
    )
    return _finalize_amount(exact, rest, nearest)


def negate(amount: ColumnOrName) -> Column:
    """Negate an amount."""
    return F.when(
        F.isnotnull(amount), _make_amount(*(-part for part in _amount_fields(amount)))
    )


@built_once
def times(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Multiply an amount by an integer."""
    (nearest, exact, rest), count = _amount_fields(amount), as_column(count)
    # Multiplying decimals this wide directly would make Spark reduce the result's scale to six.
    factor = count.cast("decimal(19,0)")
    fraction = F.pmod(exact, F.lit(1)).cast("decimal(18,18)")
    integer_part, fraction_part = (
        F.try_multiply(part, factor).try_cast(_EXACT_TYPE)
        for part in (F.floor(exact), fraction)
    )
    product = _finalize_amount(
        integer_part + fraction_part, rest * count, nearest * count
    )
    return (
        F.when(count == 1, as_column(amount))
        .when(count == 0, zero())
        .otherwise(product)
    )


@built_once
def mean(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an amount by an integer, carrying the remainder into ``rest``. Return null if ``count`` is zero."""
    (nearest, exact, rest), count = _amount_fields(amount), F.nullifzero(count)
    divisor = count.cast("decimal(18,0)")
    remainder = exact % (divisor * _DECIMAL_QUANTUM)
    return _finalize_amount(
        (exact - remainder) / divisor, (rest + remainder) / count, nearest / count
    )


@built_once
def zero() -> Column:
    """Return a zero amount."""
    return _make_amount(F.lit(0.0), F.lit(0).cast(_EXACT_TYPE), F.lit(0.0))


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Replace a null amount with zero."""
    return F.coalesce(amount, zero())


def as_double(amount: ColumnOrName) -> Column:
    """Convert an amount to the nearest double."""
    return as_column(amount)["nearest"]


def from_number(number: Column) -> Column:
    """Convert a number or numeric string to an amount."""
    nearest = number.cast("double")
    # Guard the decimal cast, which takes minutes on extreme exponents such as 1e-999999999.
    decimal = F.when(F.abs(nearest).between(1e-18, 1e18), number.try_cast(_EXACT_TYPE))
    return _finalize_amount(F.when(decimal == nearest, decimal), F.lit(0.0), nearest)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two amounts as a double, or null if ``denominator`` is zero."""
    return F.try_divide(as_double(numerator), as_double(denominator))


@built_once
def round_money(amount: ColumnOrName) -> Column:
    """Round an amount to whole cents using half-even (banker's) rounding."""
    nearest, exact, rest = _amount_fields(amount)
    is_rest_out_of_range = ~(F.abs(rest) < 1e17)
    # Preserve the sign of a tiny residual, since it still breaks a tie at exactly half a cent.
    adjustment = (
        F.when(is_rest_out_of_range, 0)
        .when(F.abs(rest) < 1e-18, F.signum(rest) * 1e-19)
        .otherwise(rest)
    )
    rounded = F.bround(exact + adjustment.cast("decimal(36,19)"), 2)
    return _finalize_amount(
        rounded, F.when(is_rest_out_of_range, rest).otherwise(0.0), nearest
    )


@built_once
def as_text(amount: ColumnOrName) -> Column:
    """Serialize an amount at full precision without trailing zeros, or as its nearest double if ``rest`` is nonzero."""
    nearest, exact, rest = _amount_fields(amount)
    digits = F.regexp_replace(exact.cast("string"), r"(\.[0-9]+?)0+\z", "$1")
    return F.when(rest == 0, digits).otherwise(nearest.cast("string"))


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount for display, such as ``1234.50€``."""
    nearest, exact, rest = _amount_fields(amount)
    digits = F.when(rest == 0, F.bround(exact, 2).cast("string")).when(
        rest != 0, F.format_string("%.2f", nearest)
    )
    return F.concat(digits, F.lit("€"))


@built_once
def _amount_from_sums(name: str) -> Column:
    euros, micros, picos, attos, rest, estimate = (
        F.col(name)[part] for part in _SUM_FIELDS
    )
    sub_micro_part = (picos * _MICRO**2).cast(_EXACT_TYPE) + (
        attos * _DECIMAL_QUANTUM
    ).cast(_EXACT_TYPE)
    general_amount = _finalize_amount(
        (euros + micros * _MICRO).try_cast(_EXACT_TYPE) + sub_micro_part,
        null_to_zero(rest),
        estimate,
    )
    # Fast path: gives the same result much more cheaply, which matters for per-buyer totals.
    total_micros = euros * 10**6 + micros
    fast_amount = _make_amount(
        total_micros / _MICROS_PER_EURO,
        (total_micros * _MICRO).cast(_EXACT_TYPE),
        F.lit(0.0),
    )
    use_fast_path = (
        rest.isNull()
        & (picos == 0)
        & (attos == 0)
        & (F.abs(euros) < _MAX_MICROS / _MICROS_PER_EURO)
    )
    return F.when(use_fast_path & estimate.isNotNull(), fast_amount).otherwise(
        general_amount
    )


def _decimal_line_total(quantity: Column, price: Column) -> Column:
    """Compute ``quantity * price`` from their shortest decimal forms, or null if it does not fit in ``exact``."""

    def multiply_as(quantity_type: str, price_type: str) -> Column:
        decimal_quantity = quantity.try_cast(quantity_type)
        decimal_price = price.try_cast(price_type)
        return F.when(
            (decimal_quantity == quantity) & (decimal_price == price),
            (decimal_quantity * decimal_price).try_cast(_EXACT_TYPE),
        )

    # The operands share 38 digits of precision. A double has 17, so a price of a billion needs a scale of at most 8.
    return F.coalesce(
        multiply_as("decimal(10,0)", "decimal(27,18)"),
        multiply_as("decimal(10,0)", "decimal(27,8)"),
        F.when(
            ~F.typeof(quantity).isin("int", "bigint"),
            multiply_as("decimal(19,9)", "decimal(18,9)"),
        ),
    )


def _div(number: Column, divisor: int) -> Column:
    return F.call_function("div", number, F.lit(divisor))


def _amount_fields(amount: ColumnOrName) -> list[Column]:
    amount = as_column(amount)
    return [amount[name] for name in MONEY.names]


def _make_amount(nearest: Column, exact: Column, rest: Column) -> Column:
    return F.struct(nearest.alias("nearest"), exact.alias("exact"), rest.alias("rest"))


def _finalize_amount(exact: Column, rest: Column, estimate: Column) -> Column:
    """Build the amount ``exact + rest``, using ``estimate`` on decimal overflow. Return null if ``estimate`` is null."""
    exact = exact.try_cast(_EXACT_TYPE)
    amount = _make_amount(
        F.coalesce(exact + rest, estimate),
        null_to_zero(exact),
        F.nvl2(exact, rest, estimate),
    )
    return F.when(estimate.isNotNull(), amount)
