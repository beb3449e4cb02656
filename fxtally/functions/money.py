"""Exact arithmetic on amounts and rates.

Monetary values stay decimal once parsed, so results are unaffected by floating-point rounding or
the order in which partitions are summed. They are cast to ``double`` only on output.

Long expressions take column names and are written in SQL, so building them takes one JVM call
instead of hundreds. Streaming jobs rebuild them for every micro-batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fxtally.schemas import MONEY, NUMBER, quoted

BASE_CURRENCY = "GBP"
REPORTING_CURRENCY = "EUR"
INCOMING, OUTGOING = "in", "out"
RATE_DECIMALS = 3
_MAX_RATE_DECIMALS = 12
_SIGNED_AMOUNT = f"if(transaction_type <=> '{OUTGOING}', -amount, amount)"


def rounded_quotient(
    numerator: str, denominator: str, decimals: int = RATE_DECIMALS
) -> Column:
    """Divide two ``NUMBER`` values, rounding half away from zero. Return null if ``denominator`` is 0.

    Decimal division rounds implicitly, and double rounding can give the wrong result near a tie.
    This uses integer long division instead, truncated one digit beyond the requested scale.
    """
    if not 0 <= decimals <= _MAX_RATE_DECIMALS:
        raise ValueError(
            f"decimals must be between 0 and {_MAX_RATE_DECIMALS}, not {decimals}"
        )
    places = decimals + 1
    dividend = _to_millionths_sql(numerator)
    divisor = f"nullif({_to_millionths_sql(denominator)}, 0)"
    integer_part = f"({dividend} DIV {divisor})::decimal({NUMBER.precision},0)"
    fraction_digits = (
        f"({dividend} % {divisor} * {10**places}BD DIV {divisor})::decimal({places},0)"
    )
    fraction = f"round({fraction_digits} * 1E-{places}BD, {decimals})"
    return F.expr(
        f"({integer_part} + {fraction})::decimal({NUMBER.precision + decimals},{decimals})"
    )


def converted(amount: str, rate: str) -> Column:
    """Return ``amount * rate``, rounded half away from zero to the rate's three decimal places.

    The full product can have 39 digits, one more than Spark's maximum precision. The integer part
    of the amount needs no rounding, so it is multiplied separately.
    """
    integer_part = f"bigint({amount})::decimal({NUMBER.precision - NUMBER.scale},0)"
    fraction = (
        f"({amount} - {integer_part})::decimal({NUMBER.scale + 1},{NUMBER.scale})"
    )
    return F.expr(
        f"({integer_part} * {rate} + round({fraction} * {rate}, {MONEY.scale}))::{MONEY.simpleString()}"
    )


def is_outgoing() -> Column:
    """Return whether the transaction type is exactly ``out``. Never null."""
    return F.col("transaction_type").eqNullSafe(OUTGOING)


def signed_amount() -> Column:
    """Return the transaction amount, negated for outgoing transactions."""
    return F.expr(_SIGNED_AMOUNT)


def signed_amount_at(rate_col: str) -> Column:
    """Return the signed amount converted at the exchange rate in ``rate_col``."""
    return converted(_SIGNED_AMOUNT, rate_col)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_change(before: Column, after: Column) -> Column:
    return ratio(after - before, before) * 100


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, for consumers that expect floating point."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.expr(f"double({quoted(name)})") for name in decimal_columns}
    )


def _to_millionths_sql(number: str) -> str:
    return f"bigint({number}::{NUMBER.simpleString()} * {10**NUMBER.scale})"
