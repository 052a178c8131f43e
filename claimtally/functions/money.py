"""Monetary arithmetic. Amounts stay decimal, so cents and rounding are exact."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"

# A one-cent difference is treated as rounding error and needs no follow-up.
TOLERANCE = Decimal("0.01")


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0.00."""
    return F.coalesce(amount, F.lit(Decimal("0.00")))


def cast_to_total(amount: Column | str) -> Column:
    """Cast an amount to the type used for report totals, replacing null with 0.00."""
    return zero_if_null(amount).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0.00 if there are none."""
    return cast_to_total(F.sum(amount))


def variance(billed_col: str = "billed_amount") -> Column:
    """Return the billed amount minus a remittance's paid and denied amounts. Adjustments are excluded."""
    return (
        F.col(billed_col) - zero_if_null("paid_amount") - zero_if_null("denied_amount")
    )


def applied_amount() -> Column:
    """Return the total a remittance applies to its claim's balance: paid, denied and adjusted amounts."""
    return (
        zero_if_null("paid_amount")
        + zero_if_null("denied_amount")
        + zero_if_null("adjusted_amount")
    )


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Return the exact quotient rounded half away from zero, or null if the divisor is 0.

    Decimal division already rounds, and double rounding can turn 0.00499999999 into 0.01. Subtracting the
    remainder first truncates the quotient to ``scale + 1`` decimal places, so it is rounded only once.
    """
    scaled = dividend.cast("decimal(38,6)") * 10 ** (scale + 1)
    divisor = divisor.cast("decimal(38,6)")
    truncated = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return F.round(truncated / 10 ** (scale + 1), scale)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, or null if ``total`` is 0."""
    return rounded_quotient(part * 100, total, 2).cast(TOTAL_TYPE)


def share(part: Column, total: Column) -> Column:
    """Return ``part / total`` as an unrounded double, or null if ``total`` is 0."""
    return F.try_divide(part.cast("double"), total.cast("double"))
