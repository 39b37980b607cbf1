"""Numeric parsing, validation and binning expressions. None of them raise, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value.cast("double")) < float("inf"), value)


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a string as an ``int``, ``bigint`` or finite ``double``, returning null if it is invalid.

    Surrounding spaces are ignored. The regex rejects input that a plain cast would accept, such as tabs, ``1.5f``
    or ``NaN``.
    """
    if data_type == "double":
        return F.when(
            text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type))
        )
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_to_multiple(value: Column, width: int) -> Column:
    """Round an integer down to the nearest multiple of ``width``, returning a bigint."""
    long_value = value.cast("bigint")
    return long_value - F.pmod(long_value, F.lit(width))


def decimal_mean(value: Column, scale: int) -> Column:
    """Average the finite doubles in a group, rounding half away from zero to ``scale`` decimal places.

    Summing as decimals prevents floating-point error from rounding down a mean such as 1.005. Groups with a value
    that overflows the decimal type fall back to a floating-point average.
    """
    value = finite_or_null(value)
    decimal_value = value.try_cast("decimal(30, 15)")
    return F.when(
        F.count(decimal_value) == F.count(value),
        F.round(F.avg(decimal_value), scale).cast("double"),
    ).otherwise(F.round(F.avg(value), scale))


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of two non-null columns per group, or null if either is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
