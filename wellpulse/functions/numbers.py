"""Floating-point checks and human-readable number formatting."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare values to thresholds at this precision so that summation order cannot change the result.
COMPARISON_DECIMALS = 9

# SI prefixes for positive and negative powers of 1000.
LARGE_PREFIXES = ("k", "M", "G", "T", "P", "E", "Z", "Y")
SMALL_PREFIXES = ("m", "u", "n", "p", "f", "a", "z", "y")


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); null for null."""
    return (value > -math.inf) & (value < math.inf)


def round_for_comparison(value: Column, decimals: int = COMPARISON_DECIMALS) -> Column:
    """Round ``value`` to the precision used for threshold comparisons."""
    return F.round(value, decimals)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, counting other rows as 0."""
    return F.sum(F.when(condition, value).otherwise(0))


@dataclass(frozen=True)
class ColorScale:
    """A base color and ``(threshold, color)`` steps in ascending order."""

    base: str
    steps: Sequence[tuple[float, str]]

    def color(self, value: Column) -> Column:
        """Return the color of the highest threshold that ``value`` reaches; null for null."""
        # Lowering each threshold by half a unit in the last compared decimal place is equivalent
        # to rounding the value, and avoids decimal arithmetic.
        tolerance = 0.5 * 10**-COMPARISON_DECIMALS
        color = F.when(value.isNull(), None)
        for threshold, color_name in reversed(self.steps):
            color = color.when(value >= threshold - tolerance, color_name)
        return color.otherwise(self.base)


def format_significant(value: Column) -> Column:
    """Format ``value`` like C's ``%.4g``, with null and NaN as NaN and infinities as +Inf/-Inf."""

    def format_value(number: Column) -> Column:
        # Java prints too few digits of the very smallest numbers, so those are scaled up first.
        exponent_shift = F.when((F.abs(number) < 1e-310) & (number != 0), 20).otherwise(
            0
        )
        scientific = _format_scientific(number * F.pow(10, exponent_shift))
        formatted = F.when(
            is_finite(number),
            _let(scientific, lambda text: _format_general(text, exponent_shift)),
        )
        return formatted.when(number == math.inf, "+Inf").when(
            number == -math.inf, "-Inf"
        )

    return F.coalesce(_let(value, format_value), F.lit("NaN"))


def humanize(value: Column) -> Column:
    """Format ``value`` with four significant digits and an SI prefix, e.g. 1234.56 as 1.235k."""
    is_large = F.abs(value) >= 1

    def rescale(acc: Column, prefix: Column) -> Column:
        magnitude = F.abs(acc.number)
        number = F.when(is_large, acc.number / 1000).otherwise(acc.number * 1000)
        needs_scaling = F.when(is_large, magnitude >= 1000).otherwise(magnitude < 1)
        rescaled = F.struct(number.alias("number"), prefix.alias("prefix"))
        return F.when(
            needs_scaling & (magnitude > 0) & is_finite(magnitude), rescaled
        ).otherwise(acc)

    return F.aggregate(
        F.when(is_large, F.lit(list(LARGE_PREFIXES))).otherwise(
            F.lit(list(SMALL_PREFIXES))
        ),
        F.struct(value.alias("number"), F.lit("").alias("prefix")),
        rescale,
        lambda acc: F.concat(format_significant(acc.number), acc.prefix),
    )


def humanize_percentage(value: Column) -> Column:
    """Format a fraction as a percentage with four significant digits, e.g. 0.0123 as 1.23%."""
    return F.concat(format_significant(value * 100), F.lit("%"))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _format_number(number: Column, pattern: str) -> Column:
    return F.call_function("format_number", number, F.lit(pattern))


def _format_scientific(number: Column) -> Column:
    # Java applies half-even rounding to whole numbers such as 12345 only for integer types.
    is_integer = F.abs(number).between(1e4, 9.2e18) & (F.rint(number) == number)
    return F.when(
        is_integer, _format_number(number.try_cast("long"), "0.000E0")
    ).otherwise(_format_number(number, "0.000E0"))


def _format_general(scientific: Column, exponent_shift: Column) -> Column:
    mantissa = F.substring_index(scientific, "E", 1).try_cast("double")
    exponent = F.substring_index(scientific, "E", -1).try_cast("int") - exponent_shift
    fixed_point = _format_number(scientific.try_cast("double"), "0.#######")
    with_exponent = F.concat(
        _format_number(mantissa, "0.###"), F.format_string("e%+03d", exponent)
    )
    return F.when(exponent.between(-4, 3), fixed_point).otherwise(with_exponent)
