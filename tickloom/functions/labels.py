"""Display formatting for prices, percentages and coin names. Non-finite numbers become null."""

from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_number,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    lower,
    overlay,
    printf,
    reflect,
    repeat,
    replace,
    rint,
    rpad,
    sequence,
    split,
    substr,
    substring_index,
    transform,
    upper,
    when,
)

from tickloom.defaults import LOW_PRICE_DECIMALS, PRICE_DECIMALS
from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.functions.numbers import is_finite, round_exact

_DOUBLE_DIGITS = 17


def format_with_price_precision(
    is_low_price: ColumnOrName, formatter: Callable[[int], Column]
) -> Column:
    """Apply `formatter` with low-price precision, or the default if the flag is false or null."""
    low_price_label = when(as_column(is_low_price), formatter(LOW_PRICE_DECIMALS))
    return low_price_label.otherwise(formatter(PRICE_DECIMALS))


def format_fixed(value: ColumnOrName, places: int, ties_to_even: bool = True) -> Column:
    """Format as `1234.50`, without thousands separators, rounding the exact binary value."""
    magnitude = F.abs(value)
    small_text = replace(
        format_number(round_exact(magnitude, places, ties_to_even), places), lit(",")
    )
    large_text = _format_exact_digits(magnitude, places, ties_to_even)
    return _add_sign(value, when(magnitude < 2.0**30, small_text).otherwise(large_text))


def format_dollars(value: ColumnOrName, places: int) -> Column:
    """Format as `$1,234.50`, rounding the decimal form half away from zero to match browsers."""
    formatted = format_number(F.round(F.abs(value), places), places)
    return _add_sign(value, concat(lit("$"), formatted))


def format_shortest_decimal(value: ColumnOrName) -> Column:
    """Format as the shortest decimal that round-trips, with no exponent or trailing `.0`."""
    magnitude = F.abs(value)
    candidates = transform(
        sequence(lit(0), lit(_DOUBLE_DIGITS - 1)),
        lambda decimals: printf(format_string("%%.%de", decimals), magnitude),
    )
    scientific = get(
        F.filter(candidates, lambda text: text.try_cast("double") == magnitude), 0
    )
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    point_pos = substring_index(scientific, "e", -1).try_cast("int") + 1
    unsigned = (
        when(point_pos <= 0, concat(lit("0."), repeat(lit("0"), -point_pos), digits))
        .when(point_pos >= length(digits), rpad(digits, point_pos, "0"))
        .otherwise(overlay(digits, lit("."), point_pos + 1, 0))
    )
    return _add_sign(value, unsigned)


def sentence_case(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))


def capitalize_words(text: ColumnOrName) -> Column:
    """Uppercase the first character and any after a space or hyphen; leave the rest unchanged."""
    words = transform(
        split(text, "(?<=[ -])"),
        lambda word: concat(upper(left(word, lit(1))), substr(word, lit(2))),
    )
    return array_join(words, "")


def pad_right(text: ColumnOrName, width: int) -> Column:
    """Pad with spaces to `width`. Unlike `rpad`, this never truncates a longer string."""
    return rpad(text, greatest(length(text), lit(width)), " ")


def fill_template(template: str, *values: Column) -> Column:
    """Replace each `{}` with a value. Unlike a format string, the template is parsed only once."""
    first, *rest = map(lit, template.split("{}"))
    return concat(first, *chain.from_iterable(zip(values, rest, strict=True)))


def _add_sign(value: ColumnOrName, unsigned: Column) -> Column:
    sign = when(as_column(value) < 0, "-").otherwise("")
    return when(is_finite(value), concat(sign, unsigned))


def _format_exact_digits(magnitude: Column, places: int, ties_to_even: bool) -> Column:
    """Format a large double exactly, as Spark's shortest-decimal formatting drops its last digits.

    The fractional part of a large double has so few bits that scaling it is exact.
    """
    scaled = magnitude % 1 * 10**places
    fraction_units = (rint(scaled) if ties_to_even else scaled + 0.5).try_cast("bigint")
    with_carry = magnitude.try_cast("bigint") + (fraction_units == 10**places).cast(
        "bigint"
    )
    overflow_digits = reflect(lit("scala.math.BigDecimal"), lit("exact"), magnitude)
    int_part = coalesce(
        when(magnitude < 2.0**63, with_carry.cast("string")), overflow_digits
    )
    return format_string(f"%s.%0{places}d", int_part, fraction_units % 10**places)
