"""General-purpose Spark SQL expression builders.

Arguments are column names or SQL expressions. SQL strings are used instead of ``Column`` objects
because most expressions are repeated over dozens of columns, and a string needs only one JVM call.
All expressions are safe under ANSI mode and independent of the session time zone.
"""

import math
from collections.abc import Iterable, Mapping

DECIMAL_NUMBER = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def number(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Format a SQL string literal, escaping ``$`` to prevent ``${...}`` variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quoted(name: str) -> str:
    """Backtick-quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def string_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(text, values))


def isolate_codegen(expr: str) -> str:
    """Exclude a large expression from whole-stage code generation without changing its value.

    The JVM does not JIT-compile methods larger than 8,000 bytes, which makes a stage about ten
    times slower. The no-op lambda takes the projection out of whole-stage code generation; it is
    then compiled separately and split into as many small methods as needed.
    """
    return f"IF(exists(array(true), yes -> yes), {expr}, NULL)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null, since Spark treats them as ordinary values."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def parse_decimal(value: str) -> str:
    """Parse a string as a double; null unless the entire string is a decimal number."""
    return (
        f"IF({value} RLIKE {text(DECIMAL_NUMBER)}, try_cast({value} AS double), NULL)"
    )


def parse_integer(value: str, data_type: str) -> str:
    """Parse a string accepted by ``parse_decimal`` as an exact int or bigint.

    Fractional and out-of-range values become null.
    """
    as_decimal = f"try_cast({value} AS decimal(38, 18))"
    is_integer = (
        f"{as_decimal} % 1 = 0 AND double({as_decimal}) = {parse_decimal(value)}"
    )
    return f"IF({is_integer}, try_cast({as_decimal} AS {data_type}), NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 when the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for each row."""
    return (
        "("
        + (" + ".join(f"IF({condition}, 1, 0)" for condition in conditions) or "0")
        + ")"
    )


def has_null(array: str) -> str:
    """Check whether a numeric array contains a null. Unlike ``exists``, this supports codegen."""
    return f"(array_contains({array}, double('nan')) IS NULL)"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true."""
    names = (
        f"IF({condition}, {text(name)}, NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(names)}))"


def indicator(condition: str) -> str:
    """Encode a condition as 1.0 if true and 0.0 if false or null."""
    return f"IF({condition}, 1D, 0D)"


def clip(value: str, lower: float | None, upper: float | None) -> str:
    """Clip a value to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    bounds = [
        (op, number(bound))
        for op, bound in zip("<>", (lower, upper))
        if bound is not None
    ]
    branches = " ".join(
        f"WHEN {value} {op} {bound} THEN {bound}" for op, bound in bounds
    )
    return f"CASE {branches} ELSE {value} END" if bounds else f"double({value})"


def sigmoid(value: str) -> str:
    """Apply the logistic function, which saturates at exactly 0 and 1 without producing NaN."""
    return f"(1D / (1D + exp(-({value}))))"


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even using only double arithmetic."""
    return f"(rint({value} * 1e{decimals}) / 1e{decimals})"


def equal_width_bin(value: str, low: str, high: str, num_bins: int) -> str:
    """Compute the 0-based bin index of a value in ``[low, high]``; ``high`` is in the last bin."""
    position = safe_divide(f"({value} - {low}) * {num_bins}", f"{high} - {low}")
    return f"IF({value} IS NULL, NULL, int(least(floor({position}), {num_bins - 1})))"


def random_bits(seed: int, salt: str, *keys: str) -> str:
    """Hash a row's keys to a pseudorandom bigint that is stable across reruns and task retries.

    Different salts give independent draws. Distinct values of a single bigint key never
    collide, because the hash permutes the 64-bit integers.
    """
    return f"xxhash64({seed}L, {text(salt)}, {', '.join(keys)})"


def random_fraction(seed: int, salt: str, *keys: str) -> str:
    """Scale ``random_bits`` to a uniform value in [0, 1)."""
    return (
        f"(shiftrightunsigned({random_bits(seed, salt, *keys)}, 11) / {number(2**53)})"
    )


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC calendar date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def has_multiple_values(value: str) -> str:
    """Check whether a group has multiple distinct values. Unlike a variance test, this is exact."""
    return f"coalesce(min({value}) < max({value}), false)"


def sample_variance(value: str) -> str:
    """Compute a group's sample variance: exactly 0 if constant, null for fewer than two values."""
    return f"(var_samp({value}) * {indicator(has_multiple_values(value))})"
