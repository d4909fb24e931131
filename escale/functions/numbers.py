"""Expressions for numeric parsing, ratios, severity levels and formatting."""

from escale.functions.literals import first_match, literal
from escale.functions.text import strip_whitespace

# A plain decimal number. Spark's cast is more permissive: it also accepts '7d', '0x1p3' and 'inf'.
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

# Fast path for the common case, where a plain cast is correct and several times faster.
_DIGITS_ONLY_PATTERN = r"\A[0-9.]{1,99}+\z"


def is_finite(number: str) -> str:
    """Check whether the number is neither infinite nor NaN."""
    return f"abs({number}) < double('inf')"


def parse_number(column: str) -> str:
    """Parse a finite decimal number, ignoring surrounding whitespace; return null if invalid."""
    stripped = strip_whitespace(column)
    value = f"try_cast({stripped} AS double)"
    validated = f"if({stripped} RLIKE r'{_DECIMAL_PATTERN}' AND {is_finite(value)}, {value}, NULL)"
    return f"if({column} RLIKE r'{_DIGITS_ONLY_PATTERN}', try_cast({column} AS double), {validated})"


def finite_ratio(dividend: str, divisor: str) -> str:
    """Return the quotient, or null if it is undefined or overflows."""
    quotient = f"try_divide({dividend}, {divisor})"
    return f"if({is_finite(quotient)}, {quotient}, NULL)"


def ratio_or_zero(dividend: str, divisor: str) -> str:
    """Return the quotient, or 0 on division by zero or null input."""
    return f"coalesce(try_divide({dividend}, {divisor}), 0D)"


def percent(part: str, total: str, decimals: int | None = None) -> str:
    """Return `part` as a percentage of `total` (null if 0), optionally rounded half-even."""
    percentage = f"try_divide(100D * ({part}), {total})"
    return percentage if decimals is None else f"bround({percentage}, {decimals})"


def round_probability(probability: str, decimals: int) -> str:
    """Round a probability half-even in floating point, which is much faster than `bround`."""
    return f"rint({probability} * {10**decimals}) / {10**decimals}"


def level(score: str, warning: float, critical: float) -> str:
    """Classify a score as 'ok', 'warning' or 'critical'; thresholds are inclusive lower bounds."""
    return first_match(
        {
            "critical": f"{score} >= {literal(critical)}",
            "warning": f"{score} >= {literal(warning)}",
        },
        otherwise="ok",
    )


def format_or_na(number: str, pattern: str) -> str:
    """Format the number with a printf pattern, or return 'N/A' for null."""
    return f"if({number} IS NULL, 'N/A', format_string({literal(pattern)}, {number}))"
