"""Required-column validation for data sources."""

from collections.abc import Collection, Iterable


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def require_columns(
    actual: Collection[str], expected: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError` if any expected columns are missing, listing all of them."""
    missing = [name for name in expected if name not in actual]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")
