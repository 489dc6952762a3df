"""Data quality errors that fail a job before it publishes incorrect output."""


class CountMismatch(RuntimeError):
    """Raised when row counts do not reconcile, indicating dropped or duplicated rows."""


def require_same_count(description: str, actual: int, expected: int) -> None:
    """Raise `CountMismatch` unless ``actual`` equals ``expected``."""
    if actual != expected:
        raise CountMismatch(f"{description}: found {actual}, expected {expected}")
