"""The exception raised when a job's input or output fails validation."""


class DataCheckError(RuntimeError):
    """Raised when a data quality check fails. The job's output must not be used."""


def require_equal(check_name: str, expected: object, actual: object) -> None:
    """Raise DataCheckError if an output metric differs from the value expected from the input."""
    if expected != actual:
        raise DataCheckError(f"{check_name}: expected {expected}, found {actual}")
