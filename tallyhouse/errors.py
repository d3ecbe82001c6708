"""Exceptions for expected job failures."""


class TallyhouseError(Exception):
    """Base class for errors caused by the data or directories passed to the library."""


class IngestionError(TallyhouseError):
    """A source file or indicator series cannot be ingested."""


class DataQualityError(TallyhouseError):
    """A table violates a constraint that downstream jobs rely on."""


class QualityGateError(DataQualityError):
    """The fact table failed the quality gate check ``check_name``."""

    def __init__(self, check_name: str, violations: int):
        super().__init__(f"The check {check_name} found {violations} violations")
        self.check_name = check_name


class EmptyLoadError(DataQualityError):
    """A load has no fact rows, and empty loads are not allowed."""


class RowCountMismatchError(DataQualityError):
    """A transformation that must preserve the row count dropped or duplicated rows."""


class WarehouseError(TallyhouseError):
    """The stored warehouse has no finished load, or an outdated layout."""


class OutputError(TallyhouseError):
    """Writing to the output directory would overwrite data that the job did not create."""
