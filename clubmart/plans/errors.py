"""Load exceptions and warnings. An error's ``number`` identifies its type in the error log."""


class MartError(RuntimeError):
    """Base class for data validation errors that prevent the mart from being published."""

    number = 50000


class BadDateKeyError(MartError):
    """A training sale has a start or end date key that is not a valid date."""

    number = 50001


class KeyViolationError(MartError):
    """The mart would contain a duplicate key or reference a club that does not exist."""

    number = 50002


class LoadFailedError(RuntimeError):
    """A load was aborted and logged; the previous mart version remains published."""


class LoadRejectedWarning(UserWarning):
    """A query fell back to the previous mart version because its load rejected the data."""
