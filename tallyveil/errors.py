"""Exceptions that callers can handle."""


class TallyveilError(Exception):
    """Base class of every error raised by this library."""


class SourceError(TallyveilError):
    """A source is undeclared, missing or lacks a declared column."""


class UnknownModelError(TallyveilError):
    """A selected model is not defined in the project."""


class MissingRelationError(TallyveilError):
    """A required table or view has not been built in the target."""


class PublishError(TallyveilError):
    """A new version of a relation could not be published safely."""


class MaskingError(TallyveilError):
    """Masking cannot be applied for a tag or reader, so no data is written or shown."""


class QualityError(TallyveilError):
    """Rows failed the data quality checks required for publishing."""


class LateDataError(TallyveilError):
    """Rows arrived in a stream after the watermark had passed their event time."""
