"""User-facing exceptions for actionable job failures."""


class ShopstrataError(Exception):
    """Base class of the errors raised by this library."""


class MissingInputError(ShopstrataError):
    """A table or column that the job reads does not exist."""


class SettingsError(ShopstrataError):
    """A session setting, job option or settings table is invalid."""


class SegmentationError(ShopstrataError):
    """The customers cannot be divided into the requested number of non-empty clusters."""


class ConcurrentRunError(ShopstrataError):
    """Another run committed to the same output folder first."""
