"""User-facing exceptions raised by jobs."""


class TallygradError(Exception):
    """Base class for all errors explicitly raised by this package."""


class SettingsError(TallygradError, ValueError):
    """A parameter is out of range, or does not match the run being resumed."""


class MalformedInputError(TallygradError):
    """A reader in strict mode found a malformed line that would otherwise be quarantined."""


class OutputExistsError(TallygradError):
    """The output directory already exists. Existing output is never overwritten."""


class DivergenceError(TallygradError):
    """Training produced a non-finite value or failed to converge."""


class SparseIdsError(TallygradError):
    """Ids are so sparse that a dense matrix file would be almost entirely zero padding."""
