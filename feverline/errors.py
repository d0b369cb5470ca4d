"""Errors that a user can fix by changing a path, a table or a setting."""


class FeverlineError(Exception):
    """Base class for errors that the CLI prints without a traceback."""


class MissingInputError(FeverlineError, FileNotFoundError):
    """An input path does not exist or contains no data files."""


class SchemaError(FeverlineError, ValueError):
    """A table is missing required columns."""


class UnsafeOutputError(FeverlineError, FileExistsError):
    """Writing to an output path would overwrite data other than a previous result."""


class SettingError(FeverlineError, RuntimeError):
    """A required Spark setting is missing, or a job option is invalid."""
