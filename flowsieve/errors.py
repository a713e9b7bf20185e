"""Exceptions that callers can handle separately from Spark errors."""


class UntrainableDataError(ValueError):
    """The requested model cannot be trained on the data, e.g. only one label is present."""


class OutputConflictError(FileExistsError):
    """The output folder contains data that the job must not overwrite or append to."""
