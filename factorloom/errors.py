"""Exceptions that callers may want to handle."""


class NoDataError(ValueError):
    """Raised when a stage has no input data."""


class StageError(RuntimeError):
    """Raised when a pipeline stage fails, with the original exception as its cause."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
