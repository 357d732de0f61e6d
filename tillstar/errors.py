"""Exception types that callers can handle separately."""


class TillstarError(Exception):
    """Base class for all exceptions explicitly raised by this package."""


class InvalidRequestError(TillstarError, ValueError):
    """A requested column, measure or name is unknown or invalid."""


class SourceUnavailableError(TillstarError):
    """A source is missing or unreachable. Never raised for invalid rows within a source."""


class DataValidationError(TillstarError):
    """A job in strict mode found invalid data and loaded nothing."""


class LoadFailedError(TillstarError):
    """A load step failed. Rerunning with the same load ID resumes from that step."""

    def __init__(self, load_id: str, step: str, cause: Exception):
        super().__init__(f"load '{load_id}' failed in step '{step}': {cause}")
        self.step = step


class LoadPausedError(TillstarError):
    """A load paused after the requested step. Rerunning with the same load ID completes it."""

    def __init__(self, load_id: str, step: str):
        super().__init__(f"load '{load_id}' stopped after step '{step}'")
        self.step = step
