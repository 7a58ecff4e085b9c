"""Exceptions raised by jobs."""


class RefusedInput(Exception):
    """The input failed validation. Retrying with the same input will not help."""


class NoUsableResponseError(RefusedInput):
    """The line service returned no response that could be loaded."""


class ConcurrentWrite(Exception):
    """Another writer changed a table between this job's read and its commit."""


class StepFailed(Exception):
    """A job step failed after exhausting its retries."""


class ConvergenceError(RefusedInput):
    """Model fitting did not converge on this input."""
