"""Exceptions that callers may want to handle separately."""


class ValidationError(Exception):
    """The job's input is invalid, so retrying with the same input will not succeed."""


class ConcurrentPublishError(Exception):
    """Another writer modified the store after this writer read it."""
