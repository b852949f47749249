"""Exceptions and warnings that callers can handle separately."""


class InvalidDataError(ValueError):
    """The input data is invalid for the requested step."""


class EmptySelectionError(InvalidDataError):
    """There are no features to train on, usually because a feature selector dropped them all."""


class NotFittedError(RuntimeError):
    """A stage was used to transform data before it was fitted."""


class ConvergenceWarning(RuntimeWarning):
    """An iterative fit reached its iteration limit before converging and returns its current estimate."""
