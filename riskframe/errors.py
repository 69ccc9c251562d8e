"""Exception types that callers may want to handle separately."""


class MissingInputError(ValueError):
    """A table, column or saved model required by a job is missing."""


class MissingTableError(MissingInputError):
    """An input table is missing."""


class TooLargeError(ValueError):
    """Data that must fit in a single process, such as a list of categories, is too large."""


class NotConvergedError(ArithmeticError):
    """A model fit reached its iteration limit without converging."""


class StaleOutputError(ValueError):
    """Saved output that a job would reuse was computed from different input."""
