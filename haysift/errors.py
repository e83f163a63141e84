"""Exceptions raised when the input data is unsuitable for the requested operation."""


class DataError(ValueError):
    """The input does not meet a job's requirements."""


class TooFewRowsError(DataError):
    """A class has too few rows for splitting, oversampling or training."""


class TooLargeError(DataError):
    """Data that must fit in a single process, such as a list of categories, exceeds its size limit."""


class NotConvergedError(DataError):
    """Training did not converge within the maximum number of passes over the data."""
