"""Exception types that callers can handle individually."""


class OutputHoldsInputError(ValueError):
    """Overwriting the output path would delete the input data."""


class MalformedCountsError(ValueError):
    """A line in a saved frequency file cannot be parsed as word-count pairs."""


class SchemaError(ValueError):
    """A required column is missing or has the wrong data type."""


class ModelTooLargeError(ValueError):
    """A model with one dimension per word would exceed its memory limit."""
