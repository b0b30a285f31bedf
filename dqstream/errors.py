"""Custom exceptions raised by dqstream jobs."""


class DataQualityError(Exception):
    """Base class for this package's exceptions."""


class UnreadableInputError(DataQualityError):
    """An input is missing, corrupt or lacks data the job requires."""


class ModelNotFoundError(DataQualityError):
    """A job requires a saved model, but none exists."""


class BatchOrderError(DataQualityError):
    """A stream delivered a batch in multiple parts or out of order."""


class LostCheckpointError(DataQualityError):
    """A job cannot resume from a new checkpoint without losing or double-counting messages."""


class ReconciliationError(DataQualityError):
    """An output table does not contain the expected messages, so it was not published."""
