"""Exceptions raised when a job cannot continue."""


class TablewardenError(Exception):
    """Base class for tablewarden errors. The CLI converts these to a non-zero exit status."""


class MissingDataError(TablewardenError):
    """A required table, version or restore point does not exist."""


class IncompleteBackupError(TablewardenError):
    """A backup directory has no manifest, so its contents cannot be trusted."""


class VerificationError(TablewardenError):
    """Written data does not match its recorded metadata."""


class RecoveryError(TablewardenError):
    """The requested state cannot be restored from the available backups."""


class WriteRejectedError(TablewardenError):
    """A write would violate a declared constraint or conflicts with a concurrent write."""


class AccessDeniedError(TablewardenError):
    """A role lacks the privilege required for the requested operation."""
