"""Default job parameters for the sample extract and the incident in its change log."""

from datetime import datetime

from tablewarden.functions.crypto import new_key

# Extract timestamp. The change log starts here, and jobs use it as the current time.
EXTRACTED_AT = datetime(2025, 6, 2, 12)

# A faulty migration ran for an hour.
BAD_WRITER = "migration_tool"
MIGRATION_START = datetime(2025, 6, 12, 14)
MIGRATION_END = datetime(2025, 6, 12, 15)
MARKER_NOTE = "LOAD_TEST_ROW"


def resolve_encryption_key(key: bytes | None, output: str | None) -> bytes:
    """Return the given key. A trial run (no ``output``) may omit it and gets a random key that is not persisted."""
    if key is None and output is not None:
        raise ValueError("a job that encrypts into a chosen output needs a key")
    return new_key() if key is None else key
