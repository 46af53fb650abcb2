"""Change log schema: one entry per row change, used for both auditing and recovery.

``seq`` is the only reliable ordering. ``batch_id`` identifies the transaction, whose entries share
``changed_by`` and ``changed_at``. ``old_data`` and ``new_data`` are JSON images of the row before
and after the write. Entries may be duplicated, late, out of order or truncated.
"""

from tablewarden.schema.spec import (
    ColumnSpec,
    TableSpec,
    choice_column,
    key_column,
    text_column,
)

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

CHANGE_LOG = TableSpec(
    "change_log",
    (
        key_column("seq"),
        ColumnSpec("batch_id", "bigint", required=True),
        text_column("table_name", 50, required=True),
        choice_column("operation", 10, (INSERT, UPDATE, DELETE), required=True),
        ColumnSpec("row_id", "bigint", required=True),
        text_column("old_data"),
        text_column("new_data"),
        text_column("changed_by", 100, required=True),
        ColumnSpec("changed_at", "timestamp_ntz", required=True),
    ),
)

AUDIT_LOG = CHANGE_LOG.renamed("audit_log")

# Composite key of a changed row. row_id comes first because it alone resolves most sort comparisons.
ROW_KEY_COLUMNS = ("row_id", "table_name")
