"""Applying logged writes to a table whose sensitive columns must be encrypted at rest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.crypto import Cipher
from tablewarden.functions.images import to_image
from tablewarden.functions.logic import is_true
from tablewarden.operators.cleaning import cleaned_columns
from tablewarden.operators.combine import union_all
from tablewarden.operators.ordered import Preceding, add_window_measures
from tablewarden.operators.replay import (
    deduplicate_entries,
    filter_entries_by_table,
    is_delete,
    is_usable,
    parse_new_rows,
)
from tablewarden.schema import Table, TableSpec
from tablewarden.schema.change_log import AUDIT_LOG, DELETE, INSERT, UPDATE
from tablewarden.workspace import materialize

_AUDIT_METADATA_COLUMNS = ("seq", "batch_id", "changed_by", "changed_at")


def build_encrypted_audit_entries(
    table: Table, log: DataFrame, cipher: Cipher
) -> Table:
    """Build the audit entries for applying the usable entries of ``log`` to a stored table in ``seq`` order.

    The before and after images hold the rows as stored: cleaned, with ciphertext in the encrypted
    columns. Replaying them produces the updated table. A value unchanged by an update keeps its
    ciphertext, so the audit trail shows only real changes. The operation is INSERT if and only if the
    row did not exist, and deletes of missing rows are skipped. Plaintext is never written to a table.
    """
    spec = table.spec
    encrypted_columns = table.spec.protected("encrypt")
    history = add_window_measures(
        _build_encrypted_states(
            table, filter_entries_by_table(log, table.name), cipher
        ),
        ["row_id"],
        ["seq"],
        before=Preceding("state"),
        **{f"kept_{name}": Preceding(f"fresh_{name}") for name in encrypted_columns},
    )

    def build_image(state_column: str, *prefixes: str) -> Column:
        ciphertexts = {
            name: F.coalesce(*(f"{prefix}_{name}" for prefix in prefixes))["value"]
            for name in encrypted_columns
        }
        row = F.struct(
            *(
                ciphertexts.get(name, F.col(state_column)[name]).alias(name)
                for name in spec.column_names
            )
        )
        return F.when(_exists(state_column), to_image(row))

    entries = history.where(
        F.col("seq").isNotNull() & (_exists("before") | _exists("state"))
    ).select(
        *_AUDIT_METADATA_COLUMNS,
        F.lit(spec.name).alias("table_name"),
        F.when(~_exists("state"), DELETE)
        .when(_exists("before"), UPDATE)
        .otherwise(INSERT)
        .alias("operation"),
        "row_id",
        build_image("before", "kept").alias("old_data"),
        build_image("state", "fresh", "kept").alias("new_data"),
    )
    return Table(AUDIT_LOG, entries)


def _build_encrypted_states(
    table: Table, entries: DataFrame, cipher: Cipher
) -> DataFrame:
    """Build the state history of each written row, with a ``fresh_`` ciphertext for each changed sensitive value.

    Sensitive fields are dropped from the states. The stored row is the initial state and has a null
    ``seq``. The result is materialized because encryption is non-deterministic.
    """
    spec = table.spec
    encrypted_columns = table.spec.protected("encrypt")
    incoming_rows = parse_new_rows(
        deduplicate_entries(entries.where(is_usable())),
        spec,
        *_AUDIT_METADATA_COLUMNS,
        (~is_delete()).alias("_exists"),
    )
    existing_rows = table.rows.join(
        entries.select(F.col("row_id").alias(spec.key)).distinct(),
        spec.key,
        "left_semi",
    )
    initial_state_columns = {
        "_exists": F.lit(True),
        "_stored": F.struct(*encrypted_columns),
        **{name: cipher.decrypt(name) for name in encrypted_columns},
    }
    states = union_all(
        [
            existing_rows.withColumns(initial_state_columns),
            incoming_rows.withColumns(cleaned_columns(spec)),
        ]
    )
    states = states.select(
        F.col(spec.key).alias("row_id"),
        *_AUDIT_METADATA_COLUMNS,
        "_stored",
        _state_struct(spec),
    )
    transitions = add_window_measures(
        states, ["row_id"], ["seq"], like=entries, before=Preceding("state")
    )

    def encrypt_if_changed(name: str) -> Column:
        is_unchanged = _exists("before") & F.col("before")[name].eqNullSafe(
            F.col("state")[name]
        )
        ciphertext = F.coalesce(
            F.col("_stored")[name], cipher.encrypt(F.col("state")[name])
        )
        return F.when(
            _exists("state") & ~is_unchanged, F.struct(ciphertext.alias("value"))
        ).alias(f"fresh_{name}")

    redacted_state = F.col("state").dropFields(*encrypted_columns).alias("state")
    return materialize(
        transitions.select(
            "row_id",
            *_AUDIT_METADATA_COLUMNS,
            redacted_state,
            *map(encrypt_if_changed, encrypted_columns),
        )
    )


def _state_struct(spec: TableSpec) -> Column:
    return F.struct("_exists", *spec.column_names).alias("state")


def _exists(state_column: str) -> Column:
    return is_true(F.col(state_column)["_exists"])
