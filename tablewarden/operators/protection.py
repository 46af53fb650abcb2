"""Encrypt, hash, drop or redact sensitive columns so they are never stored in plaintext."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.crypto import Cipher
from tablewarden.functions.images import valid_image_or_null
from tablewarden.functions.logic import any_of
from tablewarden.functions.members import redact
from tablewarden.functions.passwords import DEFAULT_COST, password_hash
from tablewarden.operators.access import EXECUTE, Grants
from tablewarden.schema import Table, TableSpec
from tablewarden.session import task_count
from tablewarden.sources.store import Manifest, TableStore

DECRYPT = "decrypt"
PASSWORD_HASH = "password_hash"


def encrypt_columns(
    table: Table, cipher: Cipher, columns: Sequence[str] | None = None
) -> Table:
    """Encrypt the given columns, defaulting to those marked for encryption in the table spec."""
    column_names = table.spec.protected("encrypt") if columns is None else columns
    encrypted_rows = table.rows.withColumns(
        {name: cipher.encrypt(name) for name in column_names}
    )
    # Constraints and cleaning rules for the plaintext do not apply to the ciphertext.
    spec_overrides = {
        "protection": "encrypt",
        "max_length": None,
        "unique": False,
        "check": None,
        "cleaning": None,
    }
    return _update_column_specs(table, column_names, **spec_overrides).with_rows(
        encrypted_rows
    )


def decrypt_columns(table: Table, cipher: Cipher, grants: Grants, role: str) -> Table:
    """Decrypt the columns encrypted by :func:`encrypt_columns`. Unauthorized roles are rejected before any read."""
    grants.require(role, EXECUTE, DECRYPT)
    decrypted_cols = {
        name: cipher.decrypt(name) for name in table.spec.protected("encrypt")
    }
    return table.with_rows(table.rows.withColumns(decrypted_cols))


def rotate_key(
    store: TableStore, table_name: str, old_cipher: Cipher, new_cipher: Cipher
) -> Manifest:
    """Re-encrypt a stored table with a new key and publish it. Plaintext exists only in memory.

    The call is idempotent. The old version stays current until the commit, so an interrupted call can
    be retried. If the earlier call did finish, the retry detects the new key and is a no-op.
    """
    manifest = store.latest()
    table = manifest.table(table_name)
    columns = table.spec.protected("encrypt")
    if table.rows.where(
        any_of(~new_cipher.opens(F.col(column)) for column in columns)
    ).isEmpty():
        return manifest
    reencrypted_rows = table.rows.withColumns(
        {column: new_cipher.encrypt(old_cipher.decrypt(column)) for column in columns}
    )
    return store.publish(table.with_rows(reencrypted_rows))


def hash_password_column(table: Table, cost: int = DEFAULT_COST) -> Table:
    """Replace the column marked for hashing, if any, with ``password_hash``."""
    if not table.spec.protected("hash"):
        return table
    (password_col,) = table.spec.protected("hash")
    hashed_rows = repartition_for_hashing(table.rows, table.key).withColumn(
        password_col, password_hash(F.col(password_col), cost)
    )
    renamed_rows = hashed_rows.withColumnRenamed(password_col, PASSWORD_HASH)
    return _update_column_specs(
        table, [password_col], name=PASSWORD_HASH, protection=None
    ).with_rows(renamed_rows)


def drop_transient_columns(table: Table) -> Table:
    """Drop the columns that must never be stored in any form."""
    column_names = table.spec.protected("drop")
    return replace(
        table,
        spec=table.spec.without(*column_names),
        rows=table.rows.drop(*column_names),
    )


def protect(table: Table, cipher: Cipher, hash_cost: int = DEFAULT_COST) -> Table:
    """Drop, hash and encrypt columns as declared in the table spec."""
    return encrypt_columns(
        hash_password_column(drop_transient_columns(table), hash_cost), cipher
    )


def redact_entries(
    entries: DataFrame, specs: Iterable[TableSpec], *extra_image_cols: str
) -> DataFrame:
    """Redact the tables' protected columns in the row images of log entries.

    Malformed images of tables with protected columns are set to null, since they cannot be redacted reliably.
    """
    sensitive_specs = [spec for spec in specs if spec.protected()]
    protected_cols = [name for spec in sensitive_specs for name in spec.protected()]
    is_sensitive = F.col("table_name").isin([spec.name for spec in sensitive_specs])
    for image_col in (
        ("old_data", "new_data", *extra_image_cols) if sensitive_specs else ()
    ):
        for expr in (
            valid_image_or_null(F.col(image_col)),
            redact(F.col(image_col), protected_cols),
        ):
            entries = entries.withColumn(
                image_col, F.when(is_sensitive, expr).otherwise(F.col(image_col))
            )
    return entries


def repartition_for_hashing(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition rows evenly across all cores. Spark sizes tasks by bytes, ignoring the CPU cost of hashing."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    # Round up to a multiple of the core count: tasks take equally long, so a partial last wave leaves cores idle.
    num_partitions = math.ceil(task_count(rows.sparkSession) / num_cores) * num_cores
    # Hash the key, or Spark would reuse an earlier shuffle on it, which it may coalesce into one partition.
    return rows.repartition(num_partitions, F.xxhash64(*key_cols))


def _update_column_specs(
    table: Table, column_names: Sequence[str], /, **changes: Any
) -> Table:
    columns = tuple(
        replace(column, **changes) if column.name in column_names else column
        for column in table.spec.columns
    )
    return replace(table, spec=replace(table.spec, columns=columns))
