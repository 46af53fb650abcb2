"""Validation of writes before they are applied: privileges, cleaning, constraints and batch rejection."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.images import parse_image, row_image, extract_typed_fields
from tablewarden.functions.logic import all_not_null
from tablewarden.operators.access import AccessRules
from tablewarden.operators.cleaning import cleaned_columns
from tablewarden.operators.combine import lookup_join
from tablewarden.operators.replay import (
    deduplicate_entries,
    filter_entries_by_table,
    is_usable,
)
from tablewarden.operators.validation import describe_row_violations
from tablewarden.schema import Table, TableSpec
from tablewarden.schema.change_log import CHANGE_LOG, DELETE, INSERT
from tablewarden.schema.spec import text_column
from tablewarden.workspace import materialize

DENIED = "denied"
UNUSABLE = "unusable"
POLICY = "policy"
CANCELLED = "cancelled"

REJECTED_WRITES = CHANGE_LOG.renamed("refused_writes").extended(text_column("problems"))


def validate_writes(
    log: DataFrame, specs: Sequence[TableSpec], access: AccessRules | None = None
) -> DataFrame:
    """Validate each entry for the given tables independently, in one pass and without a shuffle.

    Adds ``cleaned_data``, the cleaned after image, and ``problems``, which is null for a valid write.
    In order of precedence, ``problems`` is ``denied`` if ``access`` is given and the writer lacks the
    privilege, ``unusable`` if the entry cannot be applied, or the row-level rules that the cleaned row
    violates, prefixed with ``policy`` if row-level security blocks the write.
    """
    writer, operation, table_name, after_image = map(
        F.col, ("changed_by", "operation", "table_name", "new_data")
    )
    is_permitted = (
        F.lit(True)
        if access is None
        else access.grants.permits(writer, operation, table_name)
    )
    rejection_reason = (
        F.when(~is_permitted, DENIED).when(~is_usable(), UNUSABLE).alias("refusal")
    )
    entries = filter_entries_by_table(log, *(spec.name for spec in specs)).select(
        *CHANGE_LOG.column_names, rejection_reason
    )

    has_row = F.col("refusal").isNull() & (operation != DELETE)
    parsed_columns = {
        f"{spec.name}_row": F.when(
            has_row & (table_name == spec.name), parse_image(after_image, spec)
        )
        for spec in specs
    }
    # Prefix these columns to avoid name collisions with the table columns extracted alongside them.
    validated = entries.withColumns(parsed_columns).toDF(
        *(f"_{name}" for name in (*entries.columns, *parsed_columns))
    )
    for spec in specs:
        validated = _with_row_validation(validated, spec, access)
    return validated.select(
        *(F.col(f"_{name}").alias(name) for name in CHANGE_LOG.column_names),
        F.coalesce(*(f"_{spec.name}_image" for spec in specs)).alias("cleaned_data"),
        F.coalesce("_refusal", *(f"_{spec.name}_problems" for spec in specs)).alias(
            "problems"
        ),
    )


@dataclass(frozen=True)
class BatchValidationResult:
    """The result of batch validation, where one invalid write rejects its entire batch."""

    faults: DataFrame
    refused_batches: DataFrame

    @classmethod
    def of(cls, validated: DataFrame) -> Self:
        """Eagerly find rejected batches in the materialized, deduplicated output of :func:`validate_writes`."""
        invalid_writes = validated.where(all_not_null("problems"))
        return cls(
            invalid_writes.select("seq", "problems"),
            materialize(invalid_writes.select("batch_id").distinct()),
        )

    def accepted(self, log: DataFrame) -> DataFrame:
        """Return the entries of ``log`` that are not in a rejected batch."""
        return lookup_join(log, self.refused_batches, ["batch_id"], "left_anti")

    def refused(self, log: DataFrame) -> Table:
        """Return the deduplicated entries of ``log`` in rejected batches, marking valid writes as ``cancelled``."""
        entries = deduplicate_entries(
            lookup_join(log, self.refused_batches, ["batch_id"], "left_semi")
        )
        return Table(
            REJECTED_WRITES,
            entries.join(self.faults, "seq", "left").fillna({"problems": CANCELLED}),
        )


def _with_row_validation(
    entries: DataFrame, spec: TableSpec, access: AccessRules | None
) -> DataFrame:
    """Add the violations and cleaned row image for one table's parsed rows; both are null for other entries."""
    parsed_column = f"_{spec.name}_row"
    fields = extract_typed_fields(
        parsed_column, spec, F.col("_row_id"), keep_oversized=True
    )
    inserted_at = F.when(F.col("_operation") == INSERT, F.col("_changed_at"))
    policy_violations = (
        [F.when(~access.writable_by(spec.name, F.col("_changed_by")), POLICY)]
        if access
        else []
    )
    has_parsed_row = F.col(parsed_column).isNotNull()
    result_columns = {
        f"_{spec.name}_problems": F.when(
            has_parsed_row, describe_row_violations(spec, *policy_violations)
        ),
        f"_{spec.name}_image": F.when(has_parsed_row, row_image(spec)),
    }
    cleaned = entries.select("*", *fields).withColumns(
        cleaned_columns(spec, inserted_at)
    )
    return cleaned.withColumns(result_columns).drop(*spec.column_names)
