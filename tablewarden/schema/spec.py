"""Table specs: columns, data types and constraints.

Parquet does not enforce constraints, so they are defined here as metadata and evaluated as queries.
Specs serialize to and from JSON, so a backup can include the constraints of its tables.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from typing import Any, Literal

Cleaning = Literal["email", "today_if_null"]
Protection = Literal["encrypt", "hash", "drop"]


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and its constraints.

    Attributes:
        type: A Spark SQL type name.
        required: Whether the column is NOT NULL.
        max_length: The maximum string length in code points.
        unique: Whether non-null values must be unique.
        check: A Spark SQL predicate over the row. Only false is a violation; null passes.
        parent: The table whose primary key this column references.
        cascade: Whether deleting the parent row deletes this row (CASCADE) instead of failing (RESTRICT).
        default: The value for an insert that omits the column. An explicit null stays null.
        default_now: Like ``default``, but uses the write timestamp.
        cleaning: The normalization applied on write, before constraints are checked.
        protection: Whether the plaintext value must be encrypted, hashed or dropped before storage.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    unique: bool = False
    check: str | None = None
    parent: str | None = None
    cascade: bool = False
    default: str | None = None
    default_now: bool = False
    cleaning: Cleaning | None = None
    protection: Protection | None = None

    @property
    def quoted(self) -> str:
        """The column name as a backtick-quoted Spark SQL identifier."""
        return "`" + self.name.replace("`", "``") + "`"

    @property
    def is_decimal(self) -> bool:
        return self.type.startswith("decimal")


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``table.column`` to the primary key of ``parent``."""

    table: str
    column: str
    parent: str
    cascade: bool


@dataclass(frozen=True)
class TableSpec:
    """A table's name and columns. The first column is the primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]
    unique_together: tuple[tuple[str, ...], ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{column.quoted} {column.type}" for column in self.columns)

    @property
    def natural_keys(self) -> list[tuple[str, ...]]:
        """All single-column and composite unique keys, other than the primary key."""
        single_column_keys = [
            (column.name,) for column in self.columns if column.unique
        ]
        return single_column_keys + list(self.unique_together)

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [
            ForeignKey(self.name, column.name, column.parent, column.cascade)
            for column in self.columns
            if column.parent
        ]

    def column(self, name: str) -> ColumnSpec:
        return self.columns[self.column_names.index(name)]

    def protected(self, protection: Protection | None = None) -> list[str]:
        """Return the names of protected columns, optionally filtered by protection type."""
        return [
            column.name
            for column in self.columns
            if column.protection and protection in (None, column.protection)
        ]

    def extended(self, *columns: ColumnSpec) -> TableSpec:
        return replace(self, columns=self.columns + columns)

    def without(self, *names: str) -> TableSpec:
        return replace(
            self,
            columns=tuple(
                column for column in self.columns if column.name not in names
            ),
        )

    def renamed(self, name: str) -> TableSpec:
        return replace(self, name=name)

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> TableSpec:
        return cls(
            data["name"],
            tuple(ColumnSpec(**column) for column in data["columns"]),
            tuple(tuple(names) for names in data["unique_together"]),
        )

    @classmethod
    def plain(cls, name: str, /, **column_types: str) -> TableSpec:
        """Build an unconstrained spec from column names and types, for reports and other derived tables."""
        return cls(name, tuple(ColumnSpec(*column) for column in column_types.items()))


def key_column(name: str) -> ColumnSpec:
    """Define a surrogate key column."""
    return ColumnSpec(name, "bigint", required=True)


def text_column(name: str, max_length: int | None = None, **options: Any) -> ColumnSpec:
    """Define a string column of at most ``max_length`` code points."""
    return ColumnSpec(name, "string", max_length=max_length, **options)


def choice_column(
    name: str, max_length: int, allowed_values: tuple[str, ...], **options: Any
) -> ColumnSpec:
    """Define a string column whose value must exactly match one of ``allowed_values``."""
    sql_literals = ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for value in allowed_values
    )
    return text_column(
        name, max_length, check=f"`{name}` IN ({sql_literals})", **options
    )


def foreign_key_column(
    name: str, parent: str, *, required: bool = True, cascade: bool = False
) -> ColumnSpec:
    """Define a foreign key column that references ``parent``."""
    return ColumnSpec(name, "bigint", required=required, parent=parent, cascade=cascade)
