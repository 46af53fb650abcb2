"""Table schemas and constraints, and the classes that pair a schema with its DataFrame."""

from tablewarden.schema.database import Database, Table
from tablewarden.schema.spec import ColumnSpec, ForeignKey, TableSpec
from tablewarden.schema.view import View

__all__ = ["ColumnSpec", "Database", "ForeignKey", "Table", "TableSpec", "View"]
