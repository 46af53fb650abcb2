"""Schema-agnostic operators for DataFrames, tables and databases, with no hard-coded paths."""
