"""Finding rows that violate declared constraints.

Each violation has a ``problem`` label of the form ``kind:column``, such as ``length:first_name``. All
row-level rules share one scan, and rules that need a shuffle move only the columns they compare.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.logic import all_not_null, any_of
from tablewarden.operators.combine import lookup_join, union_all
from tablewarden.schema import ColumnSpec, Database, ForeignKey, Table, TableSpec
from tablewarden.sources.literals import create_literal_df

NOT_NULL = "not_null"
LENGTH = "length"
OVERFLOW = "overflow"
CHECK = "check"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"

ROW_KINDS = (NOT_NULL, LENGTH, OVERFLOW, CHECK)
ALL_KINDS = (*ROW_KINDS, UNIQUE, FOREIGN_KEY)

PROBLEM_SEPARATOR = "; "

_VIOLATIONS_SCHEMA = "table_name string, row_id bigint, problem string"


@dataclass(frozen=True)
class RowRule:
    """A row-level constraint. ``broken`` is a SQL predicate that is true for rows that violate it."""

    kind: str
    column: ColumnSpec
    broken: str

    @property
    def problem(self) -> str:
        return f"{self.kind}:{self.column.name}"


def get_row_rules(
    spec: TableSpec, kinds: Collection[str] = ROW_KINDS, columns: Sequence[str] = ()
) -> list[RowRule]:
    """Return the row-level rules of the given kinds declared on ``columns`` (all columns by default)."""
    rules = []
    for column in map(spec.column, columns or spec.column_names):
        name = column.quoted
        if column.required:
            rules.append(RowRule(NOT_NULL, column, f"{name} IS NULL"))
        if column.max_length is not None:
            rules.append(
                RowRule(LENGTH, column, f"char_length({name}) > {column.max_length}")
            )
        if column.is_decimal:
            overflow_sql = (
                f"{name} IS NOT NULL AND try_cast({name} AS {column.type}) IS NULL"
            )
            rules.append(RowRule(OVERFLOW, column, overflow_sql))
        if column.check:
            rules.append(RowRule(CHECK, column, f"NOT ({column.check})"))
    return [rule for rule in rules if rule.kind in kinds]


def violates_any(rules: Iterable[RowRule]) -> Column:
    """Return a predicate that is true if a row violates any rule, and false or null otherwise."""
    return F.expr(" OR ".join(f"({rule.broken})" for rule in rules) or "false")


def describe_row_violations(spec: TableSpec, *extra_violations: Column) -> Column:
    """Concatenate the row-level violations and any ``extra_violations`` into one string, or null if none."""
    rules = get_row_rules(spec)
    labels_sql = ", ".join(
        f"if({rule.broken}, '{rule.problem}', NULL)" for rule in rules
    )
    has_violation = any_of(
        [
            violates_any(rules),
            *(violation.isNotNull() for violation in extra_violations),
        ]
    )
    return F.when(
        has_violation,
        F.concat_ws(
            PROBLEM_SEPARATOR, *extra_violations, F.expr(f"array({labels_sql})")
        ),
    )


def find_row_violations(table: Table, rules: Sequence[RowRule]) -> DataFrame:
    """Return one record per distinct row and violated rule.

    Columns: ``table_name``, ``row_id``, ``column_name``, ``kind``, and ``found_length`` for a length rule.
    """

    def build_result_sql(rule: RowRule) -> str:
        length_sql = (
            f"char_length({rule.column.quoted})"
            if rule.kind == LENGTH
            else "cast(NULL AS int)"
        )
        return (
            f"named_struct('column_name', '{rule.column.name}', 'kind', '{rule.kind}', "
            f"'found_length', {length_sql}, 'broken', {rule.broken})"
        )

    rule_results = F.expr(
        f"inline(array({', '.join(build_result_sql(rule) for rule in rules)}))"
    )
    violations = (
        table.rows.where(violates_any(rules))
        .select(*table.identity(), rule_results)
        .where("broken")
        .drop("broken")
    )
    return violations.distinct() if table.has_copies else violations


def find_duplicate_values(table: Table, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate values of ``columns`` with their ``row_count`` and lowest key, ``first_id``.

    Values containing a null are never considered duplicates.
    """
    return (
        table.rows.where(all_not_null(*columns))
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("row_count"), F.min(table.key).alias("first_id"))
        .where(F.col("row_count") > 1)
    )


def flag_duplicates(
    table: Table, columns: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true if a row with a lower key has the same values in ``columns``."""
    first_ids = find_duplicate_values(table, columns).select(
        *columns, F.col("first_id").alias(flag_column)
    )
    return lookup_join(table.rows, first_ids, columns).withColumn(
        flag_column, F.col(table.key) > F.col(flag_column)
    )


def orphans(
    db: Database, foreign_key: ForeignKey, *, include_null: bool = False
) -> Table:
    """Return the rows whose foreign key matches no parent. Null keys are valid unless ``include_null`` is set."""
    child = db[foreign_key.table]
    parent = db[foreign_key.parent]
    child_rows = (
        child.rows
        if include_null
        else child.rows.where(all_not_null(foreign_key.column))
    )
    parent_keys = parent.distinct().rows.select(parent.key)
    return child.with_rows(
        lookup_join(
            child_rows, parent_keys, {foreign_key.column: parent.key}, "left_anti"
        )
    )


def find_orphan_rows(db: Database) -> DataFrame:
    """Return one record per distinct row and foreign key with no matching parent.

    Columns: ``table_name``, ``row_id``, ``column_name``, ``parent_table`` and ``missing_id``.
    """

    def describe_orphans(foreign_key: ForeignKey) -> DataFrame:
        orphan_table = orphans(db, foreign_key).distinct()
        return orphan_table.rows.select(
            *orphan_table.identity(),
            F.lit(foreign_key.column).alias("column_name"),
            F.lit(foreign_key.parent).alias("parent_table"),
            F.col(foreign_key.column).alias("missing_id"),
        )

    return union_all(describe_orphans(foreign_key) for foreign_key in db.foreign_keys)


def with_violations(table: Table, parents: Database) -> DataFrame:
    """Annotate distinct rows with ``problems``, their sorted violations as one string, or null if none.

    Applies the same rules as :func:`find_violations`.
    """
    df = table.rows
    violation_conditions = {
        rule.problem: F.expr(rule.broken) for rule in get_row_rules(table.spec)
    }
    for index, unique_key in enumerate(table.spec.natural_keys):
        first_ids = find_duplicate_values(table, unique_key).select(
            *unique_key, F.col("first_id").alias(f"_first_{index}")
        )
        df = lookup_join(df, first_ids, unique_key)
        violation_conditions[f"{UNIQUE}:{','.join(unique_key)}"] = F.col(
            table.key
        ) > F.col(f"_first_{index}")
    for foreign_key in table.spec.foreign_keys:
        if foreign_key.parent in parents:
            parent = parents[foreign_key.parent].distinct()
            match_column = f"_found_{foreign_key.column}"
            df = lookup_join(
                df,
                parent.rows.select(parent.key, F.lit(True).alias(match_column)),
                {foreign_key.column: parent.key},
            )
            violation_conditions[f"{FOREIGN_KEY}:{foreign_key.column}"] = (
                all_not_null(foreign_key.column) & F.col(match_column).isNull()
            )
    labels = F.concat_ws(
        PROBLEM_SEPARATOR,
        *(
            F.when(violation_conditions[label], label)
            for label in sorted(violation_conditions)
        ),
    )
    return df.select(
        *table.rows.columns,
        F.when(any_of(violation_conditions.values()), labels).alias("problems"),
    )


def find_violations(
    db: Database,
    table_name: str,
    columns: Collection[str] | None = None,
    kinds: Collection[str] = ALL_KINDS,
) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``problem`` for every constraint violation in one table.

    Among rows that share a unique value, the one with the lowest key is not reported. Foreign keys
    are checked against the parent tables in ``db``. ``columns`` and ``kinds`` filter the rules to check.
    """
    table = db[table_name]
    checked_columns = set(table.spec.column_names if columns is None else columns)

    def label_violations(df: DataFrame, label: str) -> DataFrame:
        return df.select(*table.identity(), F.lit(label).alias("problem"))

    violation_dfs = [create_literal_df(db.spark, [], _VIOLATIONS_SCHEMA)]
    # A CHECK constraint may reference columns other than the one it is declared on.
    rules = [
        rule
        for rule in get_row_rules(table.spec, kinds)
        if rule.kind == CHECK or rule.column.name in checked_columns
    ]
    if rules:
        label = F.concat_ws(":", "kind", "column_name").alias("problem")
        violation_dfs.append(
            find_row_violations(table, rules).select("table_name", "row_id", label)
        )
    for unique_key in table.spec.natural_keys:
        if UNIQUE in kinds and checked_columns.intersection(unique_key):
            duplicates = flag_duplicates(table, unique_key, "_late").where("_late")
            violation_dfs.append(
                label_violations(duplicates, f"{UNIQUE}:{','.join(unique_key)}")
            )
    for foreign_key in db.foreign_keys:
        if (
            FOREIGN_KEY in kinds
            and foreign_key.table == table_name
            and foreign_key.column in checked_columns
        ):
            violation_dfs.append(
                label_violations(
                    orphans(db, foreign_key).rows, f"{FOREIGN_KEY}:{foreign_key.column}"
                )
            )
    return union_all(violation_dfs)
