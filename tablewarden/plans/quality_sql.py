"""DuckDB reference queries for the data quality reports."""

from tablewarden.plans.common_sql import (
    AUDITED,
    CHECKS,
    EXTRACTED,
    FOREIGN_KEYS,
    HOSPITAL,
    MAX_LENGTHS,
    REQUIRED,
    UNIQUE_KEYS,
    clean_email,
    key,
    live,
    union_all,
)

TABLE_CENSUS = union_all(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows
    FROM {table}
    """ for table in EXTRACTED)

CHECK_RULES = union_all(
    f"SELECT DISTINCT '{table}' AS table_name, id AS row_id, '{rule}' AS rule FROM {table} WHERE NOT ({check})"
    for table in HOSPITAL
    for rule, check in CHECKS.get(table, {}).items()
)


def _column_violations_sql(
    table: str, column: str, rule: str, length_expr: str, violation_predicate: str
) -> str:
    return f"""
        SELECT DISTINCT '{table}' AS table_name, {key(table)} AS row_id, '{column}' AS column_name,
               '{rule}' AS rule, CAST({length_expr} AS INTEGER) AS found_length
        FROM {table} WHERE {violation_predicate}
    """


CHECK_COLUMNS = union_all(
    [
        _column_violations_sql(table, column, "not_null", "NULL", f"{column} IS NULL")
        for table in EXTRACTED
        for column in REQUIRED.get(table, ())
    ]
    + [
        _column_violations_sql(
            table,
            column,
            "length",
            f"length({column})",
            f"length({column}) > {max_length}",
        )
        for table in EXTRACTED
        for column, max_length in MAX_LENGTHS.get(table, {}).items()
    ]
)


def _key_value_sql(table: str, rule: str) -> str:
    return (
        clean_email(rule)
        if rule == "email" and table in AUDITED
        else rule.replace(",", " || ',' || ")
    )


CHECK_UNIQUE = union_all(f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, key_value, count(*) AS row_count, min({key(table)}) AS first_id
    FROM (SELECT *, CAST({_key_value_sql(table, rule)} AS VARCHAR) AS key_value FROM {table})
    WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1
    """ for table in EXTRACTED for rule in (key(table), *UNIQUE_KEYS.get(table, ())))

CHECK_FOREIGN_KEYS = union_all(f"""
    SELECT DISTINCT '{table}' AS table_name, id AS row_id, '{column}' AS column_name,
           '{parent}' AS parent_table, {column} AS missing_id
    FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent})
    """ for table, column, parent in FOREIGN_KEYS)


def _count_check_sql(
    table: str, check_name: str, expected_where: str, actual_where: str
) -> str:
    expected_sql = (
        f"(SELECT count(DISTINCT {key(table)}) FROM {table} WHERE {expected_where})"
    )
    return f"""
        SELECT '{table}' AS table_name, '{check_name}' AS probe, {expected_sql if table in EXTRACTED else "NULL"} AS expected,
               (SELECT count(*) FROM {live(table)} WHERE {actual_where}) AS actual
    """


_COUNT_CHECKS = [
    *(
        _count_check_sql(table, "all", "true", "true")
        for table in (*HOSPITAL, *AUDITED)
    ),
    _count_check_sql("appointments", "done", "status = 'done'", "status = 'done'"),
    _count_check_sql("appointments", "marker", "false", "notes = 'LOAD_TEST_ROW'"),
]

RECONCILE_COUNTS = f"SELECT *, coalesce(expected = actual, false) AS matches FROM ({union_all(_COUNT_CHECKS)})"
