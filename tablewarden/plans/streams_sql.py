"""DuckDB reference queries for the output of the streaming jobs after all input is processed."""

from tablewarden.plans.common_sql import (
    ATTEMPTS,
    AUDITED,
    ENTRIES,
    USABLE,
    breaks_row_rule,
    clean_email,
    columns,
    live,
    new_row,
    union_all,
)

STREAM_SUSPICIOUS_LOGINS = f"""
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTES, attempted_at) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM {ATTEMPTS} WHERE NOT success AND attempted_at IS NOT NULL
)
SELECT window_start, username, ip_address, window_start + INTERVAL 30 MINUTES AS window_end,
       count(*) AS attempt_count, min(attempted_at) AS first_attempt, max(attempted_at) AS last_attempt
FROM windowed GROUP BY ALL HAVING attempt_count >= 3
"""

STREAM_FAILURE_STREAKS = f"""
WITH marked AS (
    SELECT *, max(attempted_at) FILTER (success) OVER (PARTITION BY username) AS last_success
    FROM {ATTEMPTS} WHERE username IS NOT NULL AND attempted_at IS NOT NULL
)
SELECT username, last_success, count(*) AS failures,
       min(attempted_at) AS first_failure, max(attempted_at) AS last_failure
FROM marked WHERE NOT success AND coalesce(attempted_at > last_success, true)
GROUP BY ALL HAVING failures >= 3
"""

STREAM_ARCHIVE = f"SELECT *, CAST(changed_at AS DATE) AS log_day FROM {ENTRIES}"


def _audit_results_sql(table: str) -> str:
    has_email = "email" in columns(table)
    projection = (
        f"* REPLACE ({clean_email('email')} AS email)"
        if has_email
        else "*, CAST(NULL AS VARCHAR) AS email"
    )
    hire_date = (
        "coalesce(hire_date, if(operation = 'INSERT', changed_at, NULL))"
        if table == "employees"
        else "NULL"
    )
    return f"""
        WITH parsed AS (
            SELECT *, {USABLE} AS usable, {new_row(table)} FROM {ENTRIES} WHERE table_name = '{table}'
        ), cleaned AS (
            SELECT {projection}, usable AND operation <> 'DELETE' AS has_row FROM parsed
        )
        SELECT seq, table_name, operation, row_id, changed_by,
               CASE WHEN NOT usable THEN 'unusable' WHEN has_row AND {breaks_row_rule(table)} THEN 'invalid'
                    ELSE 'logged' END AS verdict,
               if(has_row, email, NULL) AS email, CAST(if(has_row, {hire_date}, NULL) AS DATE) AS hire_date
        FROM cleaned
    """


STREAM_AUDIT = union_all(_audit_results_sql(table) for table in AUDITED)

STREAM_STANDBY_TABLE = f"""
SELECT *, (SELECT max(seq) FROM change_log WHERE table_name = 'patients' AND row_id = id AND {USABLE}) AS last_seq
FROM {live("patients")}
"""

STREAM_CLOSED_LOGIN_WINDOWS = f"""
SELECT * FROM ({STREAM_SUSPICIOUS_LOGINS})
WHERE window_end <= (SELECT max(attempted_at) FROM login_attempts WHERE NOT success) - INTERVAL 72 HOURS
"""
