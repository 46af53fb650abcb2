"""DuckDB reference queries for the directory jobs."""

from tablewarden.plans.common_sql import clean_email, field

STAFF_DIRECTORY_PAGE = """
SELECT CAST(row_number() OVER (ORDER BY hire_date DESC NULLS FIRST, department NULLS LAST, employee_id) AS INTEGER)
           AS place,
       employee_id, last_name, department, hire_date
FROM employees QUALIFY place BETWEEN 21 AND 45
"""

EMAIL_DIRECTORY = f"""
WITH held AS (
    SELECT email AS raw FROM employees
    UNION ALL SELECT email FROM user_accounts
    UNION ALL SELECT email FROM doctors
    UNION ALL SELECT {field("new_data", "email")} FROM change_log
)
SELECT DISTINCT {clean_email("raw")} AS email FROM held WHERE trim(raw, ' ') <> ''
"""

ROLE_ROSTER = """
SELECT string_agg(role || ':' || n, ', ' ORDER BY role) AS roster, CAST(sum(n) AS BIGINT) AS accounts
FROM (SELECT role, count(*) AS n FROM user_accounts WHERE role IS NOT NULL GROUP BY role)
HAVING count(*) > 0
"""

ACCOUNT_LOOKUP_BOUND = """
SELECT username, count(account_id) AS account_count, max(role) AS max_role
FROM (SELECT DISTINCT username FROM login_attempts) LEFT JOIN user_accounts USING (username)
GROUP BY username
"""
